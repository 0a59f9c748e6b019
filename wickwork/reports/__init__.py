"""Dashboard panel queries over the gold tables."""
