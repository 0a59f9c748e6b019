"""Structured Streaming jobs. Each has its own checkpoint and resumes from it on restart."""
