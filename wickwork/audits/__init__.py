"""Data delivery audits: latency, duplicates, data loss and gaps."""
