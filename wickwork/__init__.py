"""Wickwork: trade ingestion, a candle warehouse and stream monitoring on Apache Spark."""

__version__ = "0.1.0"
