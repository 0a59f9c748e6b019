"""Batch jobs on historical trades: candles, summaries, log backfills and archive compaction."""
