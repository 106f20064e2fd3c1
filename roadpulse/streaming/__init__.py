"""Structured Streaming jobs and foreachBatch jobs that carry per-point state."""
