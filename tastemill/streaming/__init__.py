"""Streaming jobs that incrementally update tables as micro-batches arrive."""
