"""Structured Streaming jobs: the batch operators with state carried across micro-batches."""
