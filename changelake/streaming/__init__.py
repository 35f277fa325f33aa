"""Structured Streaming jobs: the feed read as a stream of micro-batches."""
