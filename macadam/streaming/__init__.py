"""Structured Streaming jobs that incrementally update tables from feeds.

Each job merges its micro-batches into keyed tables idempotently, so restarting from a checkpoint
neither loses nor duplicates data.
"""
