"""Streaming jobs that process incoming feeds."""
