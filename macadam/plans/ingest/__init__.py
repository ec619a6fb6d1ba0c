"""Ingestion of raw map and request files."""
