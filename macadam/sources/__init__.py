"""Readers for OSM XML, request text files and the Parquet tables in a data directory."""
