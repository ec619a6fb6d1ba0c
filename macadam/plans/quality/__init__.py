"""Data quality checks for the map."""
