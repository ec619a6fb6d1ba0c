"""Build a road graph from map elements and keep both up to date."""
