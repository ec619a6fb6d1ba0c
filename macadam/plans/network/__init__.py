"""Road graph construction and export."""
