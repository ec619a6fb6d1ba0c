"""Writers for tables and sorted text files."""
