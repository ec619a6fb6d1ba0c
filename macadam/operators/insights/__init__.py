"""Summary statistics and estimates for the map and its data feeds."""
