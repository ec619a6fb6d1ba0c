"""Machine learning models trained on the map and its data feeds."""
