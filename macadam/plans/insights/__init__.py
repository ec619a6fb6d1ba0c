"""Summary statistics and approximate metrics."""
