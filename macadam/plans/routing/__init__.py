"""Shortest-path search on the road graph."""
