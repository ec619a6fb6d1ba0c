"""Batch shortest-path routing over tables of requests, and the analyses built on it."""
