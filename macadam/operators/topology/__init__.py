"""Network topology: connected components, spanning trees, bridges, chains and graph partitioning."""
