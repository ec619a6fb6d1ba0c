SELECT src, neighbours FROM adjacency
