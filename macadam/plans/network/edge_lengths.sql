SELECT src, dst, dist_mm FROM edges
