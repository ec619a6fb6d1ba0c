SELECT src, dst, src_lat, src_lon, dst_lat, dst_lon, dist_mm FROM edges
