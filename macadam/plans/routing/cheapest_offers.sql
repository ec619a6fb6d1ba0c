SELECT source, node_id, dist_mm, hops, pred FROM depot_walks WHERE hops = 2
