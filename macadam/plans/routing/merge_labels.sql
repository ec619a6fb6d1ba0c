SELECT source, node_id, dist_mm, hops, pred, hops = 2 AS improved FROM depot_walks WHERE hops <= 2
QUALIFY row_number() OVER (PARTITION BY source, node_id ORDER BY dist_mm, hops) = 1
