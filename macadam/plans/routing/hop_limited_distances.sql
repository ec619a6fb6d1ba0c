SELECT source, node_id, dist_mm, hops FROM depot_walks
QUALIFY row_number() OVER (PARTITION BY source, node_id ORDER BY dist_mm, hops) = 1
