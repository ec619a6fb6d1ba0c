WITH RECURSIVE
weighted AS (FROM by_length),
asked AS (SELECT 0 AS scenario, node_id AS source, node_id AS target FROM sites),
$search
SELECT depot_id, limit_m, count(DISTINCT b.node_id) AS vertices, count(dst) AS arcs,
       coalesce(sum(dist_mm), 0)::BIGINT AS length_mm
FROM (SELECT *, unnest([500, 2000, 5000]) AS limit_m FROM sites) s
LEFT JOIN best b ON source = s.node_id AND cost <= limit_m * 1000
LEFT JOIN arcs ON src = b.node_id AND dist_mm <= limit_m * 1000 - cost
GROUP BY ALL
