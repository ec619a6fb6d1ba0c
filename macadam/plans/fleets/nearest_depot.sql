WITH RECURSIVE
weighted AS (FROM by_length),
asked AS (SELECT 0 AS scenario, node_id AS source, node_id AS target FROM sites),
$search
SELECT v.node_id, depot_id, cost AS dist_mm
FROM vertices v LEFT JOIN best USING (node_id) LEFT JOIN sites s ON s.node_id = source
QUALIFY row_number() OVER (PARTITION BY v.node_id ORDER BY cost, depot_id) = 1
