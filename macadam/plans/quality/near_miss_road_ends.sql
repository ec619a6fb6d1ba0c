WITH ends AS (
  SELECT node_a AS node_id, min(node_b) AS linked_id
  FROM (SELECT node_a, node_b FROM links UNION ALL SELECT node_b, node_a FROM links)
  GROUP BY node_a HAVING count(*) = 1)
SELECT p.node_id, q.node_id AS near_id,
       $length AS gap_mm
FROM (FROM ends JOIN vertices USING (node_id)) p JOIN vertices q ON q.lat BETWEEN p.lat - 0.0001 AND p.lat + 0.0001
WHERE p.located AND q.located AND q.node_id NOT IN (p.node_id, linked_id)
QUALIFY row_number() OVER (PARTITION BY p.node_id ORDER BY gap_mm, near_id) = 1 AND gap_mm <= 5000
