WITH RECURSIVE
touching AS MATERIALIZED (
  SELECT p.node_id, q.node_id AS other
  FROM vertices p JOIN vertices q ON q.lat BETWEEN p.lat - 0.00002 AND p.lat + 0.00002
  WHERE p.located AND q.located AND 1000 >=
        $length),
joined(node_id, kept_id) AS (
  SELECT node_id, node_id FROM touching GROUP BY node_id HAVING node_id = min(other)
  UNION
  SELECT other, kept_id FROM joined JOIN touching USING (node_id))
SELECT node_id, kept_id, count(*) OVER (PARTITION BY kept_id) AS group_size
FROM (SELECT node_id, min(kept_id) AS kept_id FROM joined GROUP BY node_id)
QUALIFY group_size > 1
