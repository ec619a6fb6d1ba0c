WITH tree AS (
  FROM landmark_trees WHERE scenario = 0 AND source = (SELECT first(node_id ORDER BY landmark_id) FROM marks))
SELECT (len(path) - 1)::INTEGER AS step_no, node_id, lat, lon, cost AS dist_mm
FROM tree JOIN vertices USING (node_id)
WHERE node_id IN (SELECT unnest(path) FROM tree WHERE node_id = (SELECT last(node_id ORDER BY landmark_id) FROM marks))
