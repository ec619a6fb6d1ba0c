WITH RECURSIVE
weighted AS (FROM by_length),
asked AS (
  SELECT trace_id, 0 AS scenario, first(node_id ORDER BY recorded_at, point_id) AS source,
         last(node_id ORDER BY recorded_at, point_id) AS target
  FROM points JOIN snapped USING (point_id) WHERE located AND recorded_at IS NOT NULL GROUP BY trace_id),
$search
SELECT trace_id, source, target, status, cost AS dist_mm, route FROM answers
