WITH RECURSIVE
weighted AS (
  SELECT 0 AS scenario, src, dst, (36 * dist_mm) // (10 * max(coalesce(kmh, 20))) AS weight
  FROM edges LEFT JOIN speeds USING (way_id) WHERE routable GROUP BY src, dst, dist_mm),
asked AS (SELECT *, 0 AS scenario FROM requests),
$search
SELECT request_id, status, cost AS travel_ms, route FROM answers
