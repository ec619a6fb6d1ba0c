WITH RECURSIVE
drivable AS (
  FROM edges JOIN directions USING (way_id)
  WHERE routable AND is_forward
    AND coalesce(highway, '') NOT IN ('footway', 'cycleway', 'path', 'steps', 'pedestrian', 'proposed', 'construction')
    AND coalesce([t.v FOR t IN tags IF t.k = 'access'][1], '') NOT IN ('no', 'private')),
weighted AS (
  SELECT 0 AS scenario, src, dst, dist_mm AS weight FROM drivable WHERE usual_direction <> 'backward'
  UNION
  SELECT 0, dst, src, dist_mm FROM drivable WHERE usual_direction <> 'forward'),
asked AS (SELECT *, 0 AS scenario FROM requests),
$search
SELECT request_id, status, cost AS dist_mm, route FROM answers
