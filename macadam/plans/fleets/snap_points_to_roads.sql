WITH lines AS (
  SELECT node_a, node_b, a.lat, a.lon + unnest([-360, 0, 360]) AS lon, b.lat - a.lat AS rise,
         b.lon - a.lon - CASE WHEN b.lon - a.lon > 180 THEN 360 WHEN b.lon - a.lon < -180 THEN -360 ELSE 0 END AS run,
         least(a.lat, b.lat) - 0.0005 AS south, greatest(a.lat, b.lat) + 0.0005 AS north
  FROM links JOIN vertices a ON a.node_id = node_a JOIN vertices b ON b.node_id = node_b WHERE a.located AND b.located),
planes AS (
  SELECT point_id, node_a, node_b, 111194.93::DOUBLE AS tall, tall * cos(radians(p.lat)) AS wide,
         (l.lon - p.lon) * wide AS x, (l.lat - p.lat) * tall AS y, run * wide AS dx, rise * tall AS dy
  FROM (FROM points WHERE located) p JOIN lines l ON p.lat BETWEEN south AND north),
nearest AS (
  SELECT point_id, node_a, node_b,
         if(dx = 0 AND dy = 0, 0, least(1, greatest(0, -(x * dx + y * dy) / (dx * dx + dy * dy)))) AS t,
         floor(sqrt(pow(x + t * dx, 2) + pow(y + t * dy, 2)) * 1000 + 0.5)::BIGINT AS offset_mm
  FROM planes WHERE offset_mm <= 50000
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY offset_mm, node_a, node_b) = 1)
SELECT point_id, node_a, node_b, offset_mm FROM points LEFT JOIN nearest USING (point_id)
