WITH RECURSIVE
hourly AS (
  SELECT way_id, hour(observed_at) AS scenario,
         floor(list(speed_kmh ORDER BY speed_kmh)[(count(*) + 1) // 2])::BIGINT AS hourly_kmh
  FROM readings GROUP BY ALL),
weighted AS (
  SELECT scenario, src, dst, (36 * dist_mm) // (10 * max(coalesce(hourly_kmh, kmh, 20))) AS weight
  FROM (SELECT *, unnest(range(-1, 24)) AS scenario FROM edges WHERE routable)
  LEFT JOIN speeds USING (way_id) LEFT JOIN hourly USING (way_id, scenario)
  GROUP BY scenario, src, dst, dist_mm),
asked AS (SELECT *, coalesce(hour(requested_at), -1) AS scenario FROM requests),
$search
SELECT request_id, hour(requested_at)::INTEGER AS departure_hour, status, cost AS travel_ms FROM answers
