WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY way_id ORDER BY observed_at DESC, reading_id DESC) AS age
  FROM readings WHERE observed_at IS NOT NULL AND way_id IN (SELECT way_id FROM roads))
SELECT way_id, max(observed_at) AS last_observed_at, arg_min(speed_kmh, age) AS last_kmh,
       count(*)::INTEGER AS readings_used, avg(speed_kmh) AS live_kmh
FROM ranked WHERE age <= 5 GROUP BY way_id
