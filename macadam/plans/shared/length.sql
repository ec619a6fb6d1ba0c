-- The haversine length in millimetres between the rows named p and q.
list_transform(
  [greatest(0, least(1,
     pow(sin(radians(coalesce(q.lat, 0) - coalesce(p.lat, 0)) / 2), 2)
     + cos(radians(coalesce(p.lat, 0))) * cos(radians(coalesce(q.lat, 0)))
       * pow(sin(radians(coalesce(q.lon, 0) - coalesce(p.lon, 0)) / 2), 2)))],
  lambda h: floor(2 * 6371000 * atan2(sqrt(h), sqrt(1 - h)) * 1000 + 0.5)::BIGINT)[1]
