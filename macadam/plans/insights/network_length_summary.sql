SELECT CASE grouping(highway, one_way) WHEN 0 THEN 'detail' WHEN 1 THEN 'class' ELSE 'total' END AS grouping_level,
       highway, one_way, count(DISTINCT way_id) AS roads, count(dist_mm) AS segments,
       coalesce(sum(dist_mm), 0)::BIGINT AS length_mm
FROM roads LEFT JOIN located_segments USING (way_id) GROUP BY ROLLUP (highway, one_way)
