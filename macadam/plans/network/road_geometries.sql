WITH outlines AS (
  SELECT way_id, count(*) >= 2 AND bool_and(coalesce(located, false)) AS whole,
         'LINESTRING (' || string_agg(point_text, ', ' ORDER BY ref_no) || ')' AS wkt
  FROM (SELECT way_id, unnest(refs) AS node_id, generate_subscripts(refs, 1) AS ref_no FROM roads)
  LEFT JOIN nodes USING (node_id) GROUP BY way_id)
SELECT way_id, coalesce(whole, false) AS complete, if(whole, wkt, NULL) AS wkt, if(whole, total, NULL) AS length_mm
FROM roads
LEFT JOIN outlines USING (way_id)
LEFT JOIN (SELECT way_id, sum(dist_mm)::BIGINT AS total FROM located_segments GROUP BY way_id) USING (way_id)
