WITH RECURSIVE
named AS (
  SELECT way_id, refs, [t.v FOR t IN tags IF t.k = 'name'][1] AS street_name FROM roads WHERE street_name <> ''),
visits AS (SELECT way_id, street_name, unnest(refs) AS node_id FROM named),
joined(way_id, other) AS (
  SELECT way_id, way_id FROM named
  UNION
  SELECT j.way_id, b.way_id
  FROM joined j JOIN visits a ON a.way_id = j.other JOIN visits b USING (street_name, node_id))
SELECT street_id, street_name, count(DISTINCT way_id) AS ways, coalesce(sum(dist_mm), 0)::BIGINT AS length_mm
FROM (SELECT way_id, min(other) AS street_id FROM joined GROUP BY way_id)
JOIN named USING (way_id) LEFT JOIN located_segments USING (way_id)
GROUP BY ALL
