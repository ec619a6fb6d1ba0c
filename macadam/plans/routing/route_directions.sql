WITH named AS (
  SELECT route_arcs.*, [t.v FOR t IN tags IF t.k = 'name'][1] AS street_name
  FROM route_arcs
  JOIN (SELECT src, dst, min(way_id) AS way_id FROM directed GROUP BY ALL) USING (src, dst)
  JOIN roads USING (way_id)),
runs AS (SELECT *, arc_no - row_number() OVER (PARTITION BY request_id, street_name ORDER BY arc_no) AS run FROM named)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY min(arc_no))::INTEGER AS leg_no, street_name,
       arg_min(src, arc_no) AS from_node, arg_max(dst, arc_no) AS to_node, count(*)::INTEGER AS hops,
       sum(dist_mm)::BIGINT AS dist_mm
FROM runs GROUP BY request_id, street_name, run
