WITH RECURSIVE
closures AS (
  SELECT way_id, refs[1] AS from_node, refs[-1] AS to_node FROM roads
  WHERE from_node <> to_node
    AND from_node IN (SELECT node_id FROM vertices) AND to_node IN (SELECT node_id FROM vertices)),
reach(way_id, node_id, detour_mm) USING KEY (way_id, node_id) AS (
  SELECT way_id, from_node, 0::BIGINT FROM closures
  UNION ALL
  SELECT way_id, node_id, offer
  FROM (SELECT r.way_id, dst AS node_id, min(detour_mm + dist_mm) AS offer
        FROM reach r JOIN edges e ON src = node_id WHERE routable AND e.way_id <> r.way_id GROUP BY ALL)
  LEFT JOIN recurring.reach held USING (way_id, node_id)
  WHERE offer < coalesce(held.detour_mm, 2000001))
SELECT c.*, detour_mm FROM closures c LEFT JOIN reach r ON r.way_id = c.way_id AND node_id = to_node
