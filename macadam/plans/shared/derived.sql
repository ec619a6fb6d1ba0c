-- Relations that several statements need. Scenario 0 follows the arcs and scenario 1 runs against them.
by_length AS (
  SELECT 0 AS scenario, src, dst, dist_mm AS weight FROM arcs UNION ALL SELECT 1, dst, src, dist_mm FROM arcs),
routes AS MATERIALIZED (
  WITH RECURSIVE weighted AS (FROM by_length), asked AS (SELECT *, 0 AS scenario FROM requests),
  $search
  FROM answers),
landmark_trees AS (
  WITH RECURSIVE weighted AS (FROM by_length),
  asked AS (SELECT unnest([0, 1]) AS scenario, node_id AS source, node_id AS target FROM marks),
  $search
  FROM best),
route_steps AS MATERIALIZED (
  SELECT request_id, account_id, unnest(range(hops)) AS arc_no, unnest(path[:-2]) AS src, unnest(path[2:]) AS dst
  FROM routes WHERE hops > 0),
route_arcs AS (FROM route_steps JOIN arcs USING (src, dst)),
depot_walks AS (
  WITH RECURSIVE walks(source, node_id, dist_mm, hops, pred) AS (
    SELECT node_id, node_id, 0::BIGINT, 0, NULL::BIGINT FROM vertices WHERE node_id IN (SELECT node_id FROM sites)
    UNION ALL
    SELECT source, dst, min(w.dist_mm + a.dist_mm), hops + 1, arg_min(src, (w.dist_mm + a.dist_mm, src))
    FROM walks w JOIN arcs a ON src = node_id WHERE hops < 8 GROUP BY source, dst, hops)
  FROM walks),
located_segments AS (
  FROM edges
  WHERE is_forward AND abs(src_lat) <= 90 AND abs(dst_lat) <= 90 AND abs(src_lon) <= 180 AND abs(dst_lon) <= 180),
directions AS (
  SELECT *, [t.v FOR t IN tags IF t.k = 'oneway'][1] AS oneway_value,
         CASE WHEN lower(trim(oneway_value, ' ')) IN ('yes', 'true', '1') THEN 'forward'
              WHEN lower(trim(oneway_value, ' ')) IN ('-1', 'reverse') THEN 'backward'
              WHEN oneway_value IS NULL AND len([t FOR t IN tags IF t.k = 'junction' AND t.v = 'roundabout']) > 0
                THEN 'forward'
              ELSE 'both' END AS usual_direction
  FROM roads),
speeds AS (
  SELECT way_id, floor(list(speed_kmh ORDER BY speed_kmh)[(count(*) + 1) // 2])::BIGINT AS kmh
  FROM readings GROUP BY way_id),
snapped AS (
  SELECT point_id, node_id, offset_mm
  FROM points LEFT JOIN (
    SELECT point_id, node_id,
           $length AS offset_mm
    FROM (FROM points WHERE located) p
    JOIN (FROM vertices WHERE located) q ON q.lat BETWEEN p.lat - 0.001 AND p.lat + 0.001
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY offset_mm, node_id) = 1 AND offset_mm <= 100000
  ) USING (point_id))
