-- The road graph of `nodes` and `ways`.
roads AS (SELECT *, [t.v FOR t IN tags IF t.k = 'highway'][1] AS highway FROM ways WHERE is_road),
segments AS (
  FROM (SELECT way_id, unnest(range(len(refs)))::INTEGER AS segment_no, unnest(refs) AS src, unnest(refs[2:]) AS dst,
               one_way
        FROM roads)
  WHERE src IS NOT NULL AND dst IS NOT NULL),
directed AS (
  SELECT way_id, segment_no, true AS is_forward, src, dst FROM segments
  UNION ALL
  SELECT way_id, segment_no, false, dst, src FROM segments WHERE NOT one_way),
padded AS (FROM directed UNION ALL BY NAME (SELECT dst AS src FROM directed EXCEPT SELECT src FROM directed)),
edges AS (
  SELECT padded.*, p.lat AS src_lat, p.lon AS src_lon, q.lat AS dst_lat, q.lon AS dst_lon,
         q.node_id IS NOT NULL AND src <> dst AS routable,
         $length AS dist_mm
  FROM padded JOIN nodes p ON p.node_id = src LEFT JOIN nodes q ON q.node_id = dst),
vertices AS (FROM nodes WHERE node_id IN (SELECT src FROM edges)),
arcs AS (SELECT DISTINCT src, dst, dist_mm FROM edges WHERE routable),
links AS (SELECT DISTINCT least(src, dst) AS node_a, greatest(src, dst) AS node_b, dist_mm FROM arcs),
adjacency AS (
  SELECT src, coalesce(string_agg(dst, ' ' ORDER BY dst), '') AS neighbours
  FROM (SELECT DISTINCT src, dst FROM edges) GROUP BY src)
