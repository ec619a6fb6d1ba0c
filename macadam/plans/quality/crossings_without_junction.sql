WITH lines AS (
  SELECT way_id, segment_no, round(src_lon * 1e7)::HUGEINT AS x1, round(src_lat * 1e7)::HUGEINT AS y1,
         round(dst_lon * 1e7)::HUGEINT AS x2, round(dst_lat * 1e7)::HUGEINT AS y2
  FROM located_segments JOIN roads USING (way_id)
  WHERE abs(src_lon - dst_lon) <= 180 AND len([t FOR t IN tags IF t.k IN ('bridge', 'tunnel') AND t.v <> 'no']) = 0)
SELECT a.way_id AS way_a, a.segment_no AS segment_a, b.way_id AS way_b, b.segment_no AS segment_b
FROM lines a JOIN lines b ON least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND greatest(a.x1, a.x2) >= least(b.x1, b.x2)
WHERE sign(b.way_id::HUGEINT - a.way_id) = 1
  AND sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
    * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
  AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
    * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
