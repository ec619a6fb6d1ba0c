WITH edited_arcs AS (
  WITH nodes AS (FROM edited_nodes), ways AS (FROM edited_ways),
  $graph
  FROM arcs)
SELECT src, dst,
       CASE WHEN a.dist_mm IS NULL THEN 'added' WHEN b.dist_mm IS NULL THEN 'removed'
            ELSE 'reweighted' END AS arc_change,
       a.dist_mm AS old_dist_mm, b.dist_mm AS new_dist_mm
FROM arcs a FULL JOIN edited_arcs b USING (src, dst)
WHERE a.dist_mm IS DISTINCT FROM b.dist_mm
