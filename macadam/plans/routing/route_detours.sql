WITH RECURSIVE
weighted AS (FROM by_length),
asked AS (
  SELECT 1 AS scenario, source, target, cost AS dist_mm, count(*) AS requests FROM routes WHERE hops > 0 GROUP BY ALL),
$search
SELECT source, target, requests, dist_mm, cost AS return_mm,
       if(p.located AND q.located,
          $length, NULL) AS straight_mm,
       dist_mm / nullif(straight_mm, 0) AS detour_ratio
FROM answers JOIN vertices p ON p.node_id = source JOIN vertices q ON q.node_id = target
