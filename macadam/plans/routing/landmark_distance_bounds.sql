WITH known AS (
  FROM requests WHERE source IN (SELECT node_id FROM vertices) AND target IN (SELECT node_id FROM vertices))
SELECT request_id,
       greatest(0, max(t.cost - s.cost) FILTER (s.scenario = 0 AND t.scenario = 0),
                   max(s.cost - t.cost) FILTER (s.scenario = 1 AND t.scenario = 1)) AS lower_mm,
       min(s.cost + t.cost) FILTER (s.scenario = 1 AND t.scenario = 0) AS upper_mm
FROM known r
LEFT JOIN landmark_trees s ON s.node_id = r.source
LEFT JOIN landmark_trees t ON t.node_id = r.target AND t.source = s.source
GROUP BY request_id
