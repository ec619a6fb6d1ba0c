-- Best routes over `weighted(scenario, src, dst, weight)` for the rows of `asked(scenario, source, target)`.
-- All offers of one iteration have equally many arcs, so strict improvement keeps the fewest.
best(scenario, source, node_id, cost, path) USING KEY (scenario, source, node_id) AS (
  SELECT DISTINCT scenario, source, source, 0::BIGINT, [source]
  FROM asked WHERE source IN (SELECT node_id FROM vertices)
  UNION ALL
  SELECT o.scenario, o.source, o.node_id, o.offer.cost, o.offer.path
  FROM (SELECT b.scenario, b.source, w.dst AS node_id,
               min({'cost': b.cost + w.weight, 'pred': w.src, 'path': list_append(b.path, w.dst)}) AS offer
        FROM best b JOIN weighted w ON w.src = b.node_id AND w.scenario = b.scenario GROUP BY ALL) o
  LEFT JOIN recurring.best held USING (scenario, source, node_id)
  WHERE held.cost IS NULL OR o.offer.cost < held.cost),
answers AS (
  SELECT a.*, b.cost, b.path, (len(b.path) - 1)::INTEGER AS hops, array_to_string(b.path, ' -> ') AS route,
         CASE WHEN t.node_id IS NULL THEN 'unknown_target' WHEN s.node_id IS NULL THEN 'unknown_source'
              WHEN b.cost IS NULL THEN 'unreachable' ELSE 'ok' END AS status
  FROM asked a
  LEFT JOIN vertices s ON s.node_id = a.source
  LEFT JOIN vertices t ON t.node_id = a.target
  LEFT JOIN best b ON b.scenario = a.scenario AND b.source = a.source AND b.node_id = a.target)
