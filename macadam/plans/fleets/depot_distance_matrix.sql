WITH RECURSIVE
weighted AS (FROM by_length),
asked AS (
  SELECT a.depot_id AS from_depot, b.depot_id AS to_depot, fleet_id,
         0 AS scenario, a.node_id AS source, b.node_id AS target
  FROM sites a JOIN sites b USING (fleet_id) WHERE a.depot_id <> b.depot_id),
$search
SELECT from_depot, to_depot, fleet_id, status, cost AS dist_mm FROM answers
