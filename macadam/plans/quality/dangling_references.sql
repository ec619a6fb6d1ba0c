SELECT *, count(DISTINCT way_id) OVER (PARTITION BY missing_id) AS roads_affected
FROM (SELECT way_id, unnest(range(len(refs)))::INTEGER AS ref_no, unnest(refs) AS missing_id FROM roads)
WHERE missing_id IS NOT NULL AND missing_id NOT IN (SELECT node_id FROM nodes)
