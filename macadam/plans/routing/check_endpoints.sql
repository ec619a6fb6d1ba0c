SELECT request_id, source, target,
       coalesce(source IN (SELECT node_id FROM vertices), false) AS source_known,
       coalesce(target IN (SELECT node_id FROM vertices), false) AS target_known
FROM requests
