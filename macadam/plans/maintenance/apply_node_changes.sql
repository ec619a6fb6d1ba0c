SELECT node_id, lat, lon, revision, change_id IS NOT NULL AS changed FROM edited_nodes
