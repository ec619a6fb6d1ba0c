SELECT node_id, lat, lon FROM vertices
