SELECT node_id, lat, lon, located FROM nodes
