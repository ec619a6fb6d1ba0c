SELECT 'node' AS element_kind, node_id AS element_id, 'bad_id' AS fault
FROM map_nodes WHERE try_cast(regexp_extract(node_id, '^-?[0-9]+$') AS BIGINT) IS NULL
UNION SELECT 'node', node_id::VARCHAR, 'missing_coordinate' FROM nodes WHERE lat IS NULL OR lon IS NULL
UNION SELECT 'node', node_id::VARCHAR, 'out_of_range' FROM nodes WHERE abs(lat) > 90 OR abs(lon) > 180
UNION SELECT 'way', way_id::VARCHAR, 'too_short' FROM roads WHERE len(refs) < 2
UNION SELECT 'way', way_id::VARCHAR, 'bad_reference' FROM roads WHERE list_count(refs) < len(refs)
UNION SELECT 'way', way_id::VARCHAR, 'doubled_reference' FROM segments WHERE src = dst
UNION SELECT 'way', way_id::VARCHAR, 'repeated_key'
FROM roads WHERE list_unique([t.k FOR t IN tags]) < list_count([t.k FOR t IN tags])
