SELECT way_id, highway, one_way, len(refs)::INTEGER AS ref_count,
       coalesce(array_to_string([coalesce(r::VARCHAR, '?') FOR r IN refs], ' '), '') AS refs
FROM roads
