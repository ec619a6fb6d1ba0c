SELECT way_id, coalesce(array_to_string([coalesce(r::VARCHAR, '?') FOR r IN refs], ' '), '') AS refs FROM ways
