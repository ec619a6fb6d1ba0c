SELECT way_id, revision, coalesce(array_to_string([coalesce(r::VARCHAR, '?') FOR r IN refs], ' '), '') AS refs,
       is_road, one_way, change_id IS NOT NULL AS changed
FROM edited_ways
