SELECT way_id, segment_no, is_forward, src, dst FROM directed
