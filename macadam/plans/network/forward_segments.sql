SELECT way_id, segment_no, src, dst FROM directed WHERE is_forward
