SELECT point_id, node_id, offset_mm FROM snapped
