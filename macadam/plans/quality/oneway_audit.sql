SELECT way_id, oneway_value, if(one_way, 'forward', 'both') AS job_direction, usual_direction
FROM directions WHERE job_direction <> usual_direction
