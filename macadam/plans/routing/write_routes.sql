SELECT row_number() OVER (ORDER BY request_id) AS line_no,
       CASE status WHEN 'ok' THEN route WHEN 'unknown_target' THEN '' ELSE target::VARCHAR END AS line_text
FROM routes
