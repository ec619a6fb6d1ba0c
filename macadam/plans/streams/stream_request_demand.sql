SELECT date_trunc('hour', requested_at) AS hour_start, source, count(*) AS requests
FROM requests WHERE received_at BETWEEN requested_at AND requested_at + INTERVAL 1 HOUR GROUP BY ALL
