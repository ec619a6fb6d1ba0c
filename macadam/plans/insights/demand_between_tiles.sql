SELECT floor(64 * p.lat)::INTEGER AS from_row, floor(64 * p.lon)::INTEGER AS from_col,
       floor(64 * q.lat)::INTEGER AS to_row, floor(64 * q.lon)::INTEGER AS to_col,
       count(*) AS requests, count(DISTINCT (source, target)) AS node_pairs, count(DISTINCT account_id) AS accounts
FROM requests JOIN nodes p ON p.node_id = source JOIN nodes q ON q.node_id = target
WHERE p.located AND q.located GROUP BY ALL
