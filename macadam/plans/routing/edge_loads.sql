SELECT src, dst, count(*) AS requests, count(DISTINCT account_id) AS accounts, dist_mm FROM route_arcs GROUP BY ALL
