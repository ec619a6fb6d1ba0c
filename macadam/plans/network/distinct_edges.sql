SELECT src, dst, dist_mm, count(*) AS copies FROM edges GROUP BY ALL
