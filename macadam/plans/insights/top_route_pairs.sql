SELECT row_number() OVER (ORDER BY count(*) DESC, source, target)::INTEGER AS rank_no,
       source, target, count(*) AS requests
FROM requests WHERE source IS NOT NULL AND target IS NOT NULL GROUP BY source, target
QUALIFY rank_no <= 100
