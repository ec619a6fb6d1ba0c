WITH uses AS (SELECT DISTINCT way_id, tag.k AS tag_key, tag.v FROM (SELECT way_id, unnest(tags) AS tag FROM roads)),
favourites AS (
  SELECT tag_key, v AS top_value, count(*) AS top_value_roads FROM uses WHERE v IS NOT NULL GROUP BY tag_key, v
  QUALIFY row_number() OVER (PARTITION BY tag_key ORDER BY top_value_roads DESC, v) = 1)
SELECT tag_key, count(DISTINCT way_id) AS roads, count(DISTINCT v) AS distinct_values, top_value,
       coalesce(top_value_roads, 0) AS top_value_roads
FROM uses LEFT JOIN favourites USING (tag_key) WHERE tag_key IS NOT NULL GROUP BY ALL
