WITH tiled AS (
  SELECT node_id,
         {'r': if(located, floor(4 * lat), NULL)::INTEGER, 'c': if(located, floor(4 * lon), NULL)::INTEGER} AS tile
  FROM vertices)
SELECT p.tile.r AS tile_row, p.tile.c AS tile_col, count(DISTINCT p.node_id) AS vertices, count(dst) AS arcs,
       count(dst) FILTER (p.tile IS DISTINCT FROM q.tile) AS border_arcs,
       count(DISTINCT q.tile) FILTER (p.tile IS DISTINCT FROM q.tile) AS neighbour_tiles
FROM tiled p LEFT JOIN arcs ON src = p.node_id LEFT JOIN tiled q ON q.node_id = dst
GROUP BY ALL
