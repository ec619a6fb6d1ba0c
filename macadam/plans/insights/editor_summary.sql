SELECT n.editor_id, count(DISTINCT n.node_id) AS nodes, count(DISTINCT v.node_id) AS vertices,
       count(DISTINCT v.node_id) FILTER (NOT v.located) AS unlocated_vertices, count(DISTINCT way_id) AS roads,
       make_timestamp(epoch_us(max(n.edited_at))) AS last_edited_at
FROM nodes n
LEFT JOIN vertices v ON v.node_id = n.node_id
LEFT JOIN (SELECT way_id, unnest(refs) AS ref FROM roads) ON ref = n.node_id
GROUP BY n.editor_id
