SELECT node_id,
       (SELECT count(*) FROM arcs WHERE src = node_id)::INTEGER AS out_degree,
       (SELECT count(*) FROM arcs WHERE dst = node_id)::INTEGER AS in_degree,
       ((SELECT count(*) FROM links WHERE node_a = node_id)
        + (SELECT count(*) FROM links WHERE node_b = node_id))::INTEGER AS neighbours,
       (SELECT coalesce(string_agg(src, ' ' ORDER BY src), '') FROM arcs WHERE dst = node_id) AS predecessors
FROM vertices
