SELECT dst AS node_id, count(*) AS entering_edges, dst IN (SELECT node_id FROM nodes) AS declared
FROM directed WHERE dst NOT IN (SELECT src FROM directed) GROUP BY dst
