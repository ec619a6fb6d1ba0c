SELECT src, row_number() OVER (ORDER BY src) AS line_no, src || ' ' || neighbours AS line_text FROM adjacency
