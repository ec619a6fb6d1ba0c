WITH nodes AS (FROM edited_nodes), ways AS (FROM edited_ways),
$graph
SELECT src, neighbours FROM adjacency
