SELECT source, node_id, cost AS dist_mm, (len(path) - 1)::INTEGER AS hops, path[-2] AS pred
FROM landmark_trees WHERE scenario = 0
