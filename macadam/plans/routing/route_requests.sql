SELECT request_id, source, target, status, cost AS dist_mm, hops, route FROM routes
