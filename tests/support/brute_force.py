"""Pure-Python reference implementations of the graph algorithms, written for clarity rather than speed."""

from __future__ import annotations

import heapq
import math
import re
from collections import defaultdict


def parse_id(text):
    return (
        int(text)
        if text and re.fullmatch(r"-?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def read_coordinate(text):
    return float(text) if text and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def length_mm(a, b):
    lat_a, lon_a, lat_b, lon_b = (degrees or 0.0 for degrees in (*a, *b))
    cos_lat_product = math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b))
    haversine = (
        math.sin(math.radians(lat_b - lat_a) / 2) ** 2
        + cos_lat_product * math.sin(math.radians(lon_b - lon_a) / 2) ** 2
    )
    return math.floor(
        2 * 6_371_000_000 * math.asin(math.sqrt(min(max(haversine, 0), 1))) + 0.5
    )


def build_adjacency_list(arcs):
    """Build ``{src: [(dst, weight)]}`` from ``(src, dst, weight)`` triples."""
    adjacency = defaultdict(list)
    for src, dst, weight in arcs:
        adjacency[src].append((dst, weight))
    return adjacency


def shortest_path_tree(adjacency, source, targets=None, max_cost=math.inf):
    """Run Dijkstra up to ``max_cost`` or until all targets are settled; return ``{vertex: (cost, hops, pred)}`` in cost order."""
    tree = {}
    queue = [(0, 0, None, source)]
    pending_targets = set(targets or [])
    while queue and queue[0][0] <= max_cost and (pending_targets or targets is None):
        cost, hops, pred, vertex = heapq.heappop(queue)
        if vertex not in tree:
            tree[vertex] = (cost, hops, pred)
            pending_targets.discard(vertex)
            for dst, weight in adjacency.get(vertex, ()):
                heapq.heappush(queue, (cost + weight, hops + 1, vertex, dst))
    return tree


def compute_shortest_paths(vertices, arcs, pairs):
    """Return the shortest path for each pair as ``{(source, target): (status, cost, path)}``."""
    adjacency = build_adjacency_list(arcs)
    targets_by_source = defaultdict(set)
    results = {}
    for source, target in pairs:
        if target not in vertices:
            results[source, target] = ("unknown_target", None, None)
        elif source not in vertices:
            results[source, target] = ("unknown_source", None, None)
        else:
            targets_by_source[source].add(target)
    for source, targets in targets_by_source.items():
        tree = shortest_path_tree(adjacency, source, targets)
        for target in targets:
            path = [target]
            while target in tree and path[-1] != source:
                path.append(tree[path[-1]][2])
            is_reachable = target in tree
            results[source, target] = (
                ("ok", tree[target][0], path[::-1])
                if is_reachable
                else ("unreachable", None, None)
            )
    return results


def build_neighbour_sets(edges, both_ways=True):
    neighbours = defaultdict(set)
    for a, b, *_ in edges:
        neighbours[a].add(b)
        if both_ways:
            neighbours[b].add(a)
    return neighbours


def find_reachable_vertices(neighbours, start, max_hops=math.inf, excluded_edges=()):
    """Return the vertices within ``max_hops`` of ``start`` without traversing ``excluded_edges``."""
    visited, frontier, hops = {start}, {start}, 0
    while frontier and hops < max_hops:
        frontier = {
            b
            for a in frontier
            for b in neighbours.get(a, ())
            if b not in visited and (a, b) not in excluded_edges
        }
        visited |= frontier
        hops += 1
    return visited


def strongly_connected_components(vertices, successors, predecessors=None):
    """Map each vertex to the set of vertices in its strongly connected component."""
    component_by_vertex = {}
    for vertex in vertices:
        if vertex not in component_by_vertex:
            component = find_reachable_vertices(successors, vertex)
            if predecessors is not None:
                component &= find_reachable_vertices(predecessors, vertex)
            component_by_vertex.update(dict.fromkeys(component, component))
    return component_by_vertex


def kruskal(edges):
    """Return the minimum spanning forest of ``(a, b, length)`` edges."""
    component_by_vertex, forest = {}, []
    for a, b, length in sorted(edges, key=lambda edge: (edge[2], edge[0], edge[1])):
        smaller, larger = sorted(
            (
                component_by_vertex.setdefault(a, {a}),
                component_by_vertex.setdefault(b, {b}),
            ),
            key=len,
        )
        if smaller is not larger:
            forest.append((a, b, length))
            larger |= smaller
            component_by_vertex.update(dict.fromkeys(smaller, larger))
    return forest


def find_bridges(edges):
    """Return ``(a, b, size of the smaller side)`` for each bridge, using bidirectional BFS from each edge's endpoints."""
    neighbours = build_neighbour_sets(edges)
    bridges = []
    for a, b, *_ in edges:
        visited, queues = ({a}, {b}), ([a], [b])
        connected = False
        while not connected and queues[side := int(len(visited[1]) < len(visited[0]))]:
            vertex = queues[side].pop(0)
            discovered = {
                neighbour
                for neighbour in neighbours[vertex]
                if {vertex, neighbour} != {a, b}
            } - visited[side]
            connected = not discovered.isdisjoint(visited[1 - side])
            visited[side].update(discovered)
            queues[side].extend(discovered)
        if not connected:
            bridges.append((a, b, len(visited[side])))
    return bridges


def two_core(vertices, edges):
    neighbours, core = build_neighbour_sets(edges), set(vertices)
    while low_degree_vertices := {
        vertex for vertex in core if len(neighbours[vertex] & core) < 2
    }:
        core -= low_degree_vertices
    return core


def find_chains(vertices, arcs):
    """Return the paths between junctions or endpoints whose interior vertices are all degree-2 shape points."""
    successors = build_neighbour_sets(arcs, both_ways=False)
    neighbours = build_neighbour_sets(arcs)
    interior = {
        v
        for v in vertices
        if len(neighbours[v]) == 2
        and len(successors[v]) == sum(v in successors[u] for u in neighbours[v])
    }
    interior -= {
        v
        for v, component in strongly_connected_components(interior, neighbours).items()
        if component <= interior and v == min(component)
    }
    paths = [[src, dst] for src, dst, _ in arcs if src not in interior]
    for path in paths:
        while path[-1] in interior:
            path.extend(neighbours[path[-1]] - {path[-2]})
    return paths


def format_route(path):
    return None if path is None else " -> ".join(map(str, path))
