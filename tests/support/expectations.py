"""Result checks for jobs whose expected output cannot be expressed in SQL: one per job, valid for any dataset."""

from __future__ import annotations

import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cached_property
from itertools import combinations, pairwise, permutations
from xml.etree import ElementTree

import pytest

from macadam.plans.statements import with_shared_relations
from tests.support import brute_force as slow
from tests.support.comparison import assert_same_rows, connect_duckdb

CHECKS = {}
TRAIN_CUTOFF = datetime(2025, 3, 24)


def check(function):
    CHECKS[function.__name__] = function
    return function


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values[0] if len(values) == 1 else tuple(values))
    return groups


def parse_route(text):
    return [int(part) for part in text.split(" -> ")]


class InMemoryDataset:
    """A dataset directory loaded lazily into Python collections."""

    def __init__(self, data_dir: str):
        self.database = connect_duckdb(data_dir)

    def rows(self, query: str) -> list[tuple]:
        return self.database.sql(with_shared_relations(query)).fetchall()

    @cached_property
    def vertices(self):
        return {
            node: (lat, lon)
            for node, lat, lon in self.rows("SELECT node_id, lat, lon FROM vertices")
        }

    @cached_property
    def arcs(self):
        return self.rows("FROM arcs")

    @cached_property
    def lengths(self):
        return {(src, dst): length for src, dst, length in self.arcs}

    @cached_property
    def links(self):
        return self.rows("FROM links")

    @cached_property
    def requests(self):
        return {
            row[0]: row[1:]
            for row in self.rows("SELECT request_id, source, target FROM requests")
        }

    @cached_property
    def routes(self):
        return slow.compute_shortest_paths(
            self.vertices, self.arcs, self.requests.values()
        )

    @cached_property
    def extracts(self):
        files = self.rows("SELECT file_name, file_text FROM extract_files")
        return {
            name: ElementTree.fromstring(text.encode()) for name, text in sorted(files)
        }

    def current_elements(self, element_type: str):
        """Return ``{id: (file_name, element)}`` for each element's latest version, breaking ties by file name."""
        elements = [
            (name, element)
            for name, root in self.extracts.items()
            for element in root.findall(element_type)
        ]
        elements.sort(key=lambda entry: -int(entry[1].get("version")))
        latest = {
            slow.parse_id(element.get("id")): (name, element)
            for name, element in reversed(elements)
        }
        latest.pop(None, None)
        return latest

    def path_length(self, path):
        return sum(self.lengths[arc] for arc in pairwise(path))


def parse_coordinates(node):
    return slow.read_coordinate(node.get("lat")), slow.read_coordinate(node.get("lon"))


def parse_node_refs(way):
    return [slow.parse_id(node_ref.get("ref")) for node_ref in way.findall("nd")]


def parse_tags(element):
    return [(tag.get("k"), tag.get("v")) for tag in element.findall("tag")]


@check
def read_osm_nodes(rows, world):
    expected = [
        (
            name,
            slow.parse_id(node.get("id")),
            int(node.get("version")),
            *parse_coordinates(node),
            len(parse_tags(node)),
        )
        for name, root in world.extracts.items()
        for node in root.findall("node")
    ]
    assert_same_rows(rows, expected)


@check
def read_osm_ways(rows, world):
    expected = [
        (
            name,
            slow.parse_id(way.get("id")),
            int(way.get("version")),
            " ".join("?" if ref is None else str(ref) for ref in parse_node_refs(way)),
            "|".join(f"{k or ''}={v or ''}" for k, v in parse_tags(way)),
        )
        for name, root in world.extracts.items()
        for way in root.findall("way")
    ]
    assert_same_rows(rows, expected)


@check
def import_extracts(rows, world):
    imported_counts = [
        Counter(name for name, _ in world.current_elements(element_type).values())
        for element_type in ("node", "way")
    ]
    expected = []
    for name, root in world.extracts.items():
        nodes, ways = root.findall("node"), root.findall("way")
        outcome_counts = [
            imported_counts[0][name],
            imported_counts[1][name],
            sum(slow.parse_id(element.get("id")) is None for element in nodes + ways),
        ]
        expected.append(
            (
                name,
                len(nodes),
                len(ways),
                *outcome_counts,
                len(nodes + ways) - sum(outcome_counts),
            )
        )
    assert_same_rows(rows, expected)


@check
def run_routing_job(rows, world):
    nodes = {
        node_id: parse_coordinates(node)
        for node_id, (_, node) in world.current_elements("node").items()
    }
    edges = set()
    for _, way in world.current_elements("way").values():
        if "highway" in dict(parse_tags(way)):
            segments = [
                pair for pair in pairwise(parse_node_refs(way)) if None not in pair
            ]
            edges.update(
                segments,
                (
                    []
                    if ("oneway", "yes") in parse_tags(way)
                    else [pair[::-1] for pair in segments]
                ),
            )
    vertices = {endpoint for edge in edges for endpoint in edge} & nodes.keys()
    successors = slow.build_neighbour_sets(edges, both_ways=False)
    adjacency = [
        f"{vertex} " + " ".join(map(str, sorted(successors[vertex])))
        for vertex in sorted(vertices)
    ]

    pairs = []
    for _, text in sorted(world.rows("SELECT file_name, file_text FROM request_files")):
        lines = re.split(r"\r\n|\r|\n", text)
        for line in lines if lines[-1] else lines[:-1]:
            source, target, *_ = (line + " ").split(" ")
            pairs.append((slow.parse_id(source), slow.parse_id(target)))
    arcs = [
        (a, b, slow.length_mm(nodes[a], nodes[b]))
        for a, b in edges
        if a != b and {a, b} <= vertices
    ]
    shortest_paths = slow.compute_shortest_paths(vertices, arcs, pairs)
    routes = [
        (
            slow.format_route(shortest_paths[pair][2] or pair[1:])
            if pair[1] in vertices
            else ""
        )
        for pair in pairs
    ]
    outputs = {"adjacency": adjacency, "routes": routes}
    assert_same_rows(
        rows,
        [
            (name, line_number, line)
            for name in outputs
            for line_number, line in enumerate(outputs[name], 1)
        ],
    )


def label_components(component_by_vertex):
    labels = {
        id(component): min(component)
        for component in {
            id(component): component for component in component_by_vertex.values()
        }.values()
    }
    return [
        (vertex, labels[id(component)], len(component))
        for vertex, component in component_by_vertex.items()
    ]


@check
def connected_components(rows, world):
    assert_same_rows(
        rows,
        label_components(
            slow.strongly_connected_components(
                world.vertices, slow.build_neighbour_sets(world.links)
            )
        ),
    )


@check
def strong_components(rows, world):
    predecessors = slow.build_neighbour_sets(
        [(dst, src) for src, dst, _ in world.arcs], both_ways=False
    )
    expected = label_components(
        slow.strongly_connected_components(
            world.vertices,
            slow.build_neighbour_sets(world.arcs, both_ways=False),
            predecessors,
        )
    )
    largest_component_id = min(
        ((-size, component_id) for _, component_id, size in expected), default=(0, None)
    )[1]
    assert_same_rows(rows, [(*row, row[1] == largest_component_id) for row in expected])


@check
def contract_chains(rows, world):
    expected = [
        (
            path[0],
            path[1],
            path[-1],
            len(path) - 1,
            world.path_length(path),
            slow.format_route(path),
        )
        for path in slow.find_chains(world.vertices, world.arcs)
    ]
    assert_same_rows(rows, expected)


@check
def cul_de_sac_trees(rows, world):
    core = slow.two_core(world.vertices, world.links)
    adjacency = slow.build_adjacency_list(
        [*world.links, *((b, a, length) for a, b, length in world.links)]
    )
    visited = {vertex: (vertex, 0, 0) for vertex in core}
    stack = list(core)
    while stack:
        root, hops, distance = visited[vertex := stack.pop()]
        for neighbour, length in adjacency[vertex]:
            if neighbour not in visited:
                visited[neighbour] = (root, hops + 1, distance + length)
                stack.append(neighbour)
    assert_same_rows(
        rows,
        [
            (vertex, *visited.get(vertex, [None] * 3))
            for vertex in world.vertices.keys() - core
        ],
    )


@check
def critical_links(rows, world):
    assert_same_rows(rows, slow.find_bridges(world.links))


@check
def spanning_backbone(rows, world):
    assert_same_rows(rows, slow.kruskal(world.links))


@check
def partition_graph(rows, world):
    cell_by_node = {node: cell_id for node, cell_id, _ in rows}
    assert (
        len(rows) == len(cell_by_node) and cell_by_node.keys() == world.vertices.keys()
    )
    cell_sizes = Counter(cell_by_node.values())
    assert (
        None not in cell_sizes
        and max(cell_sizes.values(), default=0) <= 500
        and len(cell_sizes) <= 2 * math.ceil(len(cell_by_node) / 500)
    )
    cut_links = [
        (a, b) for a, b, _ in world.links if cell_by_node[a] != cell_by_node[b]
    ]
    assert len(cut_links) <= 0.05 * len(world.links)
    assert {node for node, _, on_border in rows if on_border} == {
        endpoint for link in cut_links for endpoint in link
    }


@check
def turn_restricted_routes(rows, world):
    out_edges = group_by_key(
        world.rows(
            "SELECT DISTINCT src, way_id, dst, dist_mm FROM edges WHERE routable"
        )
    )
    restrictions = defaultdict(list)
    for _, from_way, via, to_way, rule in world.rows("FROM turn_restrictions"):
        to_way_exists = any(
            way == to_way for way, _, _ in out_edges[slow.parse_id(via)]
        )
        if (
            from_way is not None
            and to_way_exists
            and (rule or "").startswith(("no_", "only_"))
        ):
            restrictions[slow.parse_id(via), from_way].append(
                (to_way, rule.startswith("only_"))
            )

    class TurnGraph:
        """Adjacency lookup over routing states.

        A state is ``(vertex, incoming_way)``; the start state is ``(vertex, inf)`` and the end state is ``(vertex,)``.
        """

        def get(self, state, _=None):
            if len(state) == 1:
                return []
            allowed_edges = [
                edge
                for edge in out_edges[state[0]]
                if all(
                    (edge[0] == way) == is_mandatory
                    for way, is_mandatory in restrictions[state]
                )
            ]
            return [
                (state[:1], 0),
                *(((dst, way), length) for way, dst, length in allowed_edges),
            ]

    targets_by_source = group_by_key(
        pair for pair in world.requests.values() if world.routes[pair][0] == "ok"
    )
    trees = {
        source: slow.shortest_path_tree(
            TurnGraph(), (source, math.inf), [(target,) for target in targets]
        )
        for source, targets in targets_by_source.items()
    }
    assert sorted(row[0] for row in rows) == sorted(world.requests)
    for request_id, status, length, route in rows:
        source, target = world.requests[request_id]
        if label := trees.get(source, {}).get((target,)):
            path, states = parse_route(route), {(source, math.inf)}
            assert (status, path[0], path[-1]) == ("ok", source, target)
            assert length == world.path_length(path) == label[0]
            for vertex in path[1:]:
                states = {
                    state
                    for prev_state in states
                    for state, _ in TurnGraph().get(prev_state)[1:]
                    if state[0] == vertex
                }
            assert states
        else:
            assert (status, length, route) == (
                world.routes[source, target][0].replace("ok", "unreachable"),
                None,
                None,
            )


@check
def alternative_routes(rows, world):
    for request_id, alternatives in group_by_key(rows).items():
        _, shortest_length, shortest_path = world.routes[world.requests[request_id]]
        assert sorted(alternative[2] for alternative in alternatives) in ([1], [1, 2])
        paths = [parse_route(alternative[-1]) for alternative in alternatives]
        for (_, _, _, length, shortest_mm, shared_mm, _), path in zip(
            alternatives, paths, strict=True
        ):
            assert (path[0], path[-1], len(set(path))) == (
                shortest_path[0],
                shortest_path[-1],
                len(path),
            )
            assert (
                shortest_mm
                == shortest_length
                <= world.path_length(path)
                == length
                <= 1.4 * shortest_length
            )
            assert shared_mm == sum(
                world.lengths[arc]
                for arc in set(pairwise(path)) & set(pairwise(shortest_path))
            )
        for path_a, path_b in combinations([shortest_path, *paths], 2):
            assert (
                sum(
                    world.lengths[arc]
                    for arc in set(pairwise(path_a)) & set(pairwise(path_b))
                )
                <= 0.7 * shortest_length
            )


@check
def build_shortcut_index(rows, world):
    lengths = group_by_key(((src, dst), length) for src, dst, length, *_ in rows)
    for src, dst, length, _, via, _, _ in rows:
        via_lengths = [a + b for a in lengths[src, via] for b in lengths[via, dst]]
        assert (
            length == world.lengths[src, dst] if via is None else length in via_lengths
        )
    upward_graph = slow.build_adjacency_list(
        row[:3] for row in rows if row[-1] != "down"
    )
    reversed_downward_graph = slow.build_adjacency_list(
        (dst, src, length)
        for src, dst, length, *_, direction in rows
        if direction != "up"
    )
    for (source, target), (status, length, _) in world.routes.items():
        if not status.startswith("unknown"):
            forward_tree, backward_tree = slow.shortest_path_tree(
                upward_graph, source
            ), slow.shortest_path_tree(reversed_downward_graph, target)
            candidate_lengths = [
                forward_tree[vertex][0] + backward_tree[vertex][0]
                for vertex in forward_tree.keys() & backward_tree.keys()
            ]
            assert min(candidate_lengths, default=None) == length


@check
def fleet_tours(rows, world):
    fleets = group_by_key(
        world.rows(
            "SELECT fleet_id, depot_id, node_id FROM sites SEMI JOIN vertices USING (node_id)"
        )
    )
    fleets.pop(None, None)
    pairs = [(a, b) for depots in fleets.values() for _, a in depots for _, b in depots]
    routes = slow.compute_shortest_paths(world.vertices, world.arcs, pairs)
    node_by_depot = dict(depot for depots in fleets.values() for depot in depots)

    def get_leg_lengths(order):
        return [
            routes[node_by_depot[a], node_by_depot[b]][1]
            for a, b in pairwise([*order, order[0]])
        ]

    tours = group_by_key(
        (fleet, stop_number, depot, leg_length)
        for depot, fleet, stop_number, leg_length in rows
    )
    assert tours.keys() == fleets.keys()
    for fleet, depots in fleets.items():
        stop_numbers, order, lengths = map(
            list, zip(*sorted(tours[fleet]), strict=True)
        )
        greedy_tour = [min(depots)[0]]
        stops = {
            depot
            for depot, _ in depots
            if None not in get_leg_lengths([greedy_tour[0], depot])
        }
        assert (stop_numbers, order[0], set(order), lengths) == (
            list(range(len(stops))),
            greedy_tour[0],
            stops,
            get_leg_lengths(order),
        )
        while unvisited := stops - set(greedy_tour):
            greedy_tour.append(
                min(
                    unvisited,
                    key=lambda depot: (
                        get_leg_lengths([greedy_tour[-1], depot])[0],
                        depot,
                    ),
                )
            )
        assert sum(lengths) <= sum(get_leg_lengths(greedy_tour))
        if len(stops) <= 8:
            assert sum(lengths) == min(
                sum(get_leg_lengths([order[0], *rest]))
                for rest in permutations(order[1:])
            )


@check
def match_traces(rows, world):
    traces, gap_count = group_by_key(sorted(rows)), 0
    for arcs in traces.values():
        assert [arc[0] for arc in arcs] == list(range(len(arcs)))
        assert all(
            world.lengths[src, dst] == length for _, src, dst, _, length, _ in arcs
        )
        assert all(
            (prev_arc[2] != arc[1]) == arc[5] for prev_arc, arc in pairwise(arcs)
        )
        gap_count += sum(arc[5] for arc in arcs)
    matched_links = {
        (trace_id, *sorted(arc[1:3]))
        for trace_id, arcs in traces.items()
        for arc in arcs
    }
    nearest_links = world.rows(
        """SELECT trace_id, node_a, node_b FROM points JOIN ($snap_points_to_roads) USING (point_id)
           WHERE recorded_at IS NOT NULL AND offset_mm < 20000"""
    )
    assert sum(link in matched_links for link in nearest_links) >= 0.85 * len(
        nearest_links
    )
    assert gap_count <= 0.05 * len(rows) + 1


@check
def approx_reach_counts(rows, world):
    successors = slow.build_neighbour_sets(world.arcs, both_ways=False)
    assert sorted(node for node, _ in rows) == sorted(world.vertices)
    errors = [
        (
            abs(
                estimate
                - (
                    exact_count := len(
                        slow.find_reachable_vertices(successors, node, 10)
                    )
                )
            ),
            exact_count,
        )
        for node, estimate in rows
    ]
    assert all(estimate >= 1 for _, estimate in rows)
    assert all(error <= max(0.5 * exact_count, 3) for error, exact_count in errors)
    assert sum(
        error <= max(0.15 * exact_count, 2) for error, exact_count in errors
    ) >= 0.95 * len(errors)


@check
def approx_betweenness(rows, world):
    adjacency = slow.build_adjacency_list(world.arcs)
    path_counts = Counter()
    pair_count = 0
    for source in world.vertices:
        tree = slow.shortest_path_tree(adjacency, source)
        descendant_counts = Counter()
        pair_count += len(tree) - 1
        for vertex in reversed(tree):
            if vertex != source:
                path_counts[vertex] += descendant_counts[vertex]
                descendant_counts[tree[vertex][2]] += descendant_counts[vertex] + 1
    assert sorted(node for node, _ in rows) == sorted(world.vertices)
    for node, estimate in rows:
        assert (
            abs(estimate - path_counts[node] / pair_count) <= 0.1
            if path_counts[node]
            else estimate == 0
        )
    assert (
        abs(sum(estimate for _, estimate in rows) * pair_count - path_counts.total())
        <= 0.15 * path_counts.total()
    )


@check
def approx_speed_percentiles(rows, world):
    speeds = group_by_key(
        sorted(
            world.rows(
                "SELECT way_id, speed_kmh FROM readings SEMI JOIN roads USING (way_id)"
            )
        )
    )
    assert sorted(row[:2] for row in rows) == [
        (way, len(values)) for way, values in speeds.items()
    ]
    for way, count, *estimates in rows:
        for quantile, estimate in zip((0.15, 0.5, 0.85), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in speeds[way][min_rank - 1 : max_rank]


@check
def approx_daily_demand(rows, world):
    requests = world.rows("SELECT requested_at::DATE, source, target FROM requests")
    pairs_by_day = group_by_key(row for row in requests if None not in row)
    assert sorted(row[:2] for row in rows) == sorted(
        (day, len(pairs)) for day, pairs in pairs_by_day.items()
    )
    for day, _, *estimates in rows:
        trailing_week_pairs = {
            pair
            for days_ago in range(7)
            for pair in pairs_by_day.get(day - timedelta(days_ago), [])
        }
        for estimate, distinct_values in zip(
            estimates,
            (
                {source for source, _ in pairs_by_day[day]},
                set(pairs_by_day[day]),
                trailing_week_pairs,
            ),
            strict=True,
        ):
            assert abs(estimate - len(distinct_values)) <= max(
                0.05 * len(distinct_values), 2
            )


@check
def learn_route_distance(rows, world):
    expected_ids = world.rows(
        f"""SELECT request_id FROM requests JOIN vertices p ON p.node_id = source JOIN vertices q ON q.node_id = target
            WHERE source <> target AND p.located AND q.located AND requested_at >= '{TRAIN_CUTOFF}'"""
    )
    assert sorted(row[:1] for row in rows) == sorted(expected_ids)
    errors = []
    for request_id, straight_line_mm, predicted_mm in rows:
        pair = world.requests[request_id]
        assert (
            straight_line_mm == slow.length_mm(*map(world.vertices.get, pair))
            and 0 <= predicted_mm < math.inf
        )
        if actual_mm := world.routes[pair][1]:
            errors.append(
                (
                    abs(predicted_mm - actual_mm) / actual_mm,
                    abs(straight_line_mm - actual_mm) / actual_mm,
                )
            )
    if len(errors) >= 100:
        model_error, baseline_error = map(statistics.median, zip(*errors, strict=True))
        assert model_error <= 0.75 * baseline_error


@check
def learn_road_speed(rows, world):
    query = "SELECT reading_id, way_id, highway, speed_kmh FROM readings JOIN roads USING (way_id) WHERE observed_at"
    train_rows, test_rows = (
        world.rows(f"{query} {comparison} '{TRAIN_CUTOFF}'")
        for comparison in ("<", ">=")
    )
    assert sorted(row[:2] for row in rows) == sorted(row[:2] for row in test_rows)
    predictions = {reading_id: speed for reading_id, _, speed in rows}
    assert all(1 <= speed <= 200 for speed in predictions.values())
    if len(rows) >= 100:
        mean_by_highway = {
            highway: statistics.fmean(speeds)
            for highway, speeds in group_by_key(row[2:] for row in train_rows).items()
        }
        global_mean = statistics.fmean(row[3] for row in train_rows)
        model_error = sum(
            abs(predictions[reading_id] - speed)
            for reading_id, _, _, speed in test_rows
        )
        assert model_error <= 0.9 * sum(
            abs(mean_by_highway.get(highway, global_mean) - speed)
            for _, _, highway, speed in test_rows
        )


@check
def learn_road_class(rows, world):
    assert_same_rows(
        [row[:2] for row in rows], world.rows("SELECT way_id, highway FROM roads")
    )
    label_counts = Counter(
        highway for _, highway, _ in rows if highway not in (None, "road")
    )
    assert all(predicted in label_counts for _, _, predicted in rows)
    if label_counts.total() >= 1000:
        correct_count = sum(highway == predicted for _, highway, predicted in rows)
        assert correct_count >= max(label_counts.values()) + 0.2 * label_counts.total()


@check
def cluster_request_origins(rows, world):
    origins = world.rows(
        "SELECT source, count(*), lat, lon FROM requests JOIN nodes ON node_id = source WHERE located GROUP BY ALL"
    )
    assert sorted(row[:2] for row in rows) == sorted(origin[:2] for origin in origins)
    coordinates = {source: (lat, lon) for source, _, lat, lon in origins}
    clusters = group_by_key((row[2:], *row[:2]) for row in rows)
    assert sorted(cluster_id for cluster_id, _, _ in clusters) == list(
        range(min(8, len(set(coordinates.values()))))
    )
    for (_, *centroid), members in clusters.items():
        x = y = z = 0.0
        for source, weight in members:
            lat, lon = map(math.radians, coordinates[source])
            x += weight * math.cos(lat) * math.cos(lon)
            y += weight * math.cos(lat) * math.sin(lon)
            z += weight * math.sin(lat)
            min_distance = min(
                slow.length_mm(coordinates[source], cluster[1:]) for cluster in clusters
            )
            assert (
                slow.length_mm(coordinates[source], centroid)
                <= 1.01 * min_distance + 10_000
            )
        expected_centroid = math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(
            math.atan2(y, x)
        )
        assert slow.length_mm(expected_centroid, centroid) <= 10_000


@check
def write_road_extract(rows, world):
    def format_tags(tags):
        text = "|".join(
            f"{tag['k'] or ''}={tag['v'] or ''}" for tag in tags or [] if tag
        )
        return re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]", "\ufffd", text)

    ways = {
        row[0]: row
        for row in world.rows(
            "SELECT way_id, revision, refs, tags FROM map_ways ORDER BY revision"
        )
    }
    nodes = world.rows(
        "SELECT node_id, revision, lat, lon, tags FROM map_nodes ORDER BY revision"
    )
    nodes, expected, referenced_ids = (
        {slow.parse_id(row[0]): row[1:] for row in nodes},
        [],
        set(),
    )
    for (way_id,) in world.rows("SELECT way_id FROM roads"):
        _, revision, refs, tags = ways[way_id]
        referenced_ids.update(node_ids := [slow.parse_id(ref) for ref in refs or []])
        text = " ".join("?" if ref is None else str(ref) for ref in node_ids)
        expected.append(("way", way_id, revision, None, None, text, format_tags(tags)))
    for node_id in referenced_ids & nodes.keys() - {None}:
        revision, *coordinates, tags = nodes[node_id]
        expected.append(
            (
                "node",
                node_id,
                revision,
                *map(slow.read_coordinate, coordinates),
                None,
                format_tags(tags),
            )
        )
    assert_same_rows(rows, expected)


@check
def choose_depot_sites(rows, world):
    reverse_adjacency = slow.build_adjacency_list(
        (dst, src, length) for src, dst, length in world.arcs
    )
    demand = Counter(
        target for _, target in world.requests.values() if target in world.vertices
    )
    trees = (
        (node, slow.shortest_path_tree(reverse_adjacency, node, max_cost=500_000))
        for node in demand
    )
    depots = {node for (node,) in world.rows("SELECT node_id FROM sites")}
    candidates_by_node = {node: tree for node, tree in trees if depots.isdisjoint(tree)}
    uncovered, selected_sites = set(candidates_by_node), set()
    while gains := Counter(
        site for node in uncovered for site in candidates_by_node[node]
    ):
        selected_sites.add(
            best_site := min(gains, key=lambda site: (-gains[site], site))
        )
        uncovered = {
            node for node in uncovered if best_site not in candidates_by_node[node]
        }
    nearest_sites = {
        node: min((tree[site][0], site) for site in selected_sites & tree.keys())
        for node, tree in candidates_by_node.items()
    }
    assert_same_rows(
        rows,
        [
            (node, demand[node], site, length)
            for node, (length, site) in nearest_sites.items()
        ],
    )


@check
def assign_traffic(rows, world):
    demand = Counter(
        pair
        for pair in world.requests.values()
        if pair[0] != pair[1] and world.routes[pair][2]
    )
    assigned_trips = Counter()
    arc_flows = Counter()
    near_optimal_trips = 0
    for source, target, route, trips, _, _ in rows:
        assigned_trips[source, target] += trips
        arc_flows.update(dict.fromkeys(pairwise(parse_route(route)), trips))
    assert len({row[:3] for row in rows}) == len(rows) and dict(
        assigned_trips
    ) == pytest.approx(dict(demand))
    costs = {
        arc: length * (1 + arc_flows[arc] / 50) for arc, length in world.lengths.items()
    }
    min_cost_routes = slow.compute_shortest_paths(
        world.vertices, [(*arc, cost) for arc, cost in costs.items()], demand
    )
    for source, target, route, trips, length, cost in rows:
        path = parse_route(route)
        assert (path[0], path[-1], len(set(path)), world.path_length(path)) == (
            source,
            target,
            len(path),
            length,
        )
        assert trips > 0 and cost == pytest.approx(sum(map(costs.get, pairwise(path))))
        near_optimal_trips += trips * (
            cost <= 1.02 * min_cost_routes[source, target][1]
        )
    assert near_optimal_trips >= 0.95 * demand.total()


@check
def speeds_from_traces(rows, world):
    assert len({row[:2] for row in rows}) == len(rows)
    assert all(
        (src, dst) in world.lengths and count > 0 and 0 < speed < math.inf
        for src, dst, count, speed in rows
    )
