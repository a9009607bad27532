"""Test connected components, PageRank and neighbour searches against brute-force results."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from starloom.operators import components
from starloom.operators.pagerank import pagerank
from starloom.operators.proximity import edges_within_radius, nearest_within
from starloom.plans.treasures.jobs import treasure_rank
from starloom.sources.scratch import materialize
from tests.support import assert_same_rows, to_hex, read_rows, to_tuples

PLACE_SCHEMA = "id int, latitude double, longitude double, group int"


def brute_force_components(nodes, edges):
    members = {node: {node} for node in nodes}
    for a, b in edges:
        if members[a] is not members[b]:
            merged = members[a] | members[b]
            members.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in members.items()
    ]


def brute_force_pagerank(nodes, weights, iterations):
    out_weights, scores = Counter(), dict.fromkeys(nodes, 1 / max(len(nodes), 1))
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    for _ in range(iterations):
        dangling_share = sum(
            score / len(nodes)
            for node, score in scores.items()
            if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_share)
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def distance_km(a, b):
    half_dlat = math.radians(b[1] - a[1]) / 2
    half_dlon = math.radians(b[2] - a[2]) / 2
    cos_product = math.cos(math.radians(a[1])) * math.cos(math.radians(b[1]))
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(math.sin(half_dlat) ** 2 + cos_product * math.sin(half_dlon) ** 2)
        )
    )


def make_clustered_places():
    """Generate dense clusters with ~10 km gaps and sparse points at a pole and the antimeridian."""
    rng = random.Random(1)
    areas = [
        (50.0, 10.0, 0.01, 200),
        (50.107, 10.0, 0.01, 120),
        (50.218, 10.0, 0.01, 120),
        (50.0, 10.0, 0.0005, 40),
        (50.0, 11.0, 0.6, 100),
        (0.0, 180.0, 0.3, 60),
        (89.8, 0.0, 0.2, 20),
    ]
    positions = [
        (
            lat + rng.uniform(-jitter, jitter),
            (lon + rng.uniform(-jitter, jitter) + 180) % 360 - 180,
        )
        for lat, lon, jitter, count in areas
        for _ in range(count)
    ]
    positions += positions[::20]
    rng.shuffle(positions)
    return [
        (index, *position, int(index % 9 == 0))
        for index, position in enumerate(positions)
    ]


def test_connected_components_handles_long_chain_and_hub(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(components, "_EDGES_IN_MEMORY", 100)
    nodes = random.Random(0).sample(range(2000), 2000)
    chain = nodes[:300]
    hub = nodes[300]
    spokes = nodes[301:1800]
    pairs = nodes[1800:1900]
    edges = [
        *pairwise(chain),
        *((spoke, hub) for spoke in spokes),
        *zip(pairs[::2], pairs[1::2]),
    ]
    edges += [(hub, hub), *edges[:5]]
    actual_df = components.connected_components(
        spark.range(2000), spark.createDataFrame(edges, "x bigint, y bigint")
    )
    assert_same_rows(actual_df, brute_force_components(nodes, edges))


def test_partitioning_splits_hot_key_too_small_to_detect_by_sampling(
    spark, as_if_large
):
    edges_df = materialize(
        spark.range(600).selectExpr("if(id < 300, -1, id) AS a", "id AS b")
    )
    partition_ids = (
        components._partition_by_node(edges_df)
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert len(partition_ids) == 600 and max(Counter(partition_ids).values()) < 150


def test_pagerank_matches_brute_force_on_skewed_graph(spark, as_if_large):
    weights = {(0, node): 1 + node % 3 for node in range(1, 3000)}
    weights |= {(node, node * 7 % 3000): 2 for node in range(1, 2900)}
    edges = [(*pair, weight) for pair, weight in weights.items()]
    edges = materialize(
        spark.createDataFrame(edges, "source bigint, target bigint, weight bigint")
    )
    actual_df = pagerank(spark.range(3000), edges, iterations=3, damping=0.85)
    assert dict(actual_df.collect()) == pytest.approx(
        brute_force_pagerank(range(3000), weights, 3), 1e-9
    )


@pytest.mark.parametrize("data_set", ["usual", "odd", "empty"])
def test_treasure_rank_matches_brute_force(spark, data_sets, data_set):
    folder = data_sets[data_set]
    treasure_ids = {treasure["id"] for treasure in read_rows(folder, "treasure")}
    finds_by_hunter = defaultdict(list)
    for log in read_rows(folder, "treasure_log"):
        if log["log_type"] == 2 and log["hunter_id"] and log["log_time"]:
            if log["treasure_id"] in treasure_ids:
                finds_by_hunter[log["hunter_id"]].append(
                    (log["log_time"], log["id"], log["treasure_id"])
                )
    edges = [
        (a[2], b[2])
        for finds in finds_by_hunter.values()
        for a, b in pairwise(sorted(finds))
    ]
    edges = [(source, target) for source, target in edges if source != target]
    in_degrees = Counter(target for _, target in edges)
    scores = brute_force_pagerank(treasure_ids, Counter(edges), 20)
    expected = [
        (to_hex(node), in_degrees[node], score) for node, score in scores.items()
    ]
    assert_same_rows(treasure_rank(spark, folder), expected)


def test_nearest_within_matches_brute_force_in_dense_clusters(spark):
    places = make_clustered_places()
    sites, expected = places[::2], []
    for place in places:
        km, site_id = min(
            (distance_km(place, s), s[0]) for s in sites if s[3] == place[3]
        )
        if km <= 10:
            expected.append((place[0], site_id, km))
    places_df = materialize(spark.createDataFrame(places, PLACE_SCHEMA))
    assert len(sites) < len(expected) < len(places)
    assert_same_rows(
        nearest_within(places_df, places_df.filter("id % 2 = 0"), 10.0), expected
    )


def test_edges_within_radius_preserves_connectivity_with_fewer_edges(spark):
    places = make_clustered_places()
    ids = [place[0] for place in places]
    pairs_in_radius = [
        (a[0], b[0])
        for a, b in combinations(places, 2)
        if a[3] == b[3] and distance_km(a, b) <= 10
    ]
    edges = to_tuples(
        edges_within_radius(
            materialize(spark.createDataFrame(places, PLACE_SCHEMA)), 10.0
        )
    )
    assert brute_force_components(ids, edges) == brute_force_components(
        ids, pairs_in_radius
    )
    assert len(edges) < 2 * len(places) < len(pairs_in_radius) / 20


def test_clusters_connect_only_if_closest_pair_is_within_radius(spark):
    km_per_degree, places = 6371 * math.pi / 180, []
    for group, gap_km in enumerate([9.999, 10.001]):
        # Place a line of points on each side of the gap, with the lowest IDs at the far ends.
        for side in (-1, 1):
            for step in range(60, -1, -1):
                latitude = 45 + side * (gap_km / 2 + step / 100) / km_per_degree
                places.append((len(places), latitude, 7.0, group))
    edges = to_tuples(
        edges_within_radius(
            materialize(spark.createDataFrame(places, PLACE_SCHEMA)), 10.0
        )
    )
    clusters = {row[1:] for row in brute_force_components(range(len(places)), edges)}
    assert clusters == {(0, 122), (122, 61), (183, 61)}


def test_nearest_within_breaks_ties_by_lowest_id(spark):
    places_df = spark.createDataFrame(
        [(1, 0.0, 180.0, 0), (2, 90.0, 5.0, 0)], PLACE_SCHEMA
    )
    sites = [
        (7, 0.0, 179.9, 0),
        (6, 0.0, -179.9, 0),
        (9, 90.0, 5.0, 0),
        (8, 90.0, -77.0, 0),
    ]
    nearest_df = nearest_within(
        places_df, spark.createDataFrame(sites, PLACE_SCHEMA), 25.0
    )
    assert_same_rows(nearest_df.drop("distance_km"), [(1, 6), (2, 8)])
