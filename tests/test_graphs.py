"""Tests for graph algorithms against dense-matrix reference implementations."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tests.compare import connect
from tripmetrics.operators import graphs, walks
from tripmetrics.operators.communities import detect_communities
from tripmetrics.queries import flows
from tripmetrics.queries.views import LAYER_CTES, in_city
from tripmetrics.sources.scratch import workspace


def create_edges_df(spark, edges, value_col: str = "weight"):
    return spark.createDataFrame(
        list(edges), f"source long, target long, {value_col} long"
    )


def to_adjacency_matrix(edges) -> tuple[list, np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, value in edges:
        matrix[node_index[source], node_index[target]] += value
    return nodes, matrix


def reference_pagerank(edges) -> dict:
    nodes, weights = to_adjacency_matrix(edges)
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, ranks / ranks.sum()))


def reference_shortest_paths(edges) -> set[tuple]:
    """Run Floyd-Warshall, encoding the hop count in the cost's last three digits to break ties."""
    nodes, costs = to_adjacency_matrix(edges)
    distances = np.where(costs > 0, costs * 1000 + 1, np.inf)
    for via in range(len(nodes)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    return {
        (nodes[i], nodes[j], *divmod(int(distances[i, j]), 1000))
        for i, j in zip(*np.nonzero(np.isfinite(distances)))
        if i != j
    }


def assert_modularity_near_optimal(
    edges, assignments, seeds: dict, slack: float
) -> None:
    nodes, weights = to_adjacency_matrix(edges)
    weights += weights.T
    degrees = weights.sum(axis=1)
    modularity_matrix = (
        weights - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()

    def modularity(labels) -> float:
        return modularity_matrix[np.equal.outer(labels, labels)].sum()

    assert [(node, weight) for node, weight, _ in sorted(assignments)] == list(
        zip(nodes, degrees)
    )
    labels = np.array([community for _, _, community in sorted(assignments)])
    assert all(
        nodes[list(labels).index(community)] == community for community in labels
    )
    score = modularity(labels)
    assert score >= modularity(np.array([seeds[node] for node in nodes])) - 1e-12
    for community in set(labels):
        masks = [
            *np.eye(len(nodes), dtype=bool),
            *(labels == other for other in set(labels)),
        ]
        assert all(
            modularity(np.where(mask, community, labels)) <= score + slack
            for mask in masks
        )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(5).sample(range(100, 400), 300)
    edges = [
        *itertools.pairwise(chain),
        *((leaf, 50) for leaf in range(10, 50)),
        (2, 1),
        (7, 7),
    ]
    edges_df = spark.createDataFrame(edges, "source long, target long")
    expected = (
        {2: 1} | dict.fromkeys(range(11, 51), 10) | dict.fromkeys(range(101, 400), 100)
    )
    with workspace(spark, "components") as scratch:
        actual = graphs.connected_components(edges_df, scratch).collect()
    assert sorted(actual) == sorted(expected.items())


def test_shortest_paths_prefer_fewer_hops_and_have_no_hop_limit(spark):
    rng = random.Random(2)
    pairs = rng.sample(list(itertools.permutations(range(15), 2)), 50)
    edges = [(*pair, rng.randint(1, 4)) for pair in pairs]
    edges += [(node, node + 1, 1) for node in range(14, 60)] + [
        (20, 60, 41),
        (20, 30, 10),
    ]
    actual = graphs.shortest_paths(create_edges_df(spark, edges, "cost")).collect()
    assert sorted(actual) == sorted(reference_shortest_paths(edges))


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(0, leaf, 1) for leaf in range(1, 30)],
        [(1, 2, 1), (2, 1, 1), (3, 3, 5), (4, 1, 2), (4, 3, 1), (4, 5, 1), (6, 4, 1)],
        [(99, 0, 1), *((node, (node + 1) % 11, 1) for node in range(11))],
    ],
    ids=["nothing", "dead ends", "traps", "ring"],
)
def test_page_rank_matches_reference(spark, edges):
    actual = dict(walks.page_rank(create_edges_df(spark, edges)).collect())
    assert actual == pytest.approx(reference_pagerank(edges), rel=1e-8)


@pytest.mark.parametrize(
    "seed_of", [str, lambda node: "ab"[node % 2]], ids=["alone", "crosswise"]
)
def test_community_detection_converges_to_local_optimum(spark, seed_of):
    cliques = [range(start, start + 5) for start in (0, 5, 10)]
    edges = [
        (*pair, 3) for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    edges += [(4, 5, 1), (10, 9, 1), (20, 21, 1)]
    seeds = {node: seed_of(node) for node in range(25)}
    seeds_df = spark.createDataFrame(seeds.items(), "node long, seed string")
    assignments = detect_communities(create_edges_df(spark, edges), seeds_df).collect()
    assert_modularity_near_optimal(edges, assignments, seeds, slack=1e-3)


def test_fastest_connections_match_reference_shortest_paths(spark, city_tables):
    edges = connect(city_tables).sql(
        f"""{LAYER_CTES}
        SELECT pulocationid, dolocationid, list_sort(list(seconds))[(count(*) + 1) // 2]
        FROM routed WHERE pulocationid <> dolocationid GROUP BY 1, 2 HAVING count(*) >= 3"""
    )
    actual = flows.fastest_connections(spark, city_tables).collect()
    assert sorted(actual) == sorted(reference_shortest_paths(edges.fetchall()))


def test_flow_ranks_match_reference_pagerank(spark, city_tables):
    edges = connect(city_tables).sql(f"""{LAYER_CTES}
        SELECT (floor(pickup_longitude * 256), floor(pickup_latitude * 256)),
            (floor(dropoff_longitude * 256), floor(dropoff_latitude * 256)), 1
        FROM gps_silver WHERE {in_city("pickup")} AND {in_city("dropoff")}""")
    actual = {
        (x, y): rank
        for x, y, rank in flows.flow_rank_cells(spark, city_tables).collect()
    }
    assert actual == pytest.approx(reference_pagerank(edges.fetchall()), rel=1e-7)


def test_flow_communities_are_deterministic_and_no_worse_than_boroughs(
    spark, city_tables
):
    conn = connect(city_tables)
    edges = conn.sql(f"""{LAYER_CTES}
        SELECT pulocationid, dolocationid, count(*) FROM silver
        WHERE pulocationid <> dolocationid AND pickup_latitude + dropoff_latitude IS NOT NULL
        GROUP BY 1, 2""").fetchall()
    boroughs = dict(
        conn.sql("SELECT location_id, borough FROM location_centroids").fetchall()
    )
    first_run, second_run = (
        flows.flow_communities(spark, city_tables).collect() for _ in range(2)
    )
    assert_modularity_near_optimal(edges, first_run, boroughs, slack=1e-3)
    assert sorted(second_run) == sorted(first_run)
