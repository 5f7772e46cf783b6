"""Tests for embedding deduplication against brute-force cosine similarity."""

from __future__ import annotations

import math

import numpy as np

from tests.llm import corpus
from tripmetrics.llm import embeddings
from tripmetrics.llm.embeddings import CellIndex, embedding_near_duplicates, link_recall
from tripmetrics.llm.spherical_kmeans import Cells

SCHEMA = "vec_id long, embedding array<double>"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def run_deduplication(spark, vectors, index):
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    return sorted(map(tuple, embedding_near_duplicates(df, index=index).collect()))


def test_matches_brute_force_when_probing_all_cells_with_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 20)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 7))
    cluster = base[0] + 0.05 * rng.normal(size=(150, 7))
    vectors = rng.permutation(np.vstack([base, cluster, base[:40], 3 * base[:9]]))
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = corpus.reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, n_links, component_ids[n], component_ids[n] == n)
        for n, n_links in enumerate(adjacency.sum(axis=1))
    ]
    assert (
        run_deduplication(spark, vectors, CellIndex(cell_size=100, block_values=50 * 7))
        == expected
    )


def test_recall_for_pairs_near_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.normal(size=(3000, 64)))
    noise = rng.normal(size=(3000, 64))
    noise = normalize_rows(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    cosines = np.where(np.arange(3000) < 2500, 0.901, 0.899)[:, None]
    perturbed = cosines * base + np.sqrt(1 - cosines**2) * noise
    actual = run_deduplication(
        spark, np.vstack([base, perturbed]), CellIndex(cell_size=16)
    )
    link_counts = np.array([n_links for _, n_links, _, _ in actual[3000:]])
    assert (
        link_counts.max() == 1
        and link_counts[:2500].mean() >= 0.95
        and not link_counts[2500:].any()
    )


def test_probe_count_increases_when_pairs_span_many_cell_boundaries(spark):
    rng = np.random.default_rng(5)
    base = normalize_rows(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    noise = normalize_rows(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    vectors = np.vstack([base, 0.801 * base + math.sqrt(1 - 0.801**2) * noise])
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result_df = embedding_near_duplicates(
        df, 0.8, CellIndex(cell_size=32, iterations=0)
    )
    assert result_df.filter("NOT kept").count() / len(base) >= 0.98


def test_probe_count_increases_with_cell_count():
    rng = np.random.default_rng(6)
    queries, centroids = (
        normalize_rows(rng.normal(size=(n, 64))) for n in (2000, 12_000)
    )
    small_index_probes, large_index_probes = (
        embeddings._probes_for_recall(
            Cells(centroids[:n], np.arange(n)), queries, 0.9, 0.99
        )
        for n in (200, 12_000)
    )
    assert 2 * small_index_probes < large_index_probes < 100


def test_cluster_with_a_third_of_all_rows_has_full_recall(spark):
    rng = np.random.default_rng(4)
    vectors = normalize_rows(rng.normal(size=(18_000, 64)))
    vectors[:6000] = vectors[-1] + vectors[:6000] / 7
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result_df = embedding_near_duplicates(df)
    assert link_recall(df, result_df) == 1
    cluster_df = (
        result_df.filter("vec_id < 6000").select("n_links", "component_id").distinct()
    )
    assert cluster_df.collect() == [(6000, 0)]


def test_link_recall_reflects_links_missed_by_index(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 6))[rng.integers(400, size=600)]
    df = spark.createDataFrame([*enumerate(vectors.tolist()), (600, None)], SCHEMA)
    result_df = embedding_near_duplicates(df, index=CellIndex(cell_size=8, probes=1))
    true_links = (
        normalize_rows(vectors)[::20] @ normalize_rows(vectors).T >= 0.9
    ).sum() - len(vectors[::20])
    found_links = sum(
        row.n_links for row in result_df.collect() if row.vec_id % 20 == 0
    )
    assert (
        link_recall(df, result_df, block_values=25 * 6)
        == found_links / true_links
        < 0.9
    )


def test_handles_edge_case_vectors_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = 2 * [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = list(enumerate(invalid_vectors, start=10)) + [(None, [1.0, 1.0]), (1, None)]
    rows += 2 * [(1, [1.0, 1.0])] + [
        (2, [1e300, 1e300]),
        (3, [1e-300] * 2),
        (4, [1.0, 1.0, 0.0]),
    ]
    df = corpus.with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "vector", "kept", "cell"
    )
    actual = sorted(map(tuple, embedding_near_duplicates(df).collect()))
    singletons = [(n, 0, n, True) for n in [4, *range(10, 22)]]
    assert actual == [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), *singletons]


def test_empty_table(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    result_df = embedding_near_duplicates(empty_df)
    assert result_df.collect() == [] and link_recall(empty_df, result_df) == 1
