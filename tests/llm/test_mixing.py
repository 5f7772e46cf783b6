"""Tests for source mixing: hand-computed targets and rounding guarantees."""

from __future__ import annotations

import random

import pytest

from tests.llm import corpus
from tripmetrics.llm import mixing
from tripmetrics.llm.mixing import Recipe, mix, plan_mix
from tripmetrics.session import settings

SCHEMA = "doc_id long, text string, source string"


def create_docs_df(spark, sizes_by_source):
    source_sizes = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(source_sizes)]
    return spark.createDataFrame(rows, SCHEMA)


def test_redistributes_excess_from_capped_sources_by_weight(spark):
    docs = create_docs_df(
        spark, {"Z": [10], "a": [50] * 2, "é": [1] * 190, None: [1] * 700}
    )
    plan = plan_mix(docs).toPandas().fillna({"source": "null"}).groupby("source")
    # 1500 words at weights 5, 2, 1, 5. "Z" and "a" are capped; the others split the remaining 1280.
    expected = {"Z": 20, "a": 200, "é": 1280 / 6, "null": 1280 * 5 / 6}
    assert plan.target.first().to_dict() == pytest.approx(expected)
    assert plan.taken.sum().to_dict() == {
        source: round(n_words) for source, n_words in expected.items()
    }


def test_targets_match_reference_across_many_sources_and_partitions(spark):
    rng = random.Random(2)
    sources = [
        *sorted({"".join(rng.choices("aZé\uffee😀", k=5)) for _ in range(400)}),
        None,
    ]
    sizes = {source: rng.choice([0, 1, 4, 30, 90, 400]) for source in sources}
    weights = {
        source: (5, 2, 1)[position % 3] for position, source in enumerate(sources)
    }
    expected = {}
    remaining_budget = 1.5 * sum(sizes.values())
    for source in sorted(sources, key=lambda source: sizes[source] / weights[source]):
        expected[source] = min(
            2 * sizes[source],
            remaining_budget / sum(weights.values()) * weights.pop(source),
        )
        remaining_budget -= expected[source]
    docs = create_docs_df(spark, {source: [size] for source, size in sizes.items()})
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert dict(
            plan_mix(docs).select("source", "target").collect()
        ) == pytest.approx(expected)


def test_deep_rounding_tree_meets_targets_and_is_unbiased_and_deterministic(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rng = random.Random(1)
    docs = create_docs_df(
        spark, {"hot": rng.choices([1, 7, 60], k=6000), "cold": [3, 9] * 50, "out": [5]}
    )
    recipe = Recipe({"hot": 1000, "cold": 1}, budget=1.3)
    plan = plan_mix(docs, recipe).toPandas().set_index("doc_id").sort_index()
    for _, group in plan.groupby("source"):
        assert (
            abs(group.taken.sum() - group.target.max())
            <= group["size"].max() / 2 + 1e-6
        )
    hot_plan = plan[plan.source == "hot"]
    assert (
        set(hot_plan.copies) == {1, 2} and plan[plan.source == "out"].taken.sum() == 0
    )
    assert hot_plan.groupby("size").copies.mean().tolist() == pytest.approx(
        [1.3] * 3, abs=0.04
    )
    repartitioned_plan = (
        plan_mix(docs.repartition(5), recipe)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert repartitioned_plan.equals(plan)


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    rows = 2 * [(None, text, None) for text in corpus.EDGE_CASE_TEXTS]
    docs = corpus.with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "size", "text_hash", "copy"
    )
    sizes = [len(corpus.split_words(text)) for _, text, _ in rows]
    assert sorted(row.size for row in plan_mix(docs).collect()) == sorted(sizes)
    upsampled = (
        mix(docs, Recipe(budget=5))
        .select("text", "copy", "size", "text_hash")
        .collect()
    )
    expected = [
        (row[1], copy, "mine", "mine")
        for row, n in zip(rows, sizes)
        if n
        for copy in (0, 1)
    ]
    assert sorted(map(tuple, upsampled)) == sorted(expected)


def test_handles_empty_table_and_empty_text(spark):
    assert plan_mix(create_docs_df(spark, {})).collect() == []
    assert plan_mix(create_docs_df(spark, {"a": [0]})).select(
        "target", "taken"
    ).collect() == [(0, 0)]
