"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.llm import corpus
from tripmetrics.llm import jaccard
from tripmetrics.llm.jaccard import JaccardRule, jaccard_components, jaccard_pairs


def make_shingles(text, width):
    words = [word.encode().lower() for word in corpus.split_words(text)]
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    return {
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and 100 * len(set_a & set_b) >= threshold_percent * len(set_a | set_b)
    }


@pytest.fixture(scope="module")
def texts():
    rng, docs = random.Random(1), []
    for length in (3, 6, 9, 12, 20, 40, 80, 150, 400):
        base = corpus.random_words(rng, length)
        docs += [
            corpus.apply_random_edits(rng, base, rng.randrange(2 + length // 20))
            for _ in range(25)
        ]
        docs += [base[: rng.randint(length // 2, length)] for _ in range(5)]
    window_source = corpus.random_words(rng, 400)
    passage = corpus.random_words(rng, 60)
    docs += [window_source[start : start + 74] for start in range(0, 300, 10)]
    docs += [
        passage + corpus.random_words(rng, rng.randrange(5, 25)) for _ in range(30)
    ]
    docs += [
        corpus.random_words(rng, rng.randrange(1, 30), vocabulary=2) for _ in range(150)
    ]
    long_doc = corpus.random_words(rng, 30_000)
    docs += [
        long_doc,
        corpus.apply_random_edits(rng, long_doc, 500),
        long_doc[:15_000] + corpus.random_words(rng, 15_000),
    ]
    docs = [" ".join(words) for words in docs] + 2 * corpus.EDGE_CASE_TEXTS
    rng.shuffle(docs)
    return docs


def test_components_match_brute_force(spark, texts):
    shingle_sets = [make_shingles(text, 5) for text in texts]
    component_ids = corpus.reference_connected_components(
        range(len(shingle_sets)), brute_force_similar_pairs(shingle_sets, 75)
    )
    actual = jaccard_components(corpus.table(spark, texts)).collect()
    assert sorted(map(tuple, actual)) == [
        (n, len(shingles), component_ids[n]) for n, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize("rule", [JaccardRule(), JaccardRule(40, 3, 12)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, texts, rule):
    shingle_sets = [make_shingles(text, rule.shingle_words) for text in texts]
    links, members = jaccard_pairs(corpus.table(spark, texts), rule)
    set_ids = {row.doc_id: row.set_id for row in members.collect()}
    assert set_ids == {
        n: shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    }
    expected = [
        pair
        for pair in brute_force_similar_pairs(shingle_sets, rule.percent)
        if all(set_ids[n] == n for n in pair)
    ]
    assert sorted(tuple(sorted(row[:2])) for row in links.collect()) == sorted(expected)


def test_adaptive_prefix_extends_only_over_rare_shingles(spark):
    common_shingles = list(range(100, 129))
    rows = [(n, 40, list(range(40))) for n in (0, 1)]
    rows += [(n, 40, list(range(50, 61)) + common_shingles) for n in (2, 3)]
    rows += [(n, 29, common_shingles) for n in range(4, 200)]
    df = spark.createDataFrame(rows, "doc_id long, size long, shingles array<long>")
    matches = dict(
        jaccard.adaptive_prefixes(df, JaccardRule())["doc_id", "matches"].collect()
    )
    assert matches[0] > 1 and matches[2] == 1


def test_large_cluster_with_outliers_avoids_candidate_pair_explosion(
    spark, monkeypatch
):
    base = corpus.random_words(random.Random(2), 100)
    candidate_counts = []
    original_verify = jaccard._verified

    def count_and_verify(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    members = [[*base, f"own{n}"] for n in range(1000)]
    # Outlier pairs that match each other but fall two shingles short of matching the cluster.
    suffixes = [
        [f"twin{n // 2}-{position}" for position in range(14)] + [f"odd{n}"]
        for n in range(100)
    ]
    docs = [
        " ".join(words)
        for words in members + [base[:86] + suffix for suffix in suffixes]
    ]
    actual = jaccard_components(corpus.table(spark, docs)).collect()
    assert {row.component_id for row in actual} == {0, *range(1000, 1100, 2)}
    assert sum(candidate_counts) <= len(docs)


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text = "a b c d e f g"
    rows = [
        (None, text),
        (-5, text),
        (-5, text),
        (7, "short"),
        (7, text),
        (8, "short"),
        (9, None),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_docs_df(spark, rows), "size", "component_id", "shingle"
    )
    actual = sorted(map(tuple, jaccard_components(docs).collect()))
    assert actual == [(-5, 3, -5), (7, 3, -5), (8, 1, 8), (9, 0, 9)]


def test_empty_table(spark):
    assert jaccard_components(corpus.table(spark, [])).collect() == []
