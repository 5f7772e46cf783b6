"""Test text statistics against a Python reference and both quality filters on held-out data."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import corpus
from tripmetrics.llm.quality_rules import judge_quality, learn_rules
from tripmetrics.llm.text_statistics import text_statistics
from tripmetrics.llm.weak_labels import (
    LabellingFunction,
    fit_label_model,
    train_quality_scorer,
)

LABEL_SCHEMA = "doc_id long, quality int"
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic corruptions used to generate low-quality texts.
CORRUPTIONS = [
    lambda words: [word + "$$$" for word in words],
    lambda words: [word.upper() + "!!" for word in words],
    lambda words: [word for word in words[:8] for _ in range(12)],
]


def base_counts(text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def generate_labelled_texts(seed, count):
    rng, examples = random.Random(seed), []
    for _ in range(count):
        words = [
            "".join(rng.choices("aeiklmnost", k=rng.randint(3, 8))) for _ in range(80)
        ]
        words = [word + "." if rng.random() < 0.1 else word for word in words]
        is_good = rng.random() < 0.7
        examples.append(
            (" ".join(words if is_good else rng.choice(CORRUPTIONS)(words)), is_good)
        )
    return examples


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "a", "é", "<|", " ", " ", "\n", "\n", "\r", "\t", "😀"]
    texts = corpus.EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=n)) for n in [*range(300), 2_000_000]
    ]
    actual = text_statistics(corpus.table(spark, texts)).select(*BASE_COUNTS).collect()
    assert actual == [base_counts(text) for text in texts]


def test_rules_from_noisy_labels_generalize_to_unlabelled_texts(spark):
    examples = generate_labelled_texts(2, 900)
    labels = [
        (n, int(is_good != (n % 25 == 0)))
        for n, (_, is_good) in enumerate(examples[:500])
    ]
    docs_df = corpus.table(spark, [text for text, _ in examples])
    predictions = judge_quality(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=400
    ).collect()
    correct = [
        row.kept == examples[row.doc_id][1] for row in predictions if row.doc_id >= 500
    ]
    assert sum(correct) >= 0.98 * 400
    assert any(row.rule and not row.base_failed for row in predictions)


def test_learn_rules_recovers_conjunction_and_single_condition(spark):
    grid = [(x, y) for x in range(40) for y in range(40)]
    low_quality = [(x > 19 and y <= 14) or x <= 2 for x, y in grid]
    features_df = spark.createDataFrame(
        [(n, *point) for n, point in enumerate(grid)], ["doc_id", "x", "y"]
    )
    labels_df = spark.createDataFrame(
        [(n, int(not is_bad)) for n, is_bad in enumerate(low_quality)], LABEL_SCHEMA
    )
    rules = learn_rules(features_df, labels_df, features=["x", "y"])
    assert sorted(map(len, rules.rules)) == [1, 2]
    assert [
        row[0] is not None for row in features_df.selectExpr(rules.sql()).collect()
    ] == low_quality


def test_rules_handle_nulls_duplicates_invalid_labels_and_empty_input(spark):
    valid_text = " ".join(f"w{n}" for n in range(50))
    rows = 2 * [
        (1, valid_text),
        (None, valid_text),
        (2, None),
        (3, valid_text.rpartition(" ")[0]),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_docs_df(spark, rows), "n_words", "kept", "quality"
    )
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 1), (2, None), (None, 0), (99, 0)], LABEL_SCHEMA
    )
    actual = Counter(
        judge_quality(docs_df, labels_df)
        .select("doc_id", "base_failed", "kept")
        .collect()
    )
    expected = [
        (1, False, True),
        (None, False, True),
        (2, True, False),
        (3, True, False),
    ]
    assert actual == dict.fromkeys(expected, 2)
    assert judge_quality(corpus.table(spark, []), labels_df.limit(0)).collect() == []


def test_label_model_estimates_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(3)
    p_vote_good = [0.9, 0.7, 0.5, 0.02, 0.1, 0.3]
    p_vote_bad = [0.1, 0.2, 0.45, 0.6, 0.8, 0.4]
    is_good = rng.random((8000, 1)) < 0.75
    votes = rng.random((8000, 6)) < np.where(is_good, p_vote_good, p_vote_bad)
    labelling_functions = [
        LabellingFunction(name, name in "abc", name) for name in "abcdef"
    ]
    model = fit_label_model(
        spark.createDataFrame(votes.tolist(), list("abcdef")), labelling_functions
    )
    expected = [
        (is_good[mask] == lf.good).mean()
        for lf, mask in zip(labelling_functions, votes.T)
    ]
    assert list(model.accuracies().values()) == pytest.approx(expected, abs=0.02)


def test_scorer_handles_unseen_and_edge_case_texts(spark):
    train_texts = [
        text for text, _ in generate_labelled_texts(4, 600)
    ] + 2 * corpus.EDGE_CASE_TEXTS
    docs_df = corpus.with_conflicting_columns(
        corpus.table(spark, train_texts), "ticket", "score", "n_words"
    )
    scorer = train_quality_scorer(docs_df, max_examples=400)
    held_out = generate_labelled_texts(5, 300)
    scored = scorer.score(corpus.table(spark, [text for text, _ in held_out])).collect()
    assert sum(row.kept == held_out[row.doc_id][1] for row in scored) >= 0.98 * 300
    scored = scorer.score(docs_df).collect()
    assert [row.text for row in scored] == train_texts
    for row in scored:
        has_words = corpus.split_words(row.text)
        assert 0 < row.score < 1 if has_words else (row.score, row.kept) == (0, False)


def test_scorer_trained_on_empty_input_returns_neutral_score(spark):
    empty_df = corpus.table(spark, [])
    scorer = train_quality_scorer(empty_df)
    assert scorer.score(empty_df).collect() == []
    assert scorer.score(corpus.create_docs_df(spark, [(None, "word")])).first()[2:] == (
        0.5,
        True,
    )
