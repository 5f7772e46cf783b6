"""Test passage deduplication against a brute-force index of all word windows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tripmetrics.llm.arrays import mix64
from tripmetrics.llm.recompression import window_anchors
from tripmetrics.llm.substrings import remove_repeated_passages


def expected_removed_positions(rows, width):
    def iter_windows(text):
        words = corpus.split_words(text)
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for _, window in iter_windows(text):
            first_doc_ids.setdefault(window, doc_id)
    return {
        (doc_id, text): {
            start + offset
            for start, window in iter_windows(text)
            if doc_id is not None and first_doc_ids[window] < doc_id
            for offset in range(width)
        }
        for doc_id, text in rows
    }


def assert_matches_brute_force(actual, rows, width):
    expected = expected_removed_positions(rows, width)
    assert len(actual) == len(rows)
    for row in actual:
        words, removed = corpus.split_words(row.text), expected[row.doc_id, row.text]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert {
            position for span in row.removed_spans for position in range(*span)
        } == removed
        assert corpus.split_words(row.kept_text) == [
            w for n, w in enumerate(words) if n not in removed
        ]
        assert removed or row.kept_text == row.text


@pytest.mark.parametrize("width", [1, 13, 50])
def test_removes_exactly_the_repeated_windows(spark, width):
    rng = random.Random(width)
    passages = [
        corpus.random_words(rng, length) for length in (12, 13, 14, 30, 49, 50, 51, 200)
    ]
    passages += [["la"] * 60, ["tick", "tock"] * 40, ["a", "a", "b"] * 25]
    word_lists = [
        corpus.random_words(rng, rng.randrange(9))
        + corpus.apply_random_edits(rng, rng.choice(passages), rng.randrange(2))
        + corpus.random_words(rng, rng.randrange(9))
        for _ in range(200)
    ]
    word_lists += [corpus.random_words(rng, 60, vocabulary=2) for _ in range(60)]
    word_lists.append(corpus.random_words(rng, 40_000) + passages[7])
    texts = [
        "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)
        for words in word_lists
    ]
    rows = list(enumerate(texts + 2 * corpus.EDGE_CASE_TEXTS, start=-20))
    actual = remove_repeated_passages(
        corpus.create_docs_df(spark, rows), width
    ).collect()
    assert_matches_brute_force(actual, rows, width)


symbol_lists = st.lists(st.integers(0, 5), max_size=40)


@settings(deadline=None, max_examples=300)
@given(symbol_lists, symbol_lists.filter(len), symbol_lists)
def test_window_anchor_is_independent_of_context(prefix, window, suffix):
    expected = window_anchors(mix64(np.array(window)), np.array([0]), len(window))
    word_hashes = mix64(np.array(prefix + window + suffix))
    assert window_anchors(word_hashes, np.array([len(prefix)]), len(window)) == expected


def test_longer_windows_have_fewer_distinct_anchors():
    word_hashes = mix64(np.arange(20_000))
    anchor_counts = [
        len(set(window_anchors(word_hashes, np.arange(19_000), width)))
        for width in (13, 100)
    ]
    assert anchor_counts[0] < 19_000 / 3 and anchor_counts[1] < anchor_counts[0] / 4


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text = "a b\nc d"
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, f"x\ty {text} z"),
        (2, "q r s t u"),
        (2, text),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_docs_df(spark, rows), "stretches", "owned", "n_words"
    )
    actual = remove_repeated_passages(docs_df, 3).collect()
    assert_matches_brute_force(actual, rows, 3)
    assert {(row.stretches, row.owned) for row in actual} == {("mine", "mine")}
    assert "x\ty z" in {row.kept_text for row in actual}


def test_empty_table(spark):
    assert remove_repeated_passages(corpus.table(spark, [])).collect() == []
