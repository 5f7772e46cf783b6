"""Tests for language identification on synthetic languages, with a reference Kneser-Ney formula."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tripmetrics.llm import kneser_ney
from tripmetrics.llm.languages import train_language_identifier
from tripmetrics.sources.scratch import workspace

# The first two languages use the same letters in a different order.
SYLLABLES = {
    "aa": "ka to mi ru ne so".split(),
    "bb": "ak ot im ur en os".split(),
    "cc": "жа бы ло ди ку".split(),
    "unseen": "zwy qx pff ghj vl".split(),
}
SCHEMA = "doc_id long, text string, lang string"


def generate_text(rng, lang, n_words):
    lengths = (rng.randint(1, 4) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def generate_labelled_docs(seed, languages, docs_per_lang):
    rng = random.Random(seed)
    return [
        (n, generate_text(rng, lang, rng.randint(8, 80)), lang)
        for n in range(docs_per_lang)
        for lang in languages
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = generate_labelled_docs(1, ["aa", "bb", "cc"], 100)
    rows += [(0, None, "dd"), (0, "123", "ee"), (0, "x", None)]
    return train_language_identifier(spark.createDataFrame(rows, SCHEMA))


def test_identifies_held_out_texts_and_rejects_unknown_language(spark, identifier):
    assert list(identifier.models) == ["aa", "bb", "cc"]
    held_out_df = spark.createDataFrame(
        generate_labelled_docs(2, SYLLABLES, 50), SCHEMA
    )
    for row in identifier.identify(held_out_df).collect():
        if row.lang == "unseen":
            assert (
                row.rejected
                and 0 <= row.score < 0.5
                and row.lang_pred in identifier.models
            )
        else:
            assert (
                not row.rejected and 0.5 < row.score <= 1 and row.lang_pred == row.lang
            )


def test_calibration_alone_sets_rejection_threshold_given_enough_data(spark):
    docs = spark.createDataFrame(generate_labelled_docs(4, ["aa"], 5000), SCHEMA)
    trained = train_language_identifier(docs, calibration_share=0.5)
    rng = random.Random(5)
    texts = [
        generate_text(rng, "aa", 100),
        f"{generate_text(rng, 'aa', 97)} {generate_text(rng, 'unseen', 3)}",
    ]
    actual = trained.identify(corpus.table(spark, texts)).collect()
    assert [row.rejected for row in actual] == [
        False,
        True,
    ] and trained.max_excess < 0.5


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(
    spark, identifier
):
    rng = random.Random(3)
    mixed_language_text = (
        f"{generate_text(rng, 'aa', 2000)} {generate_text(rng, 'bb', 200_000)}"
    )
    texts = 2 * [*corpus.EDGE_CASE_TEXTS, "12 ²½ !? 😀", mixed_language_text]
    docs = corpus.with_conflicting_columns(
        corpus.create_docs_df(spark, [(None, t) for t in texts]), "score", "lang"
    )
    actual = identifier.identify(docs).collect()
    assert [row.text for row in actual] == texts and actual[-1].lang_pred == "bb"
    for row in actual:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred != "und") == has_letter and row.lang == "mine"
        assert (
            0 <= row.score <= 1
            if has_letter
            else (row.score, row.rejected) == (0, True)
        )


def test_untrained_identifier_rejects_only_texts_without_letters(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    untrained = train_language_identifier(empty_df)
    result_df = untrained.identify(corpus.table(spark, ["words", "42"])).select(
        "lang_pred", "rejected"
    )
    assert result_df.collect() == [("und", False), ("und", True)]
    assert untrained.identify(empty_df).collect() == []


def trigrams(text):
    padded = "  " + "".join(word + " " for word in re.findall("[a-z]+", text.lower()))
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def reference_probability(counts, ngram):
    if not ngram:
        return 2.0**-16
    lower_order_prob = reference_probability(
        Counter(other[1:] for other in counts), ngram[1:]
    )
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 1 + 2 * (count_of_counts[2] + 1)
    )
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_models_match_reference_formula_and_stay_normalised_when_pruned(
    spark, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "_HELD_COUNTS", 5)
    texts = [
        "The cat sat on the mat.",
        "That hat, the cat's hat!",
        "A tomcat ate 9 oats",
    ]
    docs = spark.createDataFrame(
        [("en", t, False) for t in texts], ["lang", "text", "set_aside"]
    )
    with workspace(spark, "test") as scratch:
        counts = scratch.save(kneser_ney.count_ngrams(docs, 3))
        unpruned, pruned = (
            kneser_ney.fit_character_models(counts, 3, max_ngrams, scratch)["en"]
            for max_ngrams in (1000, 30)
        )

    eval_text = "The moth sat; zebra"
    train_counts = Counter(ngram for text in texts for ngram in trigrams(text))
    expected = np.mean(
        [
            -math.log2(reference_probability(train_counts, ngram))
            for ngram in trigrams(eval_text)
        ]
    )
    actual = kneser_ney.cross_entropies(
        kneser_ney.Characters(pa.array([eval_text]), 3), [unpruned]
    )
    assert actual[0, 0] == pytest.approx(expected)

    th_trigrams = np.array(
        [[ord("t"), ord("h"), code_point] for code_point in range(2**16)], np.uint32
    ).ravel()
    assert len(pruned.grams) <= 30 < len(unpruned.grams)
    for model in (unpruned, pruned):
        assert model.probabilities(
            th_trigrams, 3 * np.arange(2**16), 3
        ).sum() == pytest.approx(1)


def test_prunes_only_when_total_ngram_count_exceeds_limit(spark):
    rows = [
        ("en", "The quick brown fox jumps over the lazy dog", False),
        ("aa", "a aa", False),
    ]
    docs = spark.createDataFrame(rows, ["lang", "text", "set_aside"])
    total = len(
        {
            (lang, g[n:])
            for lang, text, _ in rows
            for g in trigrams(text)
            for n in range(3)
        }
    )
    with workspace(spark, "test") as scratch:
        counts = scratch.save(kneser_ney.count_ngrams(docs, 3))
        unpruned_size, pruned_size = (
            sum(
                len(model.grams)
                for model in kneser_ney.fit_character_models(
                    counts, 3, max_ngrams, scratch
                ).values()
            )
            for max_ngrams in (total, total - 1)
        )
    assert pruned_size < unpruned_size == total
