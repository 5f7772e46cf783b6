"""Tests for byte-level BPE: parity with tiktoken and round-trip decoding."""

from __future__ import annotations

import random
import sys

import numpy as np
import pytest
import tiktoken
from pyspark.errors import PythonException

from tests.llm import corpus
from tripmetrics.llm import bpe
from tripmetrics.llm.queries import load_default_vocabulary

SINGLE_BYTE_RANKS = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


def make_reference_encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "ROWS_PER_QUERY", 5000)
    monkeypatch.setattr(bpe, "CACHE_BYTES", 0)
    rng = random.Random(1)
    alphabet = "aaeeinnst  \n\t\r'.,!-0123éß語😀\x00\x1c\x1f\x85\xa0 　́²"
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "It's <|endoftext|>, they'll say  \n\n  2024!",
        "=" * 255,
        "=" * 257,
    ]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(300)]
    texts += ["".join(rng.choices("etaoin", k=length)) for length in (256, 257, 20_000)]
    texts.append(" ".join(corpus.random_words(rng, 200_000)))
    actual = bpe.round_trip(
        corpus.table(spark, texts).coalesce(2), vocabulary
    ).collect()
    encode = make_reference_encoder(vocabulary)
    assert len(actual) == len(texts)
    for row in actual:
        expected_ids = encode(row.text or "")
        assert np.frombuffer(row.packed_ids, "<u4").tolist() == expected_ids
        assert (row.n_tokens, row.decoded) == (
            len(expected_ids),
            (row.text or "").encode(),
        )


def test_pretokenization_matches_tiktoken_for_every_code_point(spark):
    # A character merges with the preceding letter, digit or symbol only within the same pre-token.
    pairs = [bytes([first, second]) for first in b"a1!" for second in range(256)]
    probe_vocab = bpe.Vocabulary(
        SINGLE_BYTE_RANKS | {pair: 256 + n for n, pair in enumerate(pairs)}
    )
    characters = [chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000]
    probes = [f"a{character}1{character}!{character}\n" for character in characters]
    texts = [
        "".join(probes[start : start + 4096]) for start in range(0, len(probes), 4096)
    ]
    counts = bpe.encode(corpus.table(spark, texts), probe_vocab).select(
        "doc_id", "n_tokens"
    )
    encode = make_reference_encoder(probe_vocab)
    assert dict(counts.collect()) == {
        n: len(encode(text)) for n, text in enumerate(texts)
    }


def test_handles_merges_that_create_lower_rank_pairs(spark):
    rng = random.Random(2)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)})
    rng.shuffle(tokens)
    shuffled_vocab = bpe.Vocabulary(
        SINGLE_BYTE_RANKS | {token: 256 + n for n, token in enumerate(tokens)}
    )
    texts = ["".join(rng.choices("ab", k=length)) for length in range(1, 400, 3)]
    encode = make_reference_encoder(shuffled_vocab)
    for row in bpe.encode(
        corpus.table(spark, texts).coalesce(1), shuffled_vocab
    ).collect():
        assert row.token_ids == encode(row.text)


def test_decode_returns_null_for_invalid_token_ids(spark):
    rows = [([104, 105],), ([],), (None,), ([104, 999],), ([None],), ([-1],), ([0xE8],)]
    df = spark.createDataFrame(rows, "token_ids array<int>").coalesce(1)
    actual = [
        row.decoded
        for row in bpe.decode(df, bpe.Vocabulary(SINGLE_BYTE_RANKS)).collect()
    ]
    assert actual == [b"hi", b"", None, None, None, None, b"\xe8"]


def test_verification_raises_on_lossy_pattern(spark):
    lossy_vocab = bpe.Vocabulary(SINGLE_BYTE_RANKS, pattern=r"\S+")
    with pytest.raises(PythonException, match="do not decode"):
        bpe.encode(
            corpus.table(spark, ["a b"]).coalesce(1), lossy_vocab, verify=True
        ).collect()


def test_handles_duplicate_rows_conflicting_columns_and_empty_table(spark):
    byte_vocab = bpe.Vocabulary(SINGLE_BYTE_RANKS)
    docs = corpus.create_docs_df(spark, [(None, "hi"), (None, "hi")]).coalesce(1)
    docs = corpus.with_conflicting_columns(docs, "token_ids", "word")
    actual = bpe.encode(docs, byte_vocab).select("token_ids", "word").collect()
    assert actual == 2 * [([104, 105], "mine")]
    assert bpe.encode(corpus.table(spark, []).coalesce(1), byte_vocab).collect() == []
