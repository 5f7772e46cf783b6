"""Document-level text statistics for quality filtering."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmetrics.llm.arrays import interval_mask, factorize, hash_sequences, mix64
from tripmetrics.llm.frames import (
    Columns,
    with_computed_columns,
    per_block,
    text_column,
)
from tripmetrics.llm.words import Words, hash_spans

# Byte values included in each count. Bytes >= 0xC0 are UTF-8 lead bytes of non-ASCII characters.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_BYTE_CLASSES = {
    "word_chars": bytes(range(0x80)).translate(None, string.whitespace.encode())
    + _UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
}
COUNT_COLUMNS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    "n_sentences",
)

# SQL expressions that normalize the counts into length-independent ratios. All are 0 for blank text.
RATIO_EXPRESSIONS = {
    name: f"{numerator} / greatest({denominator}, 1)"
    for name, numerator, denominator in [
        ("word_length", "word_chars", "n_words"),
        ("symbols_per_word", "n_symbols", "n_words"),
        ("letter_share", "n_letters", "word_chars"),
        ("capital_share", "n_capitals", "n_letters"),
        ("digit_share", "n_digits", "word_chars"),
        ("exclamations_per_word", "n_exclamations", "n_words"),
        ("words_per_line", "n_words", "n_lines"),
        ("dup_line_share", "n_dup_lines", "n_lines"),
        ("repeat_share", "n_repeat_words", "n_words"),
        ("stutter_share", "n_stutters", "n_words"),
        ("sentences_per_word", "n_sentences", "n_words"),
    ]
}

_REPEAT_WINDOW = 3


def text_statistics(docs_df: DataFrame) -> DataFrame:
    """Add or overwrite the ``COUNT_COLUMNS`` for each document. All counts are 0 for null text.

    * ``word_chars``: code points in words. ``n_letters``: ASCII letters and non-ASCII characters.
      ``n_symbols``: any of ``#*$%&|<>``. Also ``n_capitals``, ``n_digits`` and ``n_exclamations``.
    * ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words in repeated trigrams, including the first occurrence.
    * ``n_stutters``: words equal to the previous word. ``n_sentences``: words ending in . or ?.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return with_computed_columns(
        docs_df, per_block(_compute_block_statistics), schema, text=text_column()
    )


def repeated_window_mask(words: Words) -> np.ndarray:
    """Return a mask of words in trigrams that occur more than once in the same text."""
    starts = words.window_starts(_REPEAT_WINDOW)
    codes, _ = factorize(
        hash_sequences(words.hashes, starts, _REPEAT_WINDOW) ^ mix64(words.row[starts])
    )
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    return interval_mask(
        len(words.row), repeated_starts, repeated_starts + _REPEAT_WINDOW
    )


def consecutive_repeat_mask(words: Words) -> np.ndarray:
    """Return a mask of words that equal the previous word in the same text."""
    bigram_starts = words.window_starts(2)
    mask = np.zeros(len(words.row), bool)
    mask[bigram_starts + 1] = (
        words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
    )
    return mask


def _compute_block_statistics(block: pa.RecordBatch) -> Columns:
    words, n_texts = Words(block["text"]), len(block)
    bin_indices = (
        np.repeat(256 * np.arange(n_texts), np.diff(words.byte_offsets)) + words.data
    )
    histograms = np.bincount(bin_indices, minlength=256 * n_texts).reshape(n_texts, 256)
    line_rows, line_hashes = _hash_nonblank_lines(words)
    line_counts = np.bincount(line_rows, minlength=n_texts)
    _, distinct_indices = factorize(line_hashes ^ mix64(line_rows))
    return {
        "n_words": words.counts,
        **{
            name: histograms[:, list(byte_class)].sum(axis=1)
            for name, byte_class in _BYTE_CLASSES.items()
        },
        "n_lines": line_counts,
        "n_dup_lines": line_counts
        - np.bincount(line_rows[distinct_indices], minlength=n_texts),
        "n_repeat_words": words.per_text(repeated_window_mask(words)),
        "n_stutters": words.per_text(consecutive_repeat_mask(words)),
        "n_sentences": words.per_text(np.isin(words.data[words.end - 1], list(b".?"))),
    }


def _hash_nonblank_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each non-blank line."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    first_word = np.searchsorted(words.start, starts)
    has_words = np.searchsorted(words.start, ends) > first_word
    return words.row[first_word[has_words]], hash_spans(
        words.data, starts[has_words], ends[has_words]
    )
