"""Vectorised whitespace tokenisation and word hashing on UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmetrics.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    segment_indices,
    segment_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


class Words:
    """A tokenised batch of texts, with words in input order. Null texts have no words.

    ``data`` holds the newline-terminated texts as bytes, and ``byte_offsets`` marks where each
    starts. The per-word arrays are ``start`` and ``end`` (offsets into ``data``), 64-bit ``hashes``
    and the source ``row``. The per-text arrays are word ``counts`` and their cumulative ``offsets``.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.byte_offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = np.frombuffer(
            terminated.buffers()[2], np.uint8, self.byte_offsets[-1]
        )
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.start = boundaries[0::2].copy()
        self.end = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.start, self.byte_offsets)
        self.counts = np.diff(self.offsets)
        self.row = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = hash_spans(self.data, self.start, self.end)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        last_rows = self.row[width - 1 :]
        return np.flatnonzero(self.row[: len(last_rows)] == last_rows)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return segment_sums(values, self.offsets)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, treating nulls as empty and replacing invalid UTF-8."""
    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [content.decode(errors="replace") for content in contents]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_counts = (end - start + 7) // 8
    span_idx, chunk_idx = segment_indices(chunk_counts)
    chunk_starts = start[span_idx] + 8 * chunk_idx
    values = (
        uint64_view[chunk_starts]
        & _LOW_BYTE_MASKS[np.minimum(end[span_idx] - chunk_starts, 8)]
    )
    hashes = mix64(values + chunk_idx.astype(np.uint64) * GOLDEN_GAMMA)
    return mix64(
        segment_sums(hashes, counts_to_offsets(chunk_counts), np.uint64)
        ^ (end - start).view(np.uint64)
    )
