"""Recompression of word sequences, used to select a high-level anchor symbol for each window.

Each round first compresses every run of identical symbols into a new symbol. It then partitions
the alphabet into left and right sets and compresses every adjacent left-right pair into a new
symbol (Jeż, "Recompression: a simple and powerful technique for word equations", 2016). Symbol IDs
and the partition are derived from content hashes, so tasks agree without a shared dictionary.

A symbol is determined by its own words plus a few neighbouring ones: its context, or *reach*. The
same context always produces the same symbol. Identical windows may therefore be parsed differently
at their boundaries, but they share all interior symbols, whose context lies within the window.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np

from tripmetrics.llm.arrays import hash_sequences, mix64, run_offsets, segment_indices

# The round number is stored in an anchor's high bits, so anchors from later rounds rank higher.
_ROUND_BITS = 6


class Symbols(NamedTuple):
    """A sequence of symbol hashes, each with the half-open word range of its context."""

    names: np.ndarray
    reach_start: np.ndarray
    reach_end: np.ndarray

    @classmethod
    def of_words(cls, word_hashes: np.ndarray) -> Symbols:
        """Create one symbol per word hash."""
        positions = np.arange(len(word_hashes))
        return cls(word_hashes, positions, positions + 1)

    def replaced(
        self, hashes: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> Symbols:
        """Build new symbols whose contexts span the current symbols ``first`` through ``last``.

        Symbols whose context extends past either end of the sequence are dropped.
        """
        in_bounds = slice(
            np.searchsorted(first, 0), np.searchsorted(last, len(self.names))
        )
        return Symbols(
            hashes[in_bounds],
            self.reach_start[first[in_bounds]],
            self.reach_end[last[in_bounds]],
        )


def compress_runs(symbols: Symbols) -> Symbols:
    """Compress each maximal run into one symbol, whose context includes both neighbours."""
    offsets = run_offsets(symbols.names)
    hashes = symbols.names[offsets[:-1]]
    lengths = np.diff(offsets)
    runs = np.flatnonzero(lengths > 1)
    hashes[runs] = mix64(hashes[runs] ^ mix64(lengths[runs]))
    return symbols.replaced(hashes, offsets[:-1] - 1, offsets[1:])


def compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, Symbols]:
    """Compress each left-right pair, returning the full sequence and the new pair symbols.

    The context of an unpaired symbol includes the neighbour it could have paired with.
    """
    is_left = mix64(symbols.names + np.uint64(level)) >> 63 == 1
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    hashes = symbols.names.copy()
    hashes[pair_starts] = hash_sequences(symbols.names, pair_starts, 2, level)
    output_indices = np.delete(np.arange(len(hashes)), pair_starts + 1)
    context_starts = output_indices - ~is_left[output_indices]
    pairs = symbols.replaced(hashes[pair_starts], pair_starts, pair_starts + 1)
    return (
        symbols.replaced(hashes[output_indices], context_starts, context_starts + 1),
        pairs,
    )


def window_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Compute the anchor of the ``width``-word window at each start position.

    The anchor is the interior pair from the latest round, with ties broken by highest hash, so
    identical windows have identical anchors. The hash includes the context words to distinguish
    common word pairs. Only pairs whose context spans at most two thirds of a window are eligible,
    so adjacent windows can share an anchor. A window with no eligible pair (e.g. inside a run)
    falls back to its own hash.
    """
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word_hashes)])
    best_ranks = np.zeros(len(word_hashes), np.uint64)
    symbols = Symbols.of_words(word_hashes)
    max_context = min(width, max(4, 2 * width // 3))
    for level in count(1):
        symbols, pairs = compress_pairs(compress_runs(symbols), level)
        hashes = mix64(
            pairs.names + prefix_sums[pairs.reach_end] - prefix_sums[pairs.reach_start]
        )
        ranks = hashes >> _ROUND_BITS | np.uint64(level) << (64 - _ROUND_BITS)
        first_window = np.maximum(pairs.reach_end - width, 0)
        is_eligible = pairs.reach_end - pairs.reach_start <= max_context
        pair_idx, offset = segment_indices(
            np.where(is_eligible, pairs.reach_start - first_window + 1, 0)
        )
        np.maximum.at(best_ranks, first_window[pair_idx] + offset, ranks[pair_idx])
        # The context of a pair in the next round spans at least four of the current symbols.
        if not np.any(symbols.reach_end[3:] - symbols.reach_start[:-3] <= max_context):
            break
    anchors = best_ranks[starts]
    is_missing = anchors == 0
    anchors[is_missing] = (
        hash_sequences(word_hashes, starts[is_missing], width) >> _ROUND_BITS
    )
    return anchors
