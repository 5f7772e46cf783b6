"""Cross-document substring deduplication using recompression.

1. Recompression assigns each window an anchor, a high-level symbol shared by identical windows.
   Consecutive windows with the same anchor form a span, stored as a single row.
2. Spans whose anchor occurs in multiple documents become duplicate candidates.
3. Only candidate windows are verified: each gets a 128-bit hash of its words and is owned by the
   lowest ``doc_id`` that contains it.
4. Each document drops the words of every candidate window it does not own.

Even a passage found in a third of all documents causes no task skew, because anchors and windows
are pre-aggregated to minima before the shuffle, and the only join on anchors is split across tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, struct

from tripmetrics.llm.arrays import (
    to_list_array,
    interval_mask,
    hash_sequences,
    mix64,
    run_offsets,
    segment_indices,
)
from tripmetrics.llm.frames import (
    Columns,
    with_computed_columns,
    left_join_null_safe,
    select_texts_with_id,
    map_blocks,
    per_block,
    text_column,
    temp_column_name,
)
from tripmetrics.llm.recompression import window_anchors
from tripmetrics.llm.words import Words
from tripmetrics.sources.scratch import Workspace, materialize, workspace

_REMOVAL_SCHEMA = (
    "n_words long, n_removed long, kept_text string, "
    "removed_spans array<struct<start: long, end: long>>"
)


def remove_repeated_passages(docs_df: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove the words of every window that also occurs in a document with a lower ``doc_id``.

    Windows are matched exactly against the original input. All rows are returned, with
    ``n_words``, ``n_removed``, ``removed_spans`` (half-open word ranges) and ``kept_text`` (the
    remaining words, with whitespace preserved). Existing columns with these names are overwritten.

    Null text has no words and stays null. Text shorter than a window is unchanged. Duplicates
    within a document, or across rows with the same ID, are preserved. Rows with a null ID are
    unchanged and cause no removals from other rows. Empty input produces an empty result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts_df = select_texts_with_id(docs_df)
    matches_col = temp_column_name("findings")
    with workspace(docs_df.sparkSession, "passages") as scratch:
        candidates_df = _find_shared_anchor_spans(texts_df, window_words, scratch)
        owned_windows_df = (
            map_blocks(
                texts_df.join(candidates_df, "doc_id"),
                per_block(_hash_windows, window_words),
                "name long, name_check long, doc_id long",
            )
            .groupBy("name", "name_check")
            .agg(F.min("doc_id").alias("doc_id"))
            .groupBy("doc_id")
            .agg(collect_list("name").alias("owned"))
        )
        matches_df = candidates_df.join(owned_windows_df, "doc_id", "left")
        matches_df = materialize(
            matches_df.select("doc_id", struct("stretches", "owned").alias(matches_col))
        )
    return with_computed_columns(
        left_join_null_safe(docs_df, matches_df, doc_id=col("doc_id").cast("long")),
        per_block(_remove_windows, window_words),
        _REMOVAL_SCHEMA,
        text=text_column(),
        stretches=col(matches_col)["stretches"],
        owned=col(matches_col)["owned"],
    ).drop(matches_col)


def _find_shared_anchor_spans(
    texts_df: DataFrame, width: int, scratch: Workspace
) -> DataFrame:
    """Return each ``doc_id``'s spans (``stretches``) whose anchor occurs in another document."""
    with workspace(texts_df.sparkSession, "anchors") as anchor_scratch:
        schema = "anchor long, doc_id long, start int, windows int"
        spans_df = anchor_scratch.save(
            map_blocks(texts_df, per_block(_compute_anchor_spans, width), schema)
        )
        anchors_df = spans_df.groupBy("anchor").agg(
            (F.min("doc_id") < F.max("doc_id")).alias("many")
        )
        shared_anchors_df = anchor_scratch.save(
            anchors_df.filter("many").select("anchor")
        )
        return scratch.save(
            spans_df.join(shared_anchors_df, "anchor", "semi")
            .groupBy("doc_id")
            .agg(collect_set(struct("start", "windows")).alias("stretches"))
        )


def _compute_anchor_spans(block: pa.RecordBatch, width: int) -> Columns:
    words = Words(block["text"])
    starts = words.window_starts(width)
    anchors = window_anchors(words.hashes, starts, width)
    offsets = run_offsets(anchors, words.row[starts])
    span_starts = starts[offsets[:-1]]
    return {
        "anchor": anchors[offsets[:-1]].view(np.int64),
        "doc_id": block["doc_id"].take(words.row[span_starts]),
        "start": span_starts - words.offsets[words.row[span_starts]],
        "windows": np.diff(offsets),
    }


def _candidate_window_starts(
    words: Words, spans: pa.ListArray, width: int
) -> np.ndarray:
    """Expand spans into window start indices, skipping windows that extend past their text."""
    span_starts, window_counts = (
        field.to_numpy() for field in spans.flatten().flatten()
    )
    span_idx, offset = segment_indices(window_counts)
    row_idx = _list_parent_indices(spans)[span_idx]
    positions = span_starts[span_idx] + offset
    return (words.offsets[row_idx] + positions)[
        positions + width <= words.counts[row_idx]
    ]


def _hash_windows(block: pa.RecordBatch, width: int) -> Columns:
    words = Words(block["text"])
    starts = _candidate_window_starts(words, block["stretches"], width)
    return {
        "name": hash_sequences(words.hashes, starts, width).view(np.int64),
        "name_check": hash_sequences(mix64(words.hashes), starts, width, seed=1).view(
            np.int64
        ),
        "doc_id": block["doc_id"].take(words.row[starts]),
    }


def _remove_windows(block: pa.RecordBatch, width: int) -> Columns:
    words = Words(block["text"])
    starts = _candidate_window_starts(words, block["stretches"], width)
    window_hashes = hash_sequences(words.hashes, starts, width) ^ mix64(
        words.row[starts]
    )
    owned_hashes = block["owned"].flatten().to_numpy().view(np.uint64) ^ mix64(
        _list_parent_indices(block["owned"])
    )
    duplicate_starts = starts[
        ~pc.is_in(window_hashes, pa.array(owned_hashes)).to_numpy(zero_copy_only=False)
    ]
    removal_mask = interval_mask(
        len(words.row), duplicate_starts, duplicate_starts + width
    )

    offsets = run_offsets(removal_mask, words.row)
    is_removed_run = removal_mask[offsets[:-1]]
    span_starts = offsets[:-1][is_removed_run]
    span_ends = offsets[1:][is_removed_run]
    row_idx = words.row[span_starts]
    spans = pa.StructArray.from_arrays(
        [span_starts - words.offsets[row_idx], span_ends - words.offsets[row_idx]],
        ["start", "end"],
    )
    return {
        "n_words": words.counts,
        "n_removed": words.per_text(removal_mask),
        "kept_text": pc.if_else(
            block["text"].is_valid(),
            _remove_word_ranges(words, span_starts, span_ends),
            None,
        ),
        "removed_spans": to_list_array(
            spans, np.bincount(row_idx, minlength=len(block))
        ),
    }


def _remove_word_ranges(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.StringArray:
    """Return the texts with the given word ranges and their trailing whitespace removed."""
    text_ends = words.byte_offsets[1:] - 1
    next_word_starts = np.append(words.start, len(words.data))[ends]
    removal_ends = np.minimum(next_word_starts, text_ends[words.row[starts]])
    keep_mask = ~interval_mask(len(words.data), words.start[starts], removal_ends)
    texts = [
        words.data[start:end][keep_mask[start:end]].tobytes()
        for start, end in zip(words.byte_offsets, text_ends)
    ]
    return pa.array(texts, pa.binary()).view(pa.string())


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element in a list column."""
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
