"""Character n-gram language models with interpolated Kneser-Ney smoothing, trained with Spark.

The highest order uses raw counts. Lower orders use continuation counts: the number of distinct
characters that precede an n-gram (Chen and Goodman, "An empirical study of smoothing techniques",
1998). Text is lowercased, and each run of non-letters is collapsed to a single space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    left,
    lit,
    right,
    substring,
)

from tripmetrics.llm.arrays import (
    factorize,
    hash_sequences,
    mix64,
    counts_to_offsets,
    segment_sums,
)
from tripmetrics.llm.frames import Columns, map_blocks
from tripmetrics.llm.words import to_python_strings
from tripmetrics.sources.scratch import Workspace

# The lowest order backs off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 2**16

# Each task pre-aggregates counts across blocks and flushes them once they exceed this many rows.
_HELD_COUNTS = 500_000


class Characters:
    """The characters that a model predicts in a block of texts.

    Texts are left-padded, so each predicted character ends a full n-gram. ``starts`` holds the
    n-grams' offsets into the code point array ``points``. ``counts`` holds the number of predicted
    characters per text, which is 0 for a text with no letters.
    """

    def __init__(self, texts: pa.Array, order: int):
        padded = [f"{' ' * order}{text.lower()} " for text in to_python_strings(texts)]
        offsets = counts_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        is_letter = np.char.isalpha(code_points.view("<U1"))
        is_predicted = is_letter | np.roll(is_letter, 1)
        keep_mask = is_predicted.copy()
        keep_mask[offsets[:-1, None] + np.arange(order - 1)] = True
        self.order = order
        self.points = np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask]
        self.starts = np.flatnonzero(is_predicted[keep_mask]) - (order - 1)
        self.counts = segment_sums(is_predicted, offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of every n-gram."""
        return hash_sequences(self.points, self.starts, self.order)


class CharacterModel(NamedTuple):
    """Model for one language, indexed by sorted hashes of n-grams of all orders and their contexts.

    A character's probability is its n-gram's discounted ``mass``, plus the context's ``backoff``
    weight times the probability under the next lower order.
    """

    grams: np.ndarray
    mass: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray

    def probabilities(
        self, code_points: np.ndarray, starts: np.ndarray, order: int
    ) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probs = np.full(len(starts), 1 / _ALPHABET_SIZE)
        for width in range(1, order + 1):
            suffix_starts = starts + order - width
            gram, context = (
                hash_sequences(code_points, suffix_starts, n)
                for n in (width, width - 1)
            )
            probs *= _look_up(self.contexts, self.backoff, context, missing=1)
            probs += _look_up(self.grams, self.mass, gram, missing=0)
        return probs


def cross_entropies(
    characters: Characters, models: Sequence[CharacterModel]
) -> np.ndarray:
    """Compute cross-entropy in bits per character, with a row per text and a column per model."""
    codes, unique_indices = factorize(characters.hashes())
    distinct_ngrams = (
        characters.points,
        characters.starts[unique_indices],
        characters.order,
    )
    offsets = counts_to_offsets(characters.counts)
    bits = [
        segment_sums(
            (-np.log2(model.probabilities(*distinct_ngrams)))[codes],
            offsets,
            np.float64,
        )
        for model in models
    ]
    return np.column_stack(bits) / np.maximum(characters.counts, 1)[:, None]


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` in ``text``, grouped by ``lang`` and ``set_aside``."""
    schema = "lang string, set_aside boolean, gram string, count long"
    partial_counts = map_blocks(
        docs, partial(_count_partition_ngrams, order=order), schema
    )
    return partial_counts.groupBy("lang", "set_aside", "gram").agg(
        F.sum("count").alias("count")
    )


def fit_character_models(
    counts: DataFrame, order: int, max_grams: int, work: Workspace
) -> dict[str, CharacterModel]:
    """Fit one model per ``lang`` from the highest-order n-gram ``counts``.

    The models hold at most ``max_grams`` n-grams in total, so they can be sent to every task. Only
    above that limit are the rarest n-grams of the largest (language, order) levels pruned, with
    their probability mass reassigned to the backoff weights.
    """
    gram = col("gram")
    width = F.length("gram").alias("width")
    highest_order = counts.groupBy("lang", gram).agg(F.sum("count").alias("count"))
    suffixes = array(*(right(gram, lit(n)) for n in range(2, order + 1)))
    distinct_suffixes = counts.select(
        "lang", explode(suffixes).alias("gram")
    ).distinct()
    lower_orders = distinct_suffixes.groupBy(
        "lang", substring(gram, 2, order).alias("gram")
    ).count()
    grams = work.save(
        highest_order.union(lower_orders).withColumn(
            "context", left(gram, F.length(gram) - 1)
        )
    )

    histograms = defaultdict(dict)
    counts_of_counts = grams.groupBy("lang", width, "count").agg(F.count("*")).collect()
    for lang, length, count, n_types in counts_of_counts:
        histograms[lang, length][count] = n_types
    thresholds = _pruning_thresholds(histograms, max_grams)
    levels = [
        (*level, _estimate_discount(histogram), thresholds[level])
        for level, histogram in histograms.items()
    ]
    if not levels:
        return {}
    levels = pa.table(
        list(map(list, zip(*levels))), ["lang", "width", "discount", "pruned"]
    )
    totals = grams.groupBy("lang", "context").agg(F.sum("count").alias("total"))
    entries = (
        grams.select("*", width)
        .join(broadcast(counts.sparkSession.createDataFrame(levels)), ["lang", "width"])
        .filter("count > pruned")
        .join(totals, ["lang", "context"])
        .selectExpr("lang", "gram", "(count - discount) / total AS mass")
        .toArrow()
    )
    languages = sorted(pc.unique(entries["lang"]).to_pylist())
    return {
        lang: _build_character_model(entries.filter(pc.field("lang") == lang))
        for lang in languages
    }


def _count_partition_ngrams(
    blocks: Iterator[pa.RecordBatch], order: int
) -> Iterator[Columns]:
    buffer: list[pa.Table] = []
    for block in blocks:
        buffer.append(_count_block_ngrams(block, order))
        if sum(map(len, buffer)) > 2 * _HELD_COUNTS:
            buffer = [pa.table(_merge_counts(buffer))]
            if len(buffer[0]) > _HELD_COUNTS:
                yield _merge_counts([buffer.pop()])
    if buffer:
        yield _merge_counts(buffer)


def _count_block_ngrams(block: pa.RecordBatch, order: int) -> pa.Table:
    characters = Characters(block["text"], order)
    row_indices = np.repeat(np.arange(len(block)), characters.counts)
    lang_indices = block["lang"].dictionary_encode().indices.to_numpy()
    group_hashes = mix64(
        2 * lang_indices + block["set_aside"].to_numpy(zero_copy_only=False)
    )
    codes, unique_indices = factorize(characters.hashes() ^ group_hashes[row_indices])
    code_points = characters.points[
        characters.starts[unique_indices, None] + np.arange(order)
    ]
    return pa.table(
        {
            "lang": block["lang"].take(row_indices[unique_indices]),
            "set_aside": block["set_aside"].take(row_indices[unique_indices]),
            "gram": pa.array(code_points.view(f"<U{order}").ravel(), pa.string()),
            "count": np.bincount(codes),
        }
    )


def _merge_counts(tables: list[pa.Table]) -> Columns:
    keys = ["lang", "set_aside", "gram"]
    sums = (
        pa.concat_tables(tables)
        .group_by(keys, use_threads=False)
        .aggregate([("count", "sum")])
    )
    return {
        **{key: sums[key].combine_chunks() for key in keys},
        "count": sums["count_sum"].to_numpy(),
    }


def _estimate_discount(histogram: dict[int, int]) -> float:
    """Return the leave-one-out discount, with add-one smoothing to keep it in (0, 1)."""
    singletons = histogram.get(1, 0) + 1
    doubletons = histogram.get(2, 0) + 1
    return singletons / (singletons + 2 * doubletons)


def _pruning_thresholds(
    histograms: dict[tuple[str, int], dict[int, int]], budget: int
) -> dict[tuple[str, int], int]:
    """Return the highest count to prune for each (language, order) level, or 0 to prune nothing.

    Levels are processed smallest first, and each may use an equal share of the remaining budget.
    """
    thresholds = {}
    for level in sorted(
        histograms, key=lambda level: (sum(histograms[level].values()), level)
    ):
        thresholds[level] = _max_pruned_count(
            histograms[level], budget // (len(histograms) - len(thresholds))
        )
        budget -= sum(
            n_types
            for count, n_types in histograms[level].items()
            if count > thresholds[level]
        )
    return thresholds


def _max_pruned_count(histogram: dict[int, int], budget: int) -> int:
    for count in sorted(histogram, reverse=True):
        budget -= histogram[count]
        if budget < 0:
            return count
    return 0


def _build_character_model(entries: pa.Table) -> CharacterModel:
    gram_strings = entries["gram"].to_pylist()
    mass = entries["mass"].to_numpy()
    widths = np.array([len(gram) for gram in gram_strings])
    code_points = np.frombuffer("".join(gram_strings).encode("utf-32-le"), "<u4")
    starts = counts_to_offsets(widths)
    grams, contexts = np.empty((2, len(widths)), np.uint64)
    for width in np.unique(widths):
        indices = np.flatnonzero(widths == width)
        grams[indices] = hash_sequences(code_points, starts[indices], width)
        contexts[indices] = hash_sequences(code_points, starts[indices], width - 1)
    sort_order = np.argsort(grams)
    contexts, context_indices = np.unique(contexts[sort_order], return_inverse=True)
    backoff = 1 - np.bincount(context_indices, mass[sort_order])
    return CharacterModel(
        grams[sort_order], mass[sort_order], contexts, backoff.clip(np.finfo(float).eps)
    )


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, missing: float
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], missing)
