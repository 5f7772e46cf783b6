"""Weakly supervised text quality classifier that requires no manual labels.

Heuristic labelling functions vote or abstain on each document. Expectation-maximisation (EM)
estimates their accuracies from their overlaps and conflicts alone (Dawid and Skene, 1979;
Ratner et al., "Data programming", 2016). The posterior is then used as a soft label for a logistic
regression on hashed features, which generalises beyond the labelling functions' thresholds.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, exp, expr, lit
from pyspark.sql.types import StructType

from tripmetrics.llm.arrays import to_list_array, mix64, run_offsets
from tripmetrics.llm.frames import (
    Columns,
    with_computed_columns,
    bounded_sample,
    map_blocks,
    per_block,
    text_column,
    deterministic_uniform,
)
from tripmetrics.llm.text_statistics import (
    RATIO_EXPRESSIONS,
    repeated_window_mask,
    consecutive_repeat_mask,
    text_statistics,
)
from tripmetrics.llm.words import Words
from tripmetrics.sources.scratch import Workspace, workspace


class LabellingFunction(NamedTuple):
    """A rule that labels a text ``good`` or poor when its statistics match a SQL condition."""

    name: str
    good: bool
    condition: str


LABELLING_FUNCTIONS = (
    LabellingFunction("many_symbols", False, "symbols_per_word > 0.1"),
    LabellingFunction("few_letters", False, "letter_share < 0.88"),
    LabellingFunction("shouting", False, "capital_share > 0.5"),
    LabellingFunction("exclaiming", False, "exclamations_per_word > 0.2"),
    LabellingFunction("repeated_phrases", False, "repeat_share > 0.5"),
    LabellingFunction("repeated_lines", False, "dup_line_share > 0.5"),
    LabellingFunction("stuttering", False, "stutter_share > 0.2"),
    LabellingFunction(
        "no_sentences", False, "n_words >= 50 AND sentences_per_word < 0.01"
    ),
    LabellingFunction(
        "plain_and_varied", True, "letter_share > 0.92 AND repeat_share < 0.2"
    ),
    LabellingFunction(
        "calm",
        True,
        "n_words > 0 AND n_symbols + n_exclamations + n_stutters < n_words / 20",
    ),
    LabellingFunction(
        "prose_rhythm",
        True,
        "sentences_per_word BETWEEN 0.02 AND 0.25 AND letter_share > 0.9 AND stutter_share < 0.1",
    ),
)

# n labelling functions yield at most 2**n vote patterns, bounding the rows collected to the driver.
MAX_LABELLING_FUNCTIONS = 18

# Word shapes encode the class of the first and last byte. Each unlisted byte is its own class.
_SHAPE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
)

_EXAMPLE_SCHEMA = StructType().add("posterior", "double").add("features", VectorUDT())


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each labelling function's vote rates on good and poor texts."""

    labellers: tuple[LabellingFunction, ...]
    good_share: float
    on_good: np.ndarray
    on_poor: np.ndarray

    def accuracies(self) -> dict[LabellingFunction, float]:
        """Return the estimated accuracy of each labelling function, excluding abstentions."""
        p_good = self.good_share * self.on_good
        p_poor = (1 - self.good_share) * self.on_poor
        p_correct = np.where(
            [labeller.good for labeller in self.labellers], p_good, p_poor
        )
        return dict(zip(self.labellers, (p_correct / (p_good + p_poor)).tolist()))

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the log odds that a text with no votes is good, and each vote's additive weight."""
        abstain_log_ratio = np.log((1 - self.on_good) / (1 - self.on_poor)).sum()
        return float(_logit(self.good_share) + abstain_log_ratio), _logit(
            self.on_good
        ) - _logit(self.on_poor)

    def posterior(self) -> Column:
        """Return P(good | votes) as an expression over the text statistics and ratio columns."""
        intercept, weights = self.log_odds()
        votes = [_vote(labeller).cast("int") for labeller in self.labellers]
        evidence = sum(vote * weight for vote, weight in zip(votes, weights.tolist()))
        return 1 / (1 + exp(-intercept - evidence))


@dataclass(frozen=True)
class QualityScorer:
    """A linear model on hashed words and word shapes, with the label model used to train it."""

    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    def score(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add ``score``, the probability that the full text is good, and the ``kept`` flag.

        Null or blank texts score 0. Rows are scored independently, so duplicates are preserved.
        Existing ``score`` and ``kept`` columns are replaced; all others pass through.
        """
        score_fn = per_block(_score_block, self.weights, self.intercept)
        scored = with_computed_columns(
            docs, score_fn, "score double", text=text_column()
        )
        return scored.withColumn("kept", col("score") >= min_score)


def train_quality_scorer(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_examples: int = 20_000,
    hash_bits: int = 16,
    regularization: float = 1e-4,
) -> QualityScorer:
    """Fit the label model on all rows and the scorer on up to ``max_examples`` distinct texts.

    Sampling is deterministic and excludes blank texts. If the sample is empty, as with empty input,
    the scorer returns 0.5 for every non-blank text. Only the ``text`` column is read.
    """
    texts = docs.select(text_column()).withColumn(
        "ticket", deterministic_uniform("text")
    )
    with workspace(docs.sparkSession, "weak-labels") as scratch:
        statistics = scratch.save(_with_ratios(texts).drop("text"))
        label_model = fit_label_model(statistics, labellers)
        non_blank = statistics.filter("n_words > 0")
        soft_labels = non_blank.select(
            "ticket", label_model.posterior().alias("posterior")
        ).distinct()
        sampled_labels = bounded_sample(
            scratch.save(soft_labels), max_examples, col("ticket")
        )
        sample = (
            texts.join(broadcast(sampled_labels), "ticket")
            .select("text", "posterior")
            .distinct()
        )
        weights, intercept = _fit_logistic_regression(
            sample, 2**hash_bits, regularization, scratch
        )
    return QualityScorer(weights, intercept, label_model)


def fit_label_model(
    statistics: DataFrame,
    labellers: Sequence[LabellingFunction],
    max_iter: int = 500,
    tolerance: float = 1e-7,
) -> LabelModel:
    """Fit the label model on all rows with EM, assuming conditionally independent votes.

    Vote pattern counts are sufficient statistics, so Spark aggregates them once and EM iterates on
    the driver. Initialising from the majority vote determines which latent class is good.
    """
    if not 0 < len(labellers) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"there must be from 1 to {MAX_LABELLING_FUNCTIONS} labellers")
    patterns = sorted(
        statistics.groupBy(array(*map(_vote, labellers))).count().collect()
    )
    vote_matrix = np.array([votes for votes, _ in patterns], float).reshape(
        -1, len(labellers)
    )
    counts = np.array([count for _, count in patterns], float)
    posterior = _sigmoid(
        vote_matrix @ [1 if labeller.good else -1 for labeller in labellers]
    )
    for _ in range(max_iter):
        good_counts, poor_counts = counts * posterior, counts * (1 - posterior)
        vote_rates = [
            (mass @ vote_matrix + 1) / (mass.sum() + 2)
            for mass in (good_counts, poor_counts)
        ]
        model = LabelModel(
            tuple(labellers), (good_counts.sum() + 1) / (counts.sum() + 2), *vote_rates
        )
        intercept, weights = model.log_odds()
        prev_posterior = posterior
        posterior = _sigmoid(intercept + vote_matrix @ weights)
        if np.allclose(prev_posterior, posterior, rtol=0, atol=tolerance):
            break
    return model


def _vote(labeller: LabellingFunction) -> Column:
    return coalesce(expr(labeller.condition), lit(False))


def _with_ratios(docs: DataFrame) -> DataFrame:
    return text_statistics(docs).withColumns(
        {name: expr(sql) for name, sql in RATIO_EXPRESSIONS.items()}
    )


def _fit_logistic_regression(
    sample: DataFrame, slots: int, regularization: float, scratch: Workspace
) -> tuple[np.ndarray, float]:
    """Fit on soft labels by expanding each into probability-weighted positive and negative rows."""
    examples = map_blocks(
        sample, per_block(_to_training_examples, slots), _EXAMPLE_SCHEMA
    )
    examples, metrics = scratch.save_with(examples, rows=F.count("*"))
    if not metrics["rows"]:
        return np.zeros(slots), 0.0
    stack_expr = "stack(2, 1D, posterior, 0D, 1 - posterior) AS (label, weight)"
    examples = examples.coalesce(sample.sparkSession.sparkContext.defaultParallelism)
    model = LogisticRegression(
        weightCol="weight",
        regParam=regularization,
        standardization=False,
        maxIter=60,
        tol=1e-4,
    ).fit(examples.selectExpr("features", stack_expr))
    return model.coefficients.toArray(), model.intercept


def _extract_features(
    words: Words, slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed word and word shape features as sparse (row, feature index, value) arrays.

    Each value is the square root of the feature's relative frequency in its text.
    """
    byte_classes = np.arange(256)
    for members in _SHAPE_CLASSES:
        byte_classes[list(members)] = members[0]
    boundary_classes = (
        byte_classes[words.data[words.start]] * 256
        + byte_classes[words.data[words.end - 1]]
    )
    shape_hashes = mix64(
        4 * boundary_classes
        + 2 * repeated_window_mask(words)
        + consecutive_repeat_mask(words)
    )
    buckets = (np.stack([words.hashes, shape_hashes]) % np.uint64(slots)).view(np.int64)
    flat_indices = np.sort(buckets + words.row * slots, axis=None)
    offsets = run_offsets(flat_indices)
    row_idx, feature_idx = np.divmod(flat_indices[offsets[:-1]], slots)
    return row_idx, feature_idx, np.sqrt(np.diff(offsets) / words.counts[row_idx])


def _to_training_examples(block: pa.RecordBatch, slots: int) -> Columns:
    row_idx, feature_idx, values = _extract_features(Words(block["text"]), slots)
    counts = np.bincount(row_idx, minlength=len(block))
    sparse_vectors = {
        "type": np.zeros(len(block), np.int8),
        "size": np.full(len(block), slots),
        "indices": to_list_array(feature_idx, counts),
        "values": to_list_array(values, counts),
    }
    features = pa.RecordBatch.from_pydict(sparse_vectors).to_struct_array()
    return {"posterior": block["posterior"], "features": features}


def _score_block(
    block: pa.RecordBatch, weights: np.ndarray, intercept: float
) -> Columns:
    words = Words(block["text"])
    row_idx, feature_idx, values = _extract_features(words, len(weights))
    margins = intercept + np.bincount(
        row_idx, weights[feature_idx] * values, minlength=len(block)
    )
    return {"score": np.where(words.counts > 0, _sigmoid(margins), 0.0)}


def _logit(probability):
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
