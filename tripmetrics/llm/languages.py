"""Language identification by the character n-gram model with the lowest cross-entropy.

Some model always scores best, even for a language absent from the training data. A prediction is
therefore rejected when its cross-entropy is far above the median for the predicted language. The
rejection threshold is calibrated on held-out labelled texts, using models trained without them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    create_map,
    lit,
    median,
    percentile,
)

from tripmetrics.llm import kneser_ney
from tripmetrics.llm.frames import (
    Columns,
    with_computed_columns,
    per_block,
    text_column,
    deterministic_uniform,
)
from tripmetrics.llm.kneser_ney import CharacterModel, Characters, cross_entropies
from tripmetrics.sources.scratch import Workspace, workspace

UNDETERMINED = "und"

# Text length at which sampling noise affects bits per character as much as topic and style do.
_SHRINKAGE_CHARACTERS = 200

_OUTPUT_SCHEMA = (
    "lang_pred string, score double, rejected boolean, bits double, n_scored long"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, their median cross-entropies, and the rejection threshold."""

    order: int
    models: dict[str, CharacterModel]
    typical_bits: dict[str, float] = field(default_factory=dict)
    max_excess: float = math.inf

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each document, using only its full text.

        ``lang_pred`` is the best-scoring language, with ties broken by name. ``bits`` is its
        cross-entropy per character over ``n_scored`` characters, and ``rejected`` flags a poor fit.
        ``score`` is its probability among the known languages, penalised for poor fit and halved at
        the rejection threshold. Existing columns with these names are overwritten; all rows and
        other columns are preserved.

        Text that is null or has no letters gets ``und`` with score 0 and is rejected. If there are
        no trained models, all other texts also get ``und`` but are not rejected. Empty input
        returns an empty result.
        """
        return with_computed_columns(
            docs,
            per_block(_identify_languages, self),
            _OUTPUT_SCHEMA,
            text=text_column(),
        )


def train_language_identifier(
    docs: DataFrame,
    order: int = 4,
    max_ngrams: int = 2_000_000,
    calibration_share: float = 0.125,
    false_rejection_rate: float = 0.0005,
    min_excess: float = 1.5,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row that has a ``lang``. Rows are not deduplicated.

    A ``calibration_share`` of the texts is held out, along with their duplicates, to calibrate the
    rejection threshold to ``false_rejection_rate``. A small corpus estimates the tail poorly, so a
    threshold below ``min_excess`` bits is shrunk towards that value. The shrinkage decreases with
    each distinct calibration text and reaches zero at ``1 / false_rejection_rate`` texts. The final
    models are trained on the held-out texts too, and keep at most ``max_ngrams`` n-grams of up to
    ``order`` characters.
    """
    if order < 2:
        raise ValueError("smoothing needs an order of at least 2")
    labelled = docs.select(col("lang").cast("string"), text_column()).dropna()
    labelled = labelled.withColumn(
        "set_aside", deterministic_uniform("text") < calibration_share
    )
    with workspace(docs.sparkSession, "languages") as scratch:
        ngram_counts = scratch.save(kneser_ney.count_ngrams(labelled, order))
        models = kneser_ney.fit_character_models(
            ngram_counts, order, max_ngrams, scratch
        )
        calibration_models = kneser_ney.fit_character_models(
            ngram_counts.filter("NOT set_aside"), order, max_ngrams, scratch
        )
        predictions = LanguageIdentifier(order, calibration_models).identify(
            labelled.filter("set_aside")
        )
        typical_bits, max_excess = _calibrate(
            predictions, false_rejection_rate, min_excess, scratch
        )
    return LanguageIdentifier(order, models, typical_bits, max_excess)


def _calibrate(
    predictions: DataFrame,
    false_rejection_rate: float,
    min_excess: float,
    scratch: Workspace,
) -> tuple[dict[str, float], float]:
    """Return the median cross-entropy per language and the rejection threshold in excess bits.

    Values are rounded to keep the histograms behind the exact percentiles small.
    """
    correct = scratch.save(
        predictions.filter("lang_pred = lang AND n_scored > 0")[
            "lang", "bits", "n_scored"
        ]
    )
    medians = correct.groupBy("lang").agg(median(F.round("bits", 2)))
    typical_bits = dict(medians.collect())
    if not typical_bits:
        return {}, math.inf
    typical_bits_map = create_map(
        *(lit(item) for entry in typical_bits.items() for item in entry)
    )
    excess = _excess_bits(col("bits"), typical_bits_map[col("lang")], col("n_scored"))
    threshold, n_distinct_texts = correct.agg(
        percentile(F.round(excess, 2), 1 - false_rejection_rate),
        count_distinct(F.round("bits", 6), "n_scored"),
    ).first()
    shrinkage = max(0, 1 - n_distinct_texts * false_rejection_rate)
    # Scoring divides by the threshold, so clamp it to at least one rounding step.
    return typical_bits, max(
        threshold + shrinkage * max(0, min_excess - threshold), 0.01
    )


def _excess_bits(bits, typical_bits, n_chars):
    """Return bits above ``typical_bits``, discounted for short texts. Accepts arrays or columns."""
    return (bits - typical_bits) * (n_chars / (n_chars + _SHRINKAGE_CHARACTERS)) ** 0.5


def _identify_languages(
    block: pa.RecordBatch, identifier: LanguageIdentifier
) -> Columns:
    characters = Characters(block["text"], identifier.order)
    models = list(identifier.models.values())
    typical_bits = identifier.typical_bits
    char_counts = characters.counts
    languages = list(identifier.models) or [UNDETERMINED]
    is_scored = (char_counts > 0) & bool(models)
    bits = cross_entropies(characters, models) if models else np.zeros((len(block), 1))
    best_index = bits.argmin(axis=1)
    min_bits = bits.min(axis=1)
    probability = 1 / np.exp2((min_bits[:, None] - bits) * char_counts[:, None]).sum(
        axis=1
    )
    baseline_bits = np.array([typical_bits.get(lang, np.nan) for lang in languages])[
        best_index
    ]
    excess_ratio = (
        np.fmax(_excess_bits(min_bits, baseline_bits, char_counts), 0)
        / identifier.max_excess
    )
    return {
        "lang_pred": np.where(
            is_scored, np.array(languages, object)[best_index], UNDETERMINED
        ),
        "score": is_scored * probability * np.exp2(-(excess_ratio**2)),
        "rejected": (char_counts == 0) | (excess_ratio > 1),
        "bits": pa.array(min_bits, mask=~is_scored),
        "n_scored": char_counts,
    }
