"""Shared linear model utilities for training on pre-aggregated trips and scoring without vectors.

MLlib builds a vector per row, which costs several times as much as reading the row. To avoid this,
models are trained on a weighted aggregate whose size is bounded by feature cardinality, and trips
are scored with a native column expression over the fitted coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, count, explode, get, lit

from tripmetrics.functions.columns import constant_array
from tripmetrics.sources.scratch import materialize


class CategoricalFeature(NamedTuple):
    """An integer-encoded feature in ``[0, size)``. Null is treated as a separate category."""

    value: Column
    size: int

    @property
    def slot(self) -> Column:
        """The category index, with null mapped to ``size``."""
        return coalesce(self.value.cast("int"), lit(self.size))


@dataclass(frozen=True)
class FeatureSet:
    """Named feature expressions over cleaned trips. Numeric features must not be null."""

    numbers: dict[str, Column]
    categories: dict[str, CategoricalFeature]

    def examples(
        self,
        trips: DataFrame,
        label: Column,
        bins: Sequence[Column],
        prior_labels: Sequence[float],
    ) -> DataFrame:
        """Group by categories and bins into mean ``features``, mean ``label`` and a count ``weight``.

        Adds one row with default features per ``prior_labels`` entry, so empty input can be fitted.
        """
        group_keys = [
            category.slot.alias(name) for name, category in self.categories.items()
        ]
        numeric_cols = {**self.numbers, "label": label}
        means = [avg(value).alias(name) for name, value in numeric_cols.items()]
        summary = trips.groupBy(*group_keys, *bins).agg(
            *means, count("*").alias("weight")
        )
        summary = summary.select(*self.categories, *numeric_cols, "weight")

        priors = trips.sparkSession.range(1).select(explode(lit(list(prior_labels))))
        fill_values = {
            name: category.size for name, category in self.categories.items()
        }
        fill_values |= dict.fromkeys(self.numbers, 0) | {"weight": 1}
        summary = summary.unionByName(
            priors.toDF("label"), allowMissingColumns=True
        ).fillna(fill_values)
        summary = materialize(summary.hint("rebalance"))

        one_hot_cols = [f"{name}_flags" for name in self.categories]
        encoder = OneHotEncoder(
            inputCols=list(self.categories), outputCols=one_hot_cols, dropLast=False
        )
        assembler = VectorAssembler(
            inputCols=[*self.numbers, *one_hot_cols], outputCol="features"
        )
        return assembler.transform(encoder.fit(summary).transform(summary))

    def score(self, model: LinearRegressionModel | LogisticRegressionModel) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        sizes = [category.size + 1 for category in self.categories.values()]
        if model.numFeatures != len(self.numbers) + sum(sizes):
            raise ValueError("the model was trained on other features")
        weights = iter(model.coefficients.toArray().tolist())
        terms = [feature * next(weights) for feature in self.numbers.values()]
        for category, size in zip(self.categories.values(), sizes):
            category_weights = constant_array(list(islice(weights, size)), "double")
            terms.append(get(category_weights, category.slot))
        return sum(terms, lit(model.intercept))
