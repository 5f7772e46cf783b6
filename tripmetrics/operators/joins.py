"""Skew-resistant joins between trips and smaller tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tripmetrics.functions.columns import ColumnLike, explode_range
from tripmetrics.sources.scratch import materialize_with_metrics, measure

MAX_BROADCAST_BYTES = 64 * 2**20

# The salt count for skewed keys scales with the shuffle partitions. Too few salts would collide.
PARTITIONS_PER_SALT = 4
MIN_SALTS = 32

# Size of the row header and of each field slot in Spark's row format.
WORD_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, with a guaranteed upper bound on its size in bytes."""

    frame: DataFrame
    max_bytes: int

    @classmethod
    def measured(cls, df: DataFrame) -> Lookup:
        """Compute the size bound in one pass over ``df``, which should be cheap to evaluate."""
        return cls(df, measure(df, size=_estimate_total_bytes(df))["size"] or 0)

    @classmethod
    def materialized(cls, df: DataFrame) -> Lookup:
        """Materialize ``df`` and compute the size bound during the write."""
        materialized_df, metrics = materialize_with_metrics(
            df, size=_estimate_total_bytes(df)
        )
        return cls(materialized_df, metrics["size"] or 0)

    def select(self, *columns: ColumnLike) -> Lookup:
        """Rename or drop columns. The size bound is reused, so rows must not get wider."""
        return Lookup(self.frame.select(*columns), self.max_bytes)

    def join_to(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "left",
        salts: int | None = None,
    ) -> DataFrame:
        """Join ``rows`` to this table using an inner, left, semi or anti join.

        A small table is broadcast to avoid shuffling ``rows``. A larger one is replicated once per
        salt, spreading a skewed key across that many tasks. By default, ``salts`` scales with the
        shuffle partition count. One salt is enough if the join key is unique in ``rows``.
        """
        if self.max_bytes <= MAX_BROADCAST_BYTES:
            return rows.join(broadcast(self.frame), list(on), how)
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salts = salts or max(MIN_SALTS, shuffle_partitions // PARTITIONS_PER_SALT)
        salted_rows = rows.withColumn("_salt", pmod(spark_partition_id(), salts))
        replicated_lookup = self.frame.withColumn("_salt", explode_range(salts))
        return salted_rows.join(
            replicated_lookup.hint("merge"), [*on, "_salt"], how
        ).drop("_salt")


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back to its source rows on a potentially skewed key.

    Adaptive query execution only splits a skewed partition if both sides are shuffled for the join.
    This coalesce merges nothing, but stops the planner from reusing the aggregate's partitioning.
    """
    return aggregated_df.coalesce(2**31 - 1)


def _estimate_total_bytes(df: DataFrame) -> Column:
    field_sizes = [
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    ]
    return F.sum(sum(field_sizes, WORD_BYTES))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    word_bytes = lit(WORD_BYTES).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        data_bytes = octet_length(value)
    elif isinstance(kind, StructType):
        data_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        element_type = kind.elementType
        data_bytes = aggregate(
            value,
            word_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, element_type),
        )
    elif isinstance(kind, MapType):
        raise TypeError("the size of a map column is not measured")
    else:
        return word_bytes
    return 2 * word_bytes + coalesce(data_bytes, lit(0))
