"""Reproducible random sampling of raw records.

Rows are selected by a hash of the seed and their position in the source file (see
``sources.layers.read_raw``). Duplicate rows are sampled independently, and the result is unaffected
by the number of tasks or by task retries.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    posexplode,
    rint,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
)

from tripmetrics.operators.cleaning import to_silver
from tripmetrics.operators.ingest import normalize_raw_trips
from tripmetrics.sources.layers import SOURCE_POSITION_COLUMN

DEFAULT_FRACTION = 0.05
DEFAULT_SEED = 42

_TICKET_BITS = 60
# Each counting pass narrows the hash range by this many bits, collecting up to 4096 counts.
_BITS_PER_PASS = 12
# A hash range with at most this many rows is sorted instead of being narrowed further.
MAX_TICKETS_SORTED = 10_000

# Critical z-value for a two-sided 95% confidence interval.
_Z_95 = 1.96


def sample_size(rows: int, fraction: float) -> int:
    """Return ``rows * fraction`` rounded down, at least 1 but never more than ``rows``."""
    if not fraction > 0:
        raise ValueError(f"the fraction must be above 0, not {fraction}")
    return min(rows, max(1, math.floor(rows * Fraction(str(fraction)))))


def exact_sample(raw: DataFrame, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement by taking the lowest hashes.

    The cutoff hash is found by radix selection, counting rows in successively narrower hash ranges.
    These passes read no data columns and need no global sort or single-task stage.
    """
    if size == 0:
        return raw.filter(lit(False))
    row_hash = _sampling_hash(seed)
    candidates, remaining = raw, size
    for shift in range(_TICKET_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        hash_prefix = shiftright(row_hash, shift)
        for prefix, count in sorted(candidates.groupBy(hash_prefix).count().collect()):
            if remaining <= count:
                break
            remaining -= count
        else:
            return raw
        candidates = raw.filter(hash_prefix == prefix)
        if count <= MAX_TICKETS_SORTED:
            break
    position_columns = (
        f"{SOURCE_POSITION_COLUMN}.file_path",
        f"{SOURCE_POSITION_COLUMN}.row_index",
    )
    sort_keys = candidates.select(row_hash.alias("ticket"), *position_columns)
    cutoff_hash, file_path, row_index = sort_keys.orderBy(sort_keys.columns).take(
        remaining
    )[-1]
    passes_tiebreak = struct(*position_columns) <= struct(
        lit(file_path), lit(row_index).cast("long")
    )
    return raw.filter(
        (row_hash < cutoff_hash) | ((row_hash == cutoff_hash) & passes_tiebreak)
    )


def bernoulli_sample(
    raw: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row independently with probability ``fraction``."""
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    return raw.filter(_sampling_hash(seed) < int(fraction * 2**_TICKET_BITS))


def estimate_hourly_demand(
    raw: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate valid trips for each of the 24 hours from a sample, with a 95% margin of error."""
    sampled_trips = to_silver(
        normalize_raw_trips(bernoulli_sample(raw, fraction, seed))
    )
    hourly_counts = array(*(count_if(col("hour_of_day") == hour) for hour in range(24)))
    sample_count = col("sampled_trips")
    return (
        sampled_trips.agg(hourly_counts.alias("counts"))
        .select(posexplode("counts").alias("hour_of_day", "sampled_trips"))
        .withColumns(
            {
                "estimated_trips": rint(sample_count / fraction).cast("long"),
                "margin_trips": _Z_95 / fraction * sqrt((1 - fraction) * sample_count),
            }
        )
    )


def _sampling_hash(seed: int) -> Column:
    # Exclude the directory so that files copied to another location yield the same sample.
    position_columns = (
        f"{SOURCE_POSITION_COLUMN}.{name}"
        for name in ("file_name", "file_size", "row_index")
    )
    return shiftrightunsigned(xxhash64(lit(seed), *position_columns), 64 - _TICKET_BITS)
