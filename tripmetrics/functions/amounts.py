"""Fixed-point sums of fares and distances, with decimal rounding and the performance of doubles.

Floating-point sums depend on row order, so a mean that falls on half a cent can round differently
between runs. Casting every row to a decimal fixes that but makes aggregations several times
slower. Instead, each amount is split into integer hundredths and a remainder in integer
billionths. Doubles add integers exactly up to 2**53, which is also where the published double
loses cent precision, and an extreme amount cannot fail the job with an overflow.

A *total* is a struct of those two sums. Totals can be stored and merged without losing precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, nanvl, rint, struct, when

from tripmetrics.functions.columns import ColumnLike, to_column

_BILLIONTHS_PER_HUNDREDTH = 1e7


def to_fixed_point_total(amount: ColumnLike, times: Column | int = 1) -> Column:
    """Convert an amount to a fixed-point total weighted by ``times``, exact to nine decimals."""
    amount = to_column(amount)
    hundredths = rint(amount * 100)
    billionths = nanvl(rint((amount - hundredths / 100) * 1e9), lit(0.0))
    return _total_struct(hundredths * times, billionths * times)


def merge_totals(total: ColumnLike) -> Column:
    """Aggregate function: merge fixed-point totals into a single total."""
    total = to_column(total)
    return _total_struct(F.sum(total["hundredths"]), F.sum(total["billionths"]))


def exact_sum(amount: ColumnLike, times: Column | int = 1) -> Column:
    """Aggregate function: sum amounts into a fixed-point total."""
    return merge_totals(to_fixed_point_total(amount, times))


def total_to_double(total: ColumnLike) -> Column:
    """Convert a fixed-point total to a double."""
    total = to_column(total)
    return total["hundredths"] / 100 + total["billionths"] / 1e9


def rounded_total(total: ColumnLike) -> Column:
    """Convert a fixed-point total to a double, rounded half up to two decimals."""
    total = to_column(total)
    carry = floor(total["billionths"] / _BILLIONTHS_PER_HUNDREDTH + 0.5)
    return (total["hundredths"] + carry) / 100


def rounded_sum(amount: ColumnLike, times: Column | int = 1) -> Column:
    """Aggregate function: sum amounts and round half up to two decimals."""
    return rounded_total(exact_sum(amount, times))


def rounded_mean(total: ColumnLike, count: ColumnLike) -> Column:
    """Divide a fixed-point total by a count and round half up to two decimals."""
    total = to_column(total)
    carry = floor(total["billionths"] * 2 / _BILLIONTHS_PER_HUNDREDTH)
    return _round_half_up(total["hundredths"] * 2 + carry, to_column(count))


def rounded_ratio(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Divide two integers and round half up to two decimals."""
    return _round_half_up(to_column(dividend) * 200.0, to_column(divisor))


def _total_struct(hundredths: Column, billionths: Column) -> Column:
    return struct(hundredths.alias("hundredths"), billionths.alias("billionths"))


def _round_half_up(half_hundredths: Column, divisor: Column) -> Column:
    shifted = (half_hundredths + divisor) / (divisor * 2)
    # ``floor`` returns a long. Doubles that would overflow a long have no fractional part anyway.
    return when(F.abs(shifted) < 2.0**53, floor(shifted)).otherwise(shifted) / 100
