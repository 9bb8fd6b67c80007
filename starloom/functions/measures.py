"""Aggregate expressions for monetary amounts and quantities.

Amounts are summed and compared as exact decimals, and only cast to double on output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(24,2)"

# 2**14 HyperLogLog registers estimate distinct counts with a 0.8% standard error in about 16 KB.
SKETCH_PRECISION = 14


def money_sum(amount: Column | str = "sale_total_price") -> Column:
    """Return the exact sum of the amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY)


def money_sum_or_zero(amount: Column | str = "sale_total_price") -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return zero_if_null(money_sum(amount))


def mean_amount(total: Column | str, count: Column | str) -> Column:
    """Compute the mean amount from a total and a count, to six decimal places like ``avg``."""
    return F.try_divide(total, count).cast("decimal(28,6)")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if either input is null or ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def id_of_largest(id_column: str, amount_column: str) -> Column:
    """Aggregate to the id with the largest non-null amount, breaking ties by smallest id."""
    return F.min_by(id_column, F.struct(-F.col(amount_column), id_column))


def ranking_order(amount_column: str, id_column: str) -> list[Column]:
    """Return the sort order for all rankings: amount descending, nulls last, then id ascending."""
    return [F.desc_nulls_last(amount_column), F.asc(id_column)]
