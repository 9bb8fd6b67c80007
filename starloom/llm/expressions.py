"""Column expressions shared by the corpus operators. All are evaluated entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column_name, F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide using integer arithmetic to avoid floating-point precision loss."""
    return F.call_function("div", dividend, F.lit(divisor))


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if lambdas in ``body`` reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def apply_doubling_steps(
    values: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``step(values, stride)`` for strides 1, 2, 4, ... up to the array length."""
    max_exponent = F.floor(F.log2(F.size(values) + 1)).cast("int")
    strides = F.transform(
        F.sequence(F.lit(0), max_exponent),
        lambda exponent: F.pow(2, exponent).cast("int"),
    )
    return F.aggregate(strides, values, step)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(n log n), avoiding the O(n^2) copying of a fold."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return bind_once(values, lambda bound: apply_doubling_steps(bound, scan_step))
