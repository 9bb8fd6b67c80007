"""Sketch aggregation and frequent-value (heavy hitter) detection."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import quoted

DEFAULT_MIN_SHARE = 0.001

# This many counters per potential frequent value keeps the estimation error below a third of the
# requested share.
_COUNTERS_PER_VALUE = 10
_NUM_MERGE_GROUPS = 256


def build_partial_sketches(df: DataFrame, sketch_exprs: Mapping[str, str]) -> DataFrame:
    """Compute ``row_count`` and the named SQL aggregates for a bounded number of partition groups.

    These are cheap to merge, whereas a global aggregate sends every task's sketch to one reducer.
    """
    return df.groupBy(F.spark_partition_id() % _NUM_MERGE_GROUPS).agg(
        F.count("*").alias("row_count"),
        *(F.expr(expression).alias(name) for name, expression in sketch_exprs.items()),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find values, including null, estimated to occur in more than ``min_share`` of the rows.

    The columns must have the same type. Each task summarises its rows in a frequent-items sketch,
    so only sketches are shuffled. Returns column_name, value, row_estimate and total_rows, with
    at most about ``1 / min_share`` rows per column.
    """
    if min_share < DEFAULT_MIN_SHARE:
        raise ValueError(f"shares below {DEFAULT_MIN_SHARE} need too large a sketch")
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(_COUNTERS_PER_VALUE / min_share)
    sketch_exprs = {
        name: f"approx_top_k_accumulate({quoted(name)}, {num_counters})"
        for name in columns
    }
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        build_partial_sketches(df, sketch_exprs)
        .unpivot(
            "row_count", [quoted(name) for name in columns], "column_name", "sketch"
        )
        .groupBy("column_name")
        .agg(F.expr(top_k_sql).alias("top"), F.sum("row_count").alias("total_rows"))
        .select(
            "column_name", F.inline("top").alias("value", "row_estimate"), "total_rows"
        )
        .filter(F.col("row_estimate") > F.col("total_rows") * min_share)
    )
