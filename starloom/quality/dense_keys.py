"""Checks for newly assigned surrogate keys that avoid shuffling the fact table.

Newly assigned dimension ids are exactly 1..n, so a foreign key is valid if it lies in that range.
Ids are also consecutive, so one bitmap word checks 64 of them for duplicates. For any other star
schema, or to find the offending rows, use the reports in ``constraints``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import union_all
from starloom.schemas import DATE_TABLE, FOREIGN_KEYS, PRIMARY_KEYS
from starloom.star import StarSchema


def dense_key_report(star: StarSchema) -> DataFrame:
    """Check that keys are unique and non-null, and that dimension ids run from 1 without gaps."""
    keys = [*PRIMARY_KEYS.items(), (DATE_TABLE, "unix_date(full_date)")]
    key_values = union_all(
        star.table(table).selectExpr(f"'{key}' AS key", f"{key} AS value")
        for table, key in keys
    )
    bucket_metrics = key_values.groupBy("key", F.expr("shiftright(value, 6)")).agg(
        F.count("*").alias("row_count"),
        F.expr(
            "bit_count(bit_or(shiftleft(1L, CAST(value & 63 AS INT)))) AS distinct_values"
        ),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    metrics = bucket_metrics.groupBy("key").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("distinct_values").alias("distinct_values"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    is_dense = ~F.col("key").isin(*FOREIGN_KEYS) | F.expr(
        "lowest = 1 AND highest = row_count"
    )
    return metrics.withColumn(
        "passed", F.expr("distinct_values <=> row_count") & is_dense
    )


def dense_reference_report(star: StarSchema) -> DataFrame:
    """Check that each fact foreign key is non-null and within its dimension's 1..n id range."""
    range_exprs = (f"""struct('{key}' AS key, count(*) - count({key}) AS null_rows,
            min({key}) AS lowest, max({key}) AS highest)""" for key in FOREIGN_KEYS)
    dimension_rows = union_all(
        star.table(table).selectExpr(f"'{key}' AS key")
        for key, table in FOREIGN_KEYS.items()
    )
    in_range = "lowest IS NULL OR lowest >= 1 AND highest <= zeroifnull(members)"
    return (
        star.fact.selectExpr(f"array({', '.join(range_exprs)}) AS ranges")
        .select(F.inline("ranges"))
        .join(
            dimension_rows.groupBy("key").agg(F.count("*").alias("members")),
            "key",
            "left",
        )
        .withColumn("passed", F.expr(f"null_rows = 0 AND ({in_range})"))
    )
