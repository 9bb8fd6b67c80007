"""Profiling of missing values, cardinality and skew, to choose a model's grain and size jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import SKETCH_PRECISION, zero_if_null
from starloom.functions.text import trim_string_columns
from starloom.operators.frames import (
    SLOT_COLUMN,
    explode_to_slots,
    label_slots,
    get_slot_label,
)
from starloom.operators.frequent import find_frequent_values, build_partial_sketches
from starloom.schemas import DIMENSIONS, SOURCE_COLUMNS

ColumnSets = Sequence[Sequence[str]]

# String columns, alone or combined, that might identify a dimension member.
CANDIDATE_KEYS: ColumnSets = (
    ("customer_email",),
    ("seller_email",),
    ("store_name",),
    ("store_name", "store_city", "store_country"),
    ("supplier_name", "supplier_country"),
    ("product_name",),
    ("product_name", "product_category", "product_brand"),
    ("sale_date",),
)


def compute_exact_cardinalities(
    raw: DataFrame, column_sets: ColumnSets = CANDIDATE_KEYS
) -> DataFrame:
    """Count distinct trimmed values, including null, for each set of string columns in one scan."""
    width = max(map(len, column_sets))
    padded_sets = ([*names, *["NULL"] * (width - len(names))] for names in column_sets)
    struct_exprs = (
        "struct("
        + ", ".join(f"{name} AS part_{index}" for index, name in enumerate(names))
        + ")"
        for names in padded_sets
    )
    values = (
        trim_string_columns(raw)
        .select(explode_to_slots(struct_exprs, "value"))
        .select(SLOT_COLUMN, "value.*")
    )
    metrics = (
        values.groupBy(*values.columns)
        .count()
        .groupBy(SLOT_COLUMN)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_values"))
    )
    report = label_slots(
        metrics, {"column_set": _format_column_set_names(column_sets)}
    ).fillna(0)
    return report.withColumn(
        "is_unique", F.col("row_count") == F.col("distinct_values")
    )


def estimate_cardinalities(
    raw: DataFrame, column_sets: ColumnSets = CANDIDATE_KEYS
) -> DataFrame:
    """Approximate ``compute_exact_cardinalities`` with HyperLogLog.

    Only one sketch per column set and task is shuffled.
    """

    def build_sketch_sql(names: Sequence[str]) -> str:
        # xxhash64 skips nulls, so null flags are needed to distinguish (null, 'a') from ('a', null).
        hash_args = ", ".join(f"{name} IS NULL, {name}" for name in names)
        return f"hll_sketch_agg(xxhash64({hash_args}), {SKETCH_PRECISION})"

    sketches = {
        f"set_{slot}": build_sketch_sql(names) for slot, names in enumerate(column_sets)
    }
    merged_estimates = F.array(
        *(F.hll_sketch_estimate(F.hll_union_agg(name)) for name in sketches)
    )
    estimates = build_partial_sketches(trim_string_columns(raw), sketches).agg(
        zero_if_null(F.sum("row_count")).alias("row_count"),
        merged_estimates.alias("estimates"),
    )
    return estimates.select(
        "*", F.posexplode("estimates").alias(SLOT_COLUMN, "distinct_estimate")
    ).select(
        get_slot_label(_format_column_set_names(column_sets)).alias("column_set"),
        "row_count",
        "distinct_estimate",
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Count null, space-padded, empty and distinct values per source column and find its mode.

    Values are compared as trimmed strings. Ties for the mode resolve to the smallest value.
    """
    unpivoted = raw.select(
        explode_to_slots((f"CAST({name} AS STRING)" for name in SOURCE_COLUMNS), "text")
    )
    value_counts = unpivoted.groupBy(SLOT_COLUMN, F.trim("text").alias("value")).agg(
        F.count("*").alias("count"),
        F.expr("count_if(startswith(text, ' ') OR endswith(text, ' ')) AS padded"),
    )
    value, row_count = F.col("value"), F.col("count")
    most_frequent = F.min(F.when(value.isNotNull(), F.struct(-row_count, value)))
    metrics = value_counts.groupBy(SLOT_COLUMN).agg(
        F.sum(F.when(value.isNull(), row_count)).alias("null_rows"),
        F.sum("padded").alias("padded_rows"),
        F.sum(F.when(value == "", row_count)).alias("empty_rows"),
        F.count(value).alias("distinct_values"),
        most_frequent["value"].alias("top_value"),
        zero_if_null(F.max(F.when(value.isNotNull(), row_count))).alias("top_rows"),
    )
    return label_slots(metrics, {"column_name": list(SOURCE_COLUMNS)}).fillna(0)


def find_frequent_members(fact: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return the member ids estimated to appear in more than ``min_share`` of the fact rows.

    With the default, every member above 1% is found and none below 0.5%.
    """
    frequent_values = find_frequent_values(
        fact, [dimension.id_column for dimension in DIMENSIONS], min_share
    )
    return frequent_values.filter(F.col("value").isNotNull()).withColumnRenamed(
        "value", "member_id"
    )


def _format_column_set_names(column_sets: ColumnSets) -> list[str]:
    return ["+".join(names) for names in column_sets]
