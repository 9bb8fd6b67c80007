"""Small helpers for assembling reports from several DataFrames."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOT_COLUMN = "slot"


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame from column values, using Arrow to avoid a Python task."""
    return spark.createDataFrame(pa.table(dict(columns))).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return functools.reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_slot_index(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames, tagging each row with the index of its source DataFrame in ``slot``.

    A single aggregation grouped by slot can then replace one aggregation per DataFrame.
    """
    return union_all(
        df.withColumn(SLOT_COLUMN, F.lit(slot)) for slot, df in enumerate(dfs)
    )


def explode_to_slots(expressions: Iterable[str], value_column: str) -> Column:
    """Explode SQL expressions of the same type into rows of ``slot`` (index) and ``value_column``."""
    return F.expr(f"posexplode(array({', '.join(expressions)}))").alias(
        SLOT_COLUMN, value_column
    )


def get_slot_label(labels: Iterable[Any]) -> Column:
    """Return the label at the row's ``slot`` index."""
    return F.lit(list(labels))[F.col(SLOT_COLUMN)]


def label_slots(metrics: DataFrame, labels: Mapping[str, Sequence[Any]]) -> DataFrame:
    """Replace ``slot`` with label columns, adding a row of null metrics for each missing slot.

    ``metrics`` must have at most one row per slot. The added rows keep empty inputs in the report.
    """
    num_slots = len(next(iter(labels.values())))
    slots = metrics.sparkSession.range(num_slots, numPartitions=1).toDF(SLOT_COLUMN)
    return slots.join(F.broadcast(metrics), SLOT_COLUMN, "left").select(
        *(get_slot_label(values).alias(name) for name, values in labels.items()),
        *(name for name in metrics.columns if name != SLOT_COLUMN),
    )


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared keys using null-safe equality."""
    right_aliases = {
        key: get_unused_column_name(left, f"_right_{key}") for key in join_keys
    }
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
