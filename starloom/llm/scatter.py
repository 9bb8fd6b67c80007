"""Shuffle keys that distribute rows evenly and stay deterministic across task retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.staging import stage

# Up to this many rows can share a key without causing skew.
MAX_KEY_REPEATS = 16


def with_shuffle_key(
    df: DataFrame, output_col: str, key_cols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Add a uniformly distributed 64-bit shuffle key that at most a few rows share.

    The value is a seeded hash of ``key_cols``, so it is independent of partitioning and row order.
    If any key, including null, occurs in more than ``MAX_KEY_REPEATS`` rows, generated row IDs are
    hashed instead. These IDs are nondeterministic, so the result is staged to keep it stable.
    """
    key_hash = F.xxhash64(F.lit(seed), *key_cols)
    if df.groupBy(key_hash).count().filter(F.col("count") > MAX_KEY_REPEATS).isEmpty():
        return df.withColumn(output_col, key_hash)
    return stage(
        df.withColumn(
            output_col, F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
        )
    )
