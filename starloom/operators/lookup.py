"""Skew-resistant many-to-one joins using broadcasting and key salting."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import union_all
from starloom.session import get_shuffle_partitions

# Optional lookup table column with the number of input rows per key. Dropped before the join.
MATCHING_ROWS = "matching_rows"

JoinKey = tuple[str, ...]
_HashesBySaltCount = dict[int, list[int]]

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_SALT_SEED_COLUMN = "_spread"
_SALT_COLUMN = "_salt"

# Fraction of rows sampled to detect hot keys. Affects partition balance, never the result.
_SAMPLE_FRACTION = 0.05
# With fewer sampled rows, a key's estimated share is often off by more than 10%.
_MIN_SAMPLE_ROWS = 100
# Salt buckets can hash to the same partition, so keep each much smaller than a partition.
_SALTS_PER_PARTITION = 4


def join_lookup_tables(
    df: DataFrame, lookups: Mapping[str | JoinKey, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to each table in ``lookups``, a mapping of join keys to lookup tables.

    The result is the same as with plain joins. Tables within the session's broadcast threshold are
    broadcast. The rest use a shuffle join, with each hot key (including null) salted into buckets
    of at most a quarter of a partition. Unless a shuffled table has ``MATCHING_ROWS``, the join
    keys of ``df`` are scanned first, so ``df`` should be cheap to re-read in that case.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"a lookup is one of {', '.join(_JOIN_TYPES)}, not {how}")
    lookups_by_key = {
        (key,) if isinstance(key, str) else key: lookup_df
        for key, lookup_df in lookups.items()
    }
    shuffle_lookups = {
        key: lookup_df
        for key, lookup_df in lookups_by_key.items()
        if not fits_broadcast(lookup_df)
    }
    hot_keys = _find_hot_keys(df, shuffle_lookups)
    joined_df = _with_salt_seed(df) if hot_keys else df
    for key, lookup_df in lookups_by_key.items():
        if MATCHING_ROWS in lookup_df.columns:
            lookup_df = lookup_df.drop(MATCHING_ROWS)
        elif key in shuffle_lookups:
            lookup_df = prefilter_by_keys(lookup_df, df, *key)
        if key in hot_keys:
            joined_df = _salted_join(
                joined_df, lookup_df, key, _key_hash(df, key), hot_keys[key], how
            )
        else:
            joined_df = joined_df.join(
                lookup_df if key in shuffle_lookups else F.broadcast(lookup_df),
                list(key),
                how,
            )
    return joined_df.drop(_SALT_SEED_COLUMN)


def prefilter_by_keys(lookup_df: DataFrame, df: DataFrame, *key: str) -> DataFrame:
    """Filter a large lookup table to the join keys in ``df``, if those keys can be broadcast.

    This avoids shuffling an entire large table to join it to a small batch.
    """
    keys_df = df.select(*key)
    if fits_broadcast(lookup_df) or not fits_broadcast(keys_df):
        return lookup_df
    # No broadcast hint, so Spark can re-plan the join once it knows the actual size of the keys.
    return lookup_df.join(keys_df.distinct(), list(key), "left_semi")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate: input file size scaled by the share of columns selected."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _key_hash(df: DataFrame, key: JoinKey) -> Column:
    """Hash the join key using the types in ``df``, so a lookup table with wider types still matches."""
    return F.xxhash64(*(F.col(name).try_cast(df.schema[name].dataType) for name in key))


def _find_hot_keys(
    df: DataFrame,
    lookups: Mapping[JoinKey, DataFrame],
    fraction: float = _SAMPLE_FRACTION,
) -> dict[JoinKey, _HashesBySaltCount]:
    """For each join key, find the values that would each fill more than half a partition.

    Regardless of data size, there are at most about two such values per partition, and only their
    hashes are collected. If the sampled ``fraction`` has too few rows for a hot value, partitions
    hold at most a few thousand rows, so this falls back to counting all rows.
    """
    precounted_keys = [key for key in lookups if MATCHING_ROWS in lookups[key].columns]
    keys_to_sample = [key for key in lookups if key not in precounted_keys]
    share_dfs = [
        _compute_value_shares(lookups[key], F.lit(key_index), _key_hash(df, key), 1)
        for key_index, key in enumerate(precounted_keys, start=len(keys_to_sample))
    ]
    if keys_to_sample:
        hashes = F.array(*(_key_hash(df, key) for key in keys_to_sample))
        # PySpark ignores the seed unless the fraction is also passed by keyword.
        sample_df = df.sample(fraction=fraction, seed=0).select(F.posexplode(hashes))
        counts_df = sample_df.groupBy("pos", "col").agg(
            F.count("*").alias(MATCHING_ROWS)
        )
        share_dfs.append(
            _compute_value_shares(
                counts_df, F.col("pos"), F.col("col"), len(keys_to_sample)
            )
        )
    hot_keys = defaultdict(lambda: defaultdict(list))
    if share_dfs:
        keys = [*keys_to_sample, *precounted_keys]
        num_partitions = get_shuffle_partitions(df.sparkSession)
        hot_values_df = union_all(share_dfs).filter(
            F.col("share") > 0.5 / num_partitions
        )
        for key_index, key_hash, share, row_count in sorted(hot_values_df.collect()):
            if (
                key_index < len(keys_to_sample)
                and row_count < _MIN_SAMPLE_ROWS
                and fraction < 1
            ):
                return _find_hot_keys(df, lookups, fraction=1.0)
            num_salts = 2 ** math.ceil(
                math.log2(share * num_partitions * _SALTS_PER_PARTITION)
            )
            hot_keys[keys[key_index]][num_salts].append(key_hash)
    return hot_keys


def _compute_value_shares(
    counts_df: DataFrame, key_index: Column, key_hash: Column, num_keys: int
) -> DataFrame:
    """Compute each value's share of rows from counts that include every row ``num_keys`` times."""
    total = counts_df.agg(F.sum(MATCHING_ROWS)).scalar()
    share = F.try_divide(F.col(MATCHING_ROWS) * num_keys, total)
    return counts_df.select(
        key_index.alias("slot"),
        key_hash.alias("value"),
        share.alias("share"),
        MATCHING_ROWS,
    )


def _with_salt_seed(df: DataFrame) -> DataFrame:
    """Add a salt seed that is independent of row order, so task retries assign the same salts."""
    return df.withColumn(_SALT_SEED_COLUMN, F.hash("*", F.spark_partition_id()))


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: JoinKey,
    key_hash: Column,
    hot_hashes: _HashesBySaltCount,
    how: str,
) -> DataFrame:
    """Join on key and salt, giving each hot-key row one salt and replicating its lookup row per salt.

    Salt counts are proportional to key frequency, so the lookup gains at most 8 rows per partition.
    """
    when_clauses = " ".join(
        f"WHEN {_SALT_COLUMN} IN ({', '.join(f'{value}L' for value in hashes)}) THEN {num_salts}"
        for num_salts, hashes in hot_hashes.items()
    )
    num_salts = F.expr(f"CASE {when_clauses} ELSE 1 END")
    row_salt = F.pmod(_SALT_SEED_COLUMN, num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    left_df, right_df = (
        side_df.withColumn(_SALT_COLUMN, key_hash).withColumn(_SALT_COLUMN, salt)
        for side_df, salt in ((df, row_salt), (lookup_df, all_salts))
    )
    return left_df.join(right_df, [*key, _SALT_COLUMN], how).drop(_SALT_COLUMN)
