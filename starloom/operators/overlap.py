"""Exact co-occurrence counts for item pairs that share at least two groups of any size.

Small groups produce a bounded number of pairs, which are counted directly. Large groups use
the prefix filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data
Cleaning" (2006): two items that share two groups must share one that is neither item's largest.
Each item is therefore excluded from its largest group, which is only checked for candidate pairs
found elsewhere. A very large group, such as all walk-in purchases in a day, retains only items
that also belong to an even larger one, and these are paired in tiles of bounded size. Pairs are
counted and filtered in a single query and are never staged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import JoinKey, join_lookup_tables
from starloom.operators.staging import stage
from starloom.session import get_shuffle_partitions

DEFAULT_TILE_SIZE = 64


def compute_group_sizes(memberships_df: DataFrame, group: JoinKey) -> DataFrame:
    """Return the row count of each group as ``size``."""
    return memberships_df.groupBy(*group).agg(F.count("*").alias("size"))


def find_cooccurring_pairs(
    memberships_df: DataFrame,
    sizes_df: DataFrame,
    group: JoinKey,
    tile_size: int = DEFAULT_TILE_SIZE,
) -> DataFrame:
    """Return pairs (item_a < item_b) sharing at least two groups, with their ``shared_groups`` count.

    ``memberships_df`` must hold distinct, non-null rows of the ``group`` columns and ``item``.
    ``sizes_df`` must hold their ``compute_group_sizes`` output or more. Both are read several
    times and should be staged.
    """
    large_groups_df = sizes_df.filter(F.col("size") > tile_size)
    if large_groups_df.isEmpty():
        return _count_shared_groups(
            _generate_small_group_pairs(memberships_df, group)
        ).filter("shared_groups >= 2")

    large_groups_df = stage(large_groups_df)
    large_memberships_df = join_lookup_tables(memberships_df, {group: large_groups_df})
    large_memberships_df = stage(
        large_memberships_df.select(F.struct("size", *group).alias("group"), "item")
    )
    largest_group_df = stage(
        large_memberships_df.groupBy("item").agg(F.max("group").alias("largest"))
    )
    prefix_df = stage(
        join_lookup_tables(large_memberships_df, {"item": largest_group_df}).filter(
            "group <> largest"
        )
    )

    small_memberships_df = join_lookup_tables(
        join_lookup_tables(memberships_df, {group: large_groups_df}, "left_anti"),
        {"item": largest_group_df},
        "left",
    )
    pairs_df = _generate_small_group_pairs(
        _with_excluded_group(small_memberships_df), group
    ).unionByName(_generate_tiled_pairs(_with_excluded_group(prefix_df), tile_size))
    return _add_excluded_group_counts(
        _count_shared_groups(pairs_df), large_memberships_df
    ).filter("shared_groups >= 2")


def _with_excluded_group(memberships_df: DataFrame) -> DataFrame:
    """Pack each item and its excluded group, if any, into a struct so that pairs retain both."""
    return memberships_df.withColumn("item", F.struct("item", "largest")).drop(
        "largest"
    )


def _generate_small_group_pairs(memberships_df: DataFrame, group: JoinKey) -> DataFrame:
    return _join_item_pairs(memberships_df, memberships_df, group)


def _generate_tiled_pairs(memberships_df: DataFrame, tile_size: int) -> DataFrame:
    """Hash each group into bands of about ``tile_size`` items and join each pair of bands (a tile)."""
    num_bands = F.ceil(F.col("size") / tile_size)
    tiled_df = join_lookup_tables(
        memberships_df, {"group": compute_group_sizes(memberships_df, ("group",))}
    ).select(
        "group",
        "item",
        F.pmod(F.xxhash64("item"), num_bands).alias("band"),
        F.explode(F.sequence(F.lit(0), num_bands - 1)).alias("other"),
    )
    tile_key = ("group", "band", "other")
    # An explicit partition count stops Spark from coalescing tiles based on their small input size.
    left_df = tiled_df.repartition(
        get_shuffle_partitions(memberships_df.sparkSession), *tile_key
    )
    right_df = tiled_df.toDF("group", "item", "other", "band").hint("merge")
    return _join_item_pairs(left_df, right_df, tile_key)


def _join_item_pairs(left_df: DataFrame, right_df: DataFrame, on: JoinKey) -> DataFrame:
    return (
        left_df.withColumnRenamed("item", "item_a")
        .join(right_df.withColumnRenamed("item", "item_b"), list(on))
        .filter("item_a < item_b")
        .select("item_a", "item_b")
    )


def _count_shared_groups(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("item_a", "item_b").agg(F.count("*").alias("shared_groups"))


def _add_excluded_group_counts(
    candidates_df: DataFrame, large_memberships_df: DataFrame
) -> DataFrame:
    """Increment ``shared_groups`` when one item's excluded group also contains the other item.

    Both items must be in large groups, and only the smaller excluded group can contain both.
    """
    item_a, item_b = F.col("item_a"), F.col("item_b")
    excluded_item = F.when(item_a["largest"] <= item_b["largest"], item_a).when(
        item_a["largest"] > item_b["largest"], item_b
    )
    other_item = F.when(excluded_item["item"] == item_a["item"], item_b).otherwise(
        item_a
    )
    probe_df = candidates_df.select(
        item_a["item"].alias("item_a"),
        item_b["item"].alias("item_b"),
        "shared_groups",
        excluded_item["largest"].alias("group"),
        other_item["item"].alias("item"),
    ).filter("shared_groups >= 2 OR group IS NOT NULL")
    joined_df = probe_df.join(
        large_memberships_df.withColumn("also", F.lit(1)), ["group", "item"], "left"
    )
    return joined_df.selectExpr(
        "item_a", "item_b", "shared_groups + zeroifnull(also) AS shared_groups"
    )
