"""Tests for the generic operators: brute-force equivalence and partition balance under skew."""

import collections
import itertools
import os
import random
import re
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starloom.operators import overlap
from starloom.operators.components import connected_components
from starloom.operators.fingerprint import table_fingerprint
from starloom.operators.frequent import find_frequent_values
from starloom.operators.lookup import MATCHING_ROWS, join_lookup_tables
from starloom.operators.numbering import (
    get_top_n_rows,
    number_rows,
    number_staged,
    add_running_total,
)
from starloom.operators.overlap import compute_group_sizes, find_cooccurring_pairs
from starloom.operators.parallel import run_concurrently
from starloom.operators.staging import stage, iterate_until_converged, temporary_staging
from starloom.session import default_settings
from tests.support.compare import get_executed_plan, collect_sorted_rows
from tests.support.rows import create_df


def create_numeric_df(spark, column_names, rows):
    columns = dict.fromkeys(column_names.split(), "bigint")
    return create_df(spark, columns, (dict(zip(columns, row)) for row in rows))


def largest_partition_share(df):
    sizes = [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("count", [0, 3, 500])
def test_rows_are_numbered_across_partitions(spark, as_if_large, count):
    rows = [(None if key % 7 == 0 else key % 3, key) for key in range(count)]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    order_by = [F.desc_nulls_last("score"), "key"]
    numbered_df = number_rows(
        create_numeric_df(spark, "score key", rows), order_by, "number", after=10
    )
    assert collect_sorted_rows(numbered_df, "number", "score", "key") == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, start=11)
    ]


def test_staged_numbering_computes_each_row_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def negate(value):
        udf_calls.add(1)
        return -value

    scores_df = spark.range(100, numPartitions=4).select(negate("id").alias("score"))
    numbered_df = number_staged(scores_df, ["score"], "number")
    assert collect_sorted_rows(numbered_df) == [
        (row_number - 100, row_number) for row_number in range(1, 101)
    ]
    assert udf_calls.value == 100


def test_running_total_accumulates_across_partitions(spark, as_if_large):
    values = random.Random(1).choices(range(-5, 10), k=300)
    df = create_numeric_df(spark, "key value", enumerate(values))
    totals_df = add_running_total(df, ["key"], "value", "total", "number")
    assert collect_sorted_rows(totals_df, "number", "total") == list(
        enumerate(itertools.accumulate(values), 1)
    )


def test_top_n_avoids_global_sort(spark):
    top_df = get_top_n_rows(
        spark.range(1000, numPartitions=8), [F.desc("id")], 3, "place"
    )
    assert "TakeOrderedAndProject" in get_executed_plan(top_df)
    assert collect_sorted_rows(top_df, "place", "id") == [(1, 999), (2, 998), (3, 997)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, how):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id % 90 END"
    )
    df = spark.range(4000).selectExpr("id", f"{key_expr} AS a", "id % 2 AS b")
    lookup_df = spark.range(120).selectExpr(
        "CAST(id DIV 2 AS INT) AS a", "id % 2 AS b", "id AS value"
    )
    joined_df = join_lookup_tables(df, {("a", "b"): lookup_df}, how)
    assert "_salt" in get_executed_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, ["a", "b"], how)
    )


@pytest.mark.parametrize("counted", [False, True])
def test_lookup_distributes_hot_key_across_partitions(spark, as_if_large, counted):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = stage(
        df.groupBy("key").agg(F.count("*").alias(MATCHING_ROWS if counted else "n"))
    )
    assert largest_partition_share(df.join(lookup_df, "key")) > 1 / 3
    joined_df = join_lookup_tables(df, {"key": lookup_df})
    assert MATCHING_ROWS not in joined_df.columns
    assert largest_partition_share(joined_df) < 1 / 4


@pytest.mark.parametrize("counted", [False, True])
def test_lookup_salts_infrequent_keys_that_exceed_partition_size(spark, counted):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1000 = 1 THEN -2 ELSE id END"
    df = spark.range(600_000).selectExpr("id", f"{key_expr} AS key")
    lookup_df = stage(
        df.groupBy("key").agg(F.count("*").alias(MATCHING_ROWS if counted else "n"))
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "4000")
    try:
        with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            plan = get_executed_plan(join_lookup_tables(df, {"key": lookup_df}))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    salt_expr = re.search(r"pmod\(.*? ELSE 1 END", plan)[0]
    # The two keys would fill 1333 and 2.7 partitions.
    assert set(re.findall(r"THEN (\d+)", salt_expr)) == {"8192", "16"}


def test_lookup_selects_salted_keys_deterministically(spark, as_if_large):
    # Each key fills exactly half a partition, so the sample determines which keys are salted.
    df = spark.range(160_000).selectExpr("id", "id % 16 AS key")
    plans = (
        get_executed_plan(join_lookup_tables(df, {"key": spark.range(16).toDF("key")}))
        for _ in range(3)
    )
    first_hashes, *rerun_hashes = (
        set(re.findall(r"-?\d{12,}", plan)) for plan in plans
    )
    assert first_hashes
    assert rerun_hashes == [first_hashes, first_hashes]


def test_lookup_salts_mix_of_tables_with_and_without_row_counts(spark, as_if_large):
    df = spark.range(6000).selectExpr(
        "id", "least(id, 4000) AS a", "id % 2 AS b", "7L AS c"
    )
    lookups = {
        key: spark.range(30).selectExpr(f"id AS {key}", f"-id AS of_{key}")
        for key in "bc"
    }
    counts_df = stage(df.groupBy("a").agg(F.count("*").alias(MATCHING_ROWS)))
    joined_df = join_lookup_tables(df, {"a": counts_df, **lookups})
    expected_df = df.join(lookups["b"], "b").join(lookups["c"], "c")
    assert collect_sorted_rows(joined_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )
    assert largest_partition_share(joined_df) < 1 / 3


def test_lookup_respects_broadcast_threshold(spark):
    df, small_df, large_df = (spark.range(count) for count in (50_000, 100, 100_000))
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "BuildRight" in get_executed_plan(
            join_lookup_tables(df, {"id": small_df}, "left")
        )
        assert "Broadcast" not in get_executed_plan(
            join_lookup_tables(df, {"id": large_df}, "left")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_input_prefilters_large_lookup_before_shuffle(spark, how):
    df = stage(create_numeric_df(spark, "id", [(5,), (5,), (-1,), (None,)]))
    large_df = stage(spark.range(100_000).selectExpr("id", "-id AS value"))
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined_df = join_lookup_tables(df, {"id": large_df}, how)
        assert "LeftSemi, BuildRight" in get_executed_plan(joined_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(large_df, "id", how)
        )


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        join_lookup_tables(spark.range(1), {"id": spark.range(1)}, "full")


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000).selectExpr("IF(id % 50 = 0, -1, id) AS key")
    ((name, value, estimate, total),) = find_frequent_values(
        df, ["key"], 0.01
    ).collect()
    assert (name, value, total) == ("key", -1, 200_000)
    assert estimate == pytest.approx(4000, abs=100)


@pytest.mark.parametrize("tile_items", [1, 4, 100])
def test_cooccurring_pairs_match_brute_force(spark, tile_items):
    sample = random.Random(2).sample
    groups = [
        sample(range(60), size) for size in (50, 30, 30, 9, 5, *[4, 3, 2, 1] * 15)
    ]
    pair_counts = collections.Counter(
        pair for items in groups for pair in itertools.combinations(sorted(items), 2)
    )
    rows = [(basket, item) for basket, items in enumerate(groups) for item in items]
    memberships_df = create_numeric_df(spark, "basket item", rows)
    group_columns = ("basket",)
    pairs_df = find_cooccurring_pairs(
        memberships_df,
        compute_group_sizes(memberships_df, group_columns),
        group_columns,
        tile_items,
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )


def test_pairs_are_not_staged_for_many_large_overlapping_groups(
    spark, as_if_large, monkeypatch
):
    sample = random.Random(4).sample
    staged_row_counts = []
    groups = [sample(range(1500), size) for size in [*range(70, 110), *[3] * 50]]
    pair_counts = collections.Counter(
        pair for items in groups for pair in itertools.combinations(sorted(items), 2)
    )

    def stage_and_count(df):
        staged_row_counts.append((staged_df := stage(df)).count())
        return staged_df

    monkeypatch.setattr(overlap, "stage", stage_and_count)
    rows = [(basket, item) for basket, items in enumerate(groups) for item in items]
    memberships_df = stage(create_numeric_df(spark, "basket item", rows))
    group_columns = ("basket",)
    pairs_df = find_cooccurring_pairs(
        memberships_df,
        compute_group_sizes(memberships_df, group_columns),
        group_columns,
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )
    assert max(staged_row_counts) <= len(rows)


def test_oversized_group_is_not_expanded_into_pairs(spark):
    large_group_df = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    memberships_df = stage(
        large_group_df.union(
            create_numeric_df(spark, "basket item", [(1, 5), (1, 6), (1, -1)])
        )
    )
    sizes_df = stage(compute_group_sizes(memberships_df, ("basket",)))
    assert collect_sorted_rows(
        find_cooccurring_pairs(memberships_df, sizes_df, ("basket",))
    ) == [(5, 6, 2)]


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(3).sample(range(100, 160), 60)
    edges = [
        *itertools.pairwise(chain),
        *((50, leaf) for leaf in range(1, 40)),
        (7, 7),
        (70, None),
    ]
    expected = [(node, 1) for node in (*range(2, 40), 50)] + [
        (n, 100) for n in range(101, 160)
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_numeric_df(spark, "a b", edges), "a", "b")
        )
        == expected
    )


def test_table_fingerprint_ignores_row_order_but_not_duplicates(spark):
    def fingerprint_rows(*rows):
        return table_fingerprint(create_numeric_df(spark, "a b", rows))

    assert fingerprint_rows((1, None), (2, 3)) == fingerprint_rows((2, 3), (1, None))
    assert (
        len(
            {
                fingerprint_rows(),
                fingerprint_rows((1, None)),
                fingerprint_rows((None, 1)),
                fingerprint_rows((1, None), (1, None)),
            }
        )
        == 4
    )


def test_temporary_staging_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    def get_file_path(df):
        return urlparse(df.inputFiles()[0]).path

    retained_df = stage(spark.range(3))
    with temporary_staging():
        (temp_path,) = run_concurrently(
            spark, lambda: get_file_path(stage(spark.range(3)))
        )
        assert temp_path.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert os.path.exists(temp_path)
    assert not os.path.exists(temp_path)
    assert retained_df.count() == 3


def test_iterate_until_converged_deletes_stale_staged_files(spark):
    staged_paths = []

    def increment_id(df):
        staged_paths.append(urlparse(df.inputFiles()[0]).path)
        assert [os.path.exists(path) for path in staged_paths[1:-1]] == [False] * len(
            staged_paths[1:-1]
        )
        return df.selectExpr("id + 1 AS id")

    result_df = iterate_until_converged(
        spark.range(1), increment_id, lambda df: df.first().id == 4
    )
    assert collect_sorted_rows(result_df) == [(4,)] and not any(
        map(os.path.exists, staged_paths[1:])
    )


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
