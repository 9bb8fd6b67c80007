"""Tests for the external shuffle: Fisher-Yates positions, shard balance and a file round trip."""

import collections
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.llm.sharding import fisher_yates_places, shuffle_into_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support.compare import get_executed_plan, collect_sorted_rows


def assert_balanced_contiguous_shards(sharded_df, num_shards):
    slots_by_shard = collections.defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert len(slots_by_shard) == num_shards and max(counts) - min(counts) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_fisher_yates_positions_match_sequential_swaps(spark):
    rng = random.Random(0)
    cases = [[rng.randint(0, step) for step in range(n)] for n in [*range(1, 70), 5000]]
    cases += [[0] * 65, list(range(65)), [0, *range(64)]]
    draws_df = spark.createDataFrame([(draws,) for draws in cases], "draws array<int>")
    for draws, positions in draws_df.select(
        "draws", fisher_yates_places(F.col("draws"))
    ).collect():
        items = list(range(len(draws)))
        for step, swap_index in enumerate(draws):
            items[step], items[swap_index] = items[swap_index], items[step]
        assert [items[position] for position in positions] == list(range(len(draws)))


def test_shuffle_order_is_random_and_reproducible_by_seed(spark):
    documents_df = spark.range(4003).selectExpr("id AS doc_id", "'equal text' AS text")

    def get_shuffled_ids(df, seed):
        sharded_df = shuffle_into_shards(df, 7, seed, bucket_bytes=5000)
        assert_balanced_contiguous_shards(sharded_df, 7)
        return [
            doc_id
            for *_, doc_id in collect_sorted_rows(sharded_df, "shard", "slot", "doc_id")
        ]

    shuffled_ids = get_shuffled_ids(documents_df, 1)
    assert sorted(shuffled_ids) == list(range(4003))
    assert (
        get_shuffled_ids(documents_df.repartition(5), 1)
        == shuffled_ids
        != get_shuffled_ids(documents_df, 2)
    )
    assert abs(np.corrcoef(shuffled_ids, range(4003))[0, 1]) < 0.05
    assert np.mean(np.diff(shuffled_ids) > 0) == pytest.approx(0.5, abs=0.02)


@pytest.mark.parametrize("hot_id", ["NULL", "7"])
def test_hot_key_does_not_skew_shards_or_partitions(spark, hot_id):
    skewed_df = spark.range(3000).selectExpr(
        f"IF(id % 3 = 0, {hot_id}, id) AS doc_id", "'' AS text"
    )
    sharded_df = shuffle_into_shards(skewed_df, 10).withColumn(
        "task", F.spark_partition_id()
    )
    assert_balanced_contiguous_shards(sharded_df, 10)
    assert (
        max(collections.Counter(row.task for row in sharded_df.collect()).values())
        < 400
    )


def test_text_is_shuffled_once_without_broadcast_or_python_udfs(spark, small_dir):
    plan = get_executed_plan(
        shuffle_into_shards(spark.read.parquet(f"{small_dir}/documents.parquet"), 4)
    )
    text_branch = plan[: plan.index("FileScan")]
    assert text_branch.count("Exchange") == 1 and not re.search(
        "Broadcast|Python|Arrow", plan
    )


@pytest.mark.parametrize("shards", [3, 20])
def test_edge_case_rows_round_trip_through_parquet_in_slot_order(
    spark, tmp_path, shards
):
    documents_df = make_documents_df(
        spark, EDGE_CASE_TEXTS, ids=[None, None, 1, *range(1, 7), 9, 9, 10]
    )
    stale_slots_df = documents_df.withColumn("slot", F.lit("old"))
    sharded_df = shuffle_into_shards(stale_slots_df, shards, bucket_bytes=10**4)
    stored_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert_balanced_contiguous_shards(stored_df, shards)
    assert collect_sorted_rows(stored_df.drop("shard", "slot")) == collect_sorted_rows(
        documents_df
    )
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == sorted(slots)


def test_empty_input_produces_no_shards(spark, tmp_path):
    sharded_df = shuffle_into_shards(make_documents_df(spark, []), 4)
    assert write_shards(sharded_df, str(tmp_path / "shards")).collect() == []
