"""Tests that query plans for large tables give the same results without single-task bottlenecks."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from starloom.plans import dimensions, marts
from starloom.plans.dimensions import find_member_variants
from starloom.schemas import SELLER
from starloom.sources.tables import read_raw, read_star
from tests.support.compare import (
    assert_tables_equal,
    run_reference_query,
    get_executed_plan,
)


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def test_dimension_prunes_columns_and_aggregates_before_shuffle(spark, odd_dir):
    plan = get_executed_plan(find_member_variants(read_raw(spark, odd_dir), SELLER))
    scanned_columns = re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    assert re.findall(r"(\w+)#", scanned_columns) == list(SELLER.sources.values())
    assert re.search(r"Exchange hashpartitioning.*\n.*HashAggregate", plan)
    assert "SortAggregate" not in plan


def test_surrogate_ids_follow_key_order_across_range_partitions(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(dimensions, "_BYTES_PER_RANGE", 1)
    sellers_df = dimensions.build_dimension(read_raw(spark, small_dir), SELLER)
    assert len(sellers_df.inputFiles()) > 4
    assert_tables_equal(sellers_df, run_reference_query(SELLER.table, small_dir))


def test_dimension_marts_aggregate_fact_before_join(spark, odd_dir, as_if_large):
    plan = get_executed_plan(marts.compute_product_totals(read_star(spark, odd_dir)))
    assert plan.index("SortMergeJoin") < plan.index("HashAggregate")
