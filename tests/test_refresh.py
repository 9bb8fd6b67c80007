"""Tests for full refreshes: stored output, failure conditions and resuming."""

import logging

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from starloom.incremental import staged
from starloom.quality.dense_keys import dense_key_report, dense_reference_report
from tests.support.compare import collect_sorted_values
from tests.support.rows import (
    make_fact_row,
    build_star_schema,
)


def test_dense_key_checks_detect_gaps_duplicates_nulls_and_orphans(spark):
    star = build_star_schema(
        spark,
        dim_customer=[{"customer_id": customer_id} for customer_id in range(1, 200)],
        dim_seller=[{"seller_id": 1}, {"seller_id": 3}],
        dim_product=[{"product_id": 1}, {"product_id": 3}, {"product_id": 3}],
        dim_store=[{"store_id": None}],
        dim_supplier=[],
        fact_sales=[
            make_fact_row(-1, customer_id=199, date_id=2),
            make_fact_row(2**40, store_id=None),
        ],
    )
    failed_keys = collect_sorted_values(
        dense_key_report(star).filter("NOT passed"), "key"
    )
    assert failed_keys == ["product_id", "seller_id", "store_id"]
    failed_foreign_keys = collect_sorted_values(
        dense_reference_report(star).filter("NOT passed"), "key"
    )
    assert failed_foreign_keys == ["date_id", "store_id", "supplier_id"]
