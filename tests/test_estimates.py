"""Tests that approximate queries stay within their documented error bounds."""

import bisect
import collections

import pytest

from starloom.quality.queries import approx_cardinality_profile, approx_hot_keys
from starloom.reports.queries import approx_check_percentiles
from starloom.schemas import DIMENSIONS
from tests.support.compare import (
    run_reference_query,
    collect_sorted_rows,
    run_duckdb_sql,
)


@pytest.fixture(params=["empty_dir", "odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_last_column_close(estimates, exact):
    expected = [
        (*row, pytest.approx(count, rel=0.05, abs=2))
        for *row, count in collect_sorted_rows(exact)
    ]
    assert collect_sorted_rows(estimates) == expected


def test_approx_cardinality_is_within_tolerance(spark, data_dir):
    exact = run_reference_query("profile_cardinality", data_dir).drop_columns(
        "is_unique"
    )
    assert_last_column_close(approx_cardinality_profile(spark, data_dir), exact)


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    groups = run_duckdb_sql(
        """SELECT category, year(full_date), list(sale_total_price ORDER BY sale_total_price)
        FROM star_fact JOIN star_product USING (product_id) JOIN star_date USING (date_id)
        WHERE sale_total_price IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    actual = collect_sorted_rows(approx_check_percentiles(spark, data_dir))
    for (*group_key, amounts), row in zip(
        collect_sorted_rows(groups), actual, strict=True
    ):
        count, estimates = len(amounts), row[3:]
        assert row[:3] == (*group_key, count)
        assert list(estimates) == sorted(estimates)
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            min_rank = amounts.index(value) + 1
            max_rank = bisect.bisect_right(amounts, value)
            tolerance = 0.001 * count + 1
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_approx_hot_keys_are_within_tolerance(spark, data_dir):
    fact = run_duckdb_sql("FROM star_fact", data_dir)
    total = fact.num_rows
    counts = collections.Counter(
        (dimension.id_column, member_id)
        for dimension in DIMENSIONS
        for member_id in fact[dimension.id_column].drop_null().to_pylist()
    )
    actual = collect_sorted_rows(approx_hot_keys(spark, data_dir))
    expected_hot_keys = {key for key, count in counts.items() if count > 0.01 * total}
    assert expected_hot_keys <= {row[:2] for row in actual}
    for column, member_id, estimate, total_rows in actual:
        assert counts[column, member_id] >= 0.005 * total
        assert estimate == pytest.approx(counts[column, member_id], abs=0.005 * total)
        assert total_rows == total
