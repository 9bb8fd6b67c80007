"""Tests for data mart business rules, using inputs small enough to verify by hand."""

from decimal import Decimal

import pytest

from starloom.plans import marts
from tests.support.compare import collect_sorted_rows, collect_sorted_values
from tests.support.rows import make_fact_row, build_star_schema


def build_quality_mart(spark, ratings, sales):
    products = [
        {"product_id": product_id, "rating": rating, "reviews": 10}
        for product_id, rating in ratings
    ]
    fact_rows = [
        make_fact_row(sale_id, product_id=product_id, sale_quantity=quantity)
        for sale_id, (product_id, quantity) in enumerate(sales)
    ]
    star = build_star_schema(spark, dim_product=products, fact_sales=fact_rows)
    return marts.product_quality(marts.compute_product_totals(star))


def test_sales_by_customer_computes_names_averages_and_ranks(spark):
    customers = [
        {"customer_id": 1, "first_name": None, "last_name": "B"},
        {"customer_id": 2, "first_name": "", "last_name": "B"},
        {"customer_id": 3},
        {"customer_id": 4},
    ]
    amounts = [
        (2, 1),
        (2, 1),
        (2, Decimal("2.01")),
        (2, None),
        (3, Decimal("4.01")),
        (1, None),
    ]
    fact_rows = [
        make_fact_row(sale_id, customer_id=customer_id, sale_total_price=amount)
        for sale_id, (customer_id, amount) in enumerate([*amounts, (None, 99), (9, 99)])
    ]
    mart_df = marts.sales_by_customer(
        build_star_schema(spark, dim_customer=customers, fact_sales=fact_rows)
    )
    assert collect_sorted_rows(
        mart_df, "customer_rank", "customer_name", "total_purchases", "avg_check"
    ) == [
        (1, " B", 4, 1.336667),
        (2, "", 1, 4.01),
        (3, "B", 1, None),
    ]


def test_rating_ranks_break_ties_by_id_and_reviews_are_summed_per_sale(spark):
    sales = [(1, 1), (1, 1), (1, 1), (2, 1), (3, 1), (4, 1)]
    mart_df = build_quality_mart(spark, [(1, 4), (2, 4), (3, None), (4, 2)], sales)
    assert collect_sorted_rows(
        mart_df, "product_id", "rating_rank_best", "rating_rank_worst"
    ) == [
        (1, 1, 3),
        (2, 2, 4),
        (3, 4, 1),
        (4, 3, 2),
    ]
    assert collect_sorted_values(mart_df, "total_reviews") == [10, 10, 10, 30]


@pytest.mark.parametrize(
    "sales, expected",
    [
        ([(1, 5)], 0),
        ([(1, 5), (1, 6)], 0),
        ([(1, 5), (2, 5)], 0),
        ([(1, 5), (2, 1), (2, None)], -1),
    ],
    ids=["one sale", "constant rating", "constant quantity", "opposed"],
)
def test_correlation_is_zero_when_undefined(spark, sales, expected):
    mart_df = build_quality_mart(
        spark, [(1, Decimal("0.1")), (2, Decimal("4.3"))], sales
    )
    assert collect_sorted_values(mart_df, "rating_sales_correlation")[
        0
    ] == pytest.approx(expected)
