"""Model tests: holdout accuracy, synthetic patterns, and edge-case or empty input."""

import datetime
import itertools
import math

import numpy as np
import pandas as pd
import pytest

from starloom.models import forecast, queries, recommendations, segments
from starloom.models.quantity import RIDGE_PENALTY, fit_quantity_regression
from tests.support.compare import collect_sorted_rows, run_duckdb_sql
from tests.support.rows import (
    make_date_dimension_rows,
    date_range,
    make_fact_row,
    build_star_schema,
)

MONDAY = datetime.date(2023, 1, 2)


def load_sales_with_dates(data_dir, *dimensions):
    joins = " ".join(
        f"JOIN star_{name} USING ({name}_id)" for name in ("date", *dimensions)
    )
    return run_duckdb_sql(f"FROM star_fact {joins}", data_dir).to_pandas()


def split_at_cutoff(sales, holdout_days):
    cutoff = sales.full_date.max() - datetime.timedelta(holdout_days)
    return sales[sales.full_date <= cutoff], sales[sales.full_date > cutoff], cutoff


def products_by_customer(sales):
    return sales.groupby("customer_id").product_id.agg(set).to_dict()


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query",
    [
        queries.category_revenue_forecast,
        queries.product_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_quantity_regression_matches_closed_form_ridge(spark):
    rng = np.random.default_rng(0)
    ratings, prices, quantities = rng.integers(1, [[6], [90], [9]], (3, 40)).tolist()
    products = [
        {"product_id": n, "rating": ratings[n], "price": prices[n]} for n in range(40)
    ]
    fact_rows = [
        make_fact_row(n, product_id=n, sale_quantity=quantities[n]) for n in range(40)
    ]
    star = build_star_schema(spark, dim_product=products, fact_sales=fact_rows)
    features = np.column_stack([np.ones(40), ratings, np.log(prices)])
    penalty = np.diag([0, RIDGE_PENALTY, RIDGE_PENALTY]) * 40
    weights = np.linalg.solve(features.T @ features + penalty, features.T @ quantities)
    rmse = math.sqrt(np.mean((features @ weights - quantities) ** 2))
    assert fit_quantity_regression(star).first()[2:] == pytest.approx((*weights, rmse))


def test_forecast_outperforms_trailing_average_baseline(spark, data_dir):
    sales = load_sales_with_dates(data_dir, "product").fillna(
        {"category": "no category"}
    )
    sales["amount"] = sales.sale_total_price.astype(float)
    train, holdout, cutoff = split_at_cutoff(sales, 56)
    expected_index = pd.MultiIndex.from_product(
        [sorted(set(train.category)), date_range(cutoff, 57)[1:]]
    )
    actual = (
        holdout.groupby(["category", "full_date"])
        .amount.sum()
        .reindex(expected_index, fill_value=0)
    )

    result = (
        queries.category_revenue_forecast(spark, data_dir)
        .fillna("no category")
        .toPandas()
    )
    result = result.set_index(["product_category", "full_date"]).sort_index()
    assert list(result.index) == list(expected_index)
    assert list(result.actual_revenue.astype(float)) == pytest.approx(list(actual))
    predicted = result.forecast_revenue.to_numpy()
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if len(sales) >= 100_000:
        recent_revenue = (
            train[train.full_date > cutoff - forecast.HORIZON]
            .groupby("category")
            .amount.sum()
        )
        baseline = (
            recent_revenue.reindex(
                expected_index.get_level_values(0), fill_value=0
            ).to_numpy()
            / 56
        )
        assert ((predicted - actual) ** 2).sum() <= 0.8 * (
            (baseline - actual) ** 2
        ).sum()


def test_forecast_captures_weekly_seasonality_and_ignores_sales_after_cutoff(spark):
    dates = date_range(MONDAY, 350)
    amounts = [300 if date.weekday() == 5 else 100 for date in dates[:-1]] + [10**9]
    fact_rows = [
        make_fact_row(n, date_id=n, sale_total_price=x)
        for n, x in enumerate(amounts, start=1)
    ]
    daily_df = forecast.daily_revenue(
        build_star_schema(
            spark, dim_date=make_date_dimension_rows(dates), fact_sales=fact_rows
        )
    )
    for _, date, revenue in collect_sorted_rows(
        forecast.forecast_revenue(daily_df, dates[-2])
    ):
        assert revenue == pytest.approx(300 if date.weekday() == 5 else 100, rel=0.1)


def test_recommendations_exclude_past_purchases_and_outperform_popularity_baseline(
    spark, data_dir
):
    sales = load_sales_with_dates(data_dir, "customer", "product")
    train, holdout, _ = split_at_cutoff(sales, 90)
    train_purchases = products_by_customer(train)
    holdout_purchases = products_by_customer(holdout)
    buyer_counts = train.groupby("product_id").customer_id.nunique()
    popular_products = list(
        buyer_counts.sort_values(ascending=False, kind="stable").index
    )
    known_products = set(popular_products)

    recommended = {customer_id: [] for customer_id in train_purchases}
    for customer_id, rank, product_id, hit in collect_sorted_rows(
        queries.product_recommendations(spark, data_dir)
    ):
        recommended[customer_id].append(product_id)
        assert rank == len(recommended[customer_id])
        assert (
            product_id in known_products
            and product_id not in train_purchases[customer_id]
        )
        assert hit == (product_id in holdout_purchases.get(customer_id, ()))

    hits = baseline_hits = 0
    for customer_id, products in recommended.items():
        purchased, relevant = train_purchases[customer_id], holdout_purchases.get(
            customer_id, set()
        )
        baseline = [
            product
            for product in popular_products[: len(purchased) + 5]
            if product not in purchased
        ][:5]
        assert len(set(products)) == len(products) == len(baseline)
        hits += not relevant.isdisjoint(products)
        baseline_hits += not relevant.isdisjoint(baseline)
    if len(sales) >= 100_000:
        assert hits >= 1.2 * baseline_hits


def test_co_purchased_product_ranks_above_more_popular_product(spark):
    histories = {
        1: [1, 2],
        2: [2, 1],
        3: [1],
        4: [3],
        5: [3],
        6: [3],
        7: [3],
        8: [1, 2, 3],
    }
    purchases = [
        (customer, *purchase)
        for customer, history in histories.items()
        for purchase in enumerate(history, 1)
    ]
    star = build_star_schema(
        spark,
        dim_customer=[{"customer_id": n} for n in histories],
        dim_product=[{"product_id": n} for n in (1, 2, 3)],
        dim_date=make_date_dimension_rows(date_range(MONDAY, 3)),
        fact_sales=[
            make_fact_row(n, customer_id=customer, date_id=day, product_id=product)
            for n, (customer, day, product) in enumerate(purchases)
        ],
    )
    recommended = collect_sorted_rows(
        recommendations.recommend(recommendations.first_purchases(star))
    )
    assert [row for row in recommended if row[0] in (3, 8)] == [(3, 1, 2), (3, 2, 3)]


def test_long_history_links_exactly_the_adjacent_purchases(spark, as_if_large):
    purchases_df = spark.range(10_004).selectExpr(
        "IF(id <= 10000, 1, id DIV 2) AS customer_id",
        "id * 7919 % 10007 AS product_id",
        "date_add(DATE '1990-01-01', CAST(id AS INT)) AS first_date",
        "product_id AS item",
        "1 AS buyers",
    )
    sorted_rows = collect_sorted_rows(purchases_df, "customer_id", "first_date", "item")
    expected = [
        (a[2], b[2]) for a, b in itertools.pairwise(sorted_rows) if a[0] == b[0]
    ]
    assert len(expected) == 10_001
    links_df = recommendations.link_adjacent_purchases(purchases_df)
    assert collect_sorted_rows(links_df, "item", "next_item") == sorted(expected)
