"""Report tests on small sales datasets with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

from starloom.reports import customers, deductions, identity, periods, products, stores
from starloom.reports.bridge import revenue_bridge
from tests.support.compare import collect_sorted_rows
from tests.support.rows import (
    make_date_dimension_rows,
    make_fact_row,
    build_star_schema,
)


def make_sale_on_date(day, amount, **overrides):
    """Create a sale record for `day`, a yyyy-mm-dd string or None if the date is unknown."""
    return {
        "day": day,
        "sale_total_price": amount and Decimal(str(amount)),
        **overrides,
    }


def build_star_from_sales(spark, *sales, **dimensions):
    """Build a star schema from sales and lists of dimension rows, assigning IDs from 1."""
    days = sorted({sale["day"] for sale in sales} - {None})
    date_ids = {day: date_id for date_id, day in enumerate(days, start=1)}
    fact_rows = [
        make_fact_row(i, date_id=date_ids.get(sale["day"], -1), **sale)
        for i, sale in enumerate(sales, 1)
    ]
    dim_tables = {
        f"dim_{name}": [
            {f"{name}_id": row_id, **row} for row_id, row in enumerate(rows, start=1)
        ]
        for name, rows in dimensions.items()
    }
    dim_tables["dim_date"] = make_date_dimension_rows(map(date.fromisoformat, days))
    return build_star_schema(spark, fact_sales=fact_rows, **dim_tables)


def test_monthly_series_is_sorted_and_handles_gaps_ties_and_null_totals(
    spark, as_if_large
):
    amounts = {"2023-01-31": 30, "2022-12-01": 30, "2022-01-15": 10, "2022-03-01": None}
    series_df = periods.monthly_series(
        build_star_from_sales(
            spark, *(make_sale_on_date(*sale) for sale in amounts.items())
        )
    )
    assert [tuple(row) for row in series_df.collect()] == [
        (2022, 1, "January", 10, 10, None, None, 10, False),
        (2022, 3, "March", None, None, None, None, 10, False),
        (2022, 12, "December", 30, 30, None, None, 40, True),
        (2023, 1, "January", 30, 30, 30, 10, 30, False),
    ]


def test_weekday_revenue_includes_all_weekdays_for_null_category(spark):
    star = build_star_from_sales(
        spark,
        make_sale_on_date("2023-01-01", 4),
        make_sale_on_date("2023-01-07", -1),
        make_sale_on_date("2023-01-02", None),
    )
    assert collect_sorted_rows(periods.weekday_revenue(star)) == [
        (2023, None, 4, 0, 0, 0, 0, 0, -1, 3)
    ]


def test_best_sellers_break_ties_by_id_and_rank_null_revenue_last(spark):
    amounts = {1: None, 2: 5, 3: 5, 4: -2, 9: 100}
    sales = (
        make_sale_on_date("2023-01-02", amount, product_id=product_id)
        for product_id, amount in amounts.items()
    )
    star = build_star_from_sales(spark, *sales, product=[{}] * 4)
    expected = [(1, 2, 5), (2, 3, 5), (3, 4, -2), (4, 1, None)]
    columns = ("product_id", "total_revenue")
    assert (
        collect_sorted_rows(products.best_sellers(star), "product_rank", *columns)
        == expected
    )
    assert (
        collect_sorted_rows(products.monthly_best_sellers(star, 3), "place", *columns)
        == expected[:3]
    )


def test_abc_class_ends_exactly_at_cumulative_share_threshold(spark):
    amounts = enumerate([80, 15, 5, 0, -3], start=1)
    sales = (
        make_sale_on_date("2023-01-02", amount, product_id=product_id)
        for product_id, amount in amounts
    )
    assert collect_sorted_rows(
        products.abc_classes(build_star_from_sales(spark, *sales, product=[{}] * 5))
    ) == [
        (1, 80, 1, 0.8, "A"),
        (2, 15, 2, 0.95, "B"),
        (3, 5, 3, 1.0, "C"),
    ]


def test_lift_counts_all_baskets_and_each_product_once_per_basket(spark):
    baskets = {1: [1, 2, 2], 2: [1, 2, 3], 3: [1], 4: [4], None: [1, 2]}
    sales = (
        make_sale_on_date(
            "2023-01-02", 1, customer_id=customer_id, product_id=product_id
        )
        for customer_id, product_ids in baskets.items()
        for product_id in product_ids
    )
    pairs_df = products.bought_together(build_star_from_sales(spark, *sales).fact)
    assert collect_sorted_rows(pairs_df) == [(1, 2, 2, 3, 2, 4 / 3)]


def test_median_spend_is_interpolated_for_even_customer_count(spark):
    amounts = enumerate([None, 0.01, 7, 7, 3], start=1)
    sales = (
        make_sale_on_date("2023-01-02", amount, customer_id=customer_id)
        for customer_id, amount in amounts
    )
    star = build_star_from_sales(
        spark, *sales, customer=[{}] * 4 + [{"country": ""}, {"country": "idle"}]
    )
    assert collect_sorted_rows(customers.spend_by_country(star)) == [
        (None, 4, 0.8, Decimal("14.01"), 3.505, 3),
        ("", 1, 0.2, 3, 3.0, 5),
    ]


def test_tied_customers_share_rfm_scores_and_cohorts_omit_inactive_months(spark):
    star = build_star_from_sales(
        spark,
        make_sale_on_date("2022-12-31", 5, customer_id=1),
        make_sale_on_date("2022-12-31", 5, customer_id=2),
        make_sale_on_date("2022-12-01", None, customer_id=3),
        make_sale_on_date("2023-02-01", None, customer_id=3),
        customer=[{}] * 3,
    )
    assert collect_sorted_rows(customers.rfm_scores(star)) == [
        (1, 32, 1, 5, 1, 1, 2),
        (2, 32, 1, 5, 1, 1, 2),
        (3, 0, 2, 0, 4, 4, 1),
    ]
    assert collect_sorted_rows(customers.cohort_retention(star)) == [
        (date(2022, 12, 1), 0, 3, 3, 1.0, 10),
        (date(2022, 12, 1), 2, 3, 1, 1 / 3, 0),
    ]


def test_identity_groups_match_transitively_and_ignore_blank_values(spark):
    # All customer details are synthetic.
    ann = {"first_name": "Ann", "last_name": "Lee", "postal_code": "1"}
    blank = {"email": ""}
    customer_rows = [
        {"email": "A@x.example"},
        {"email": "a@x.example ", **ann},
        ann,
        blank,
        blank,
    ]
    star = build_star_from_sales(
        spark, make_sale_on_date(None, 9, customer_id=3), customer=customer_rows
    )
    expected = [(1, 1, 3, 9), (2, 1, 3, 9), (3, 1, 3, 9), (4, 4, 1, 0), (5, 5, 1, 0)]
    assert collect_sorted_rows(identity.identity_groups(star)) == expected


def test_rolling_revenue_windows_span_calendar_days(spark):
    amounts = {"2023-01-01": 1, "2023-01-07": 10, "2023-01-08": None, "2023-01-29": 100}
    rolling_df = stores.rolling_revenue(
        build_star_from_sales(
            spark, *(make_sale_on_date(*sale) for sale in amounts.items())
        )
    )
    expected = [(1, 1, 1), (10, 11, 11), (0, 10, 11), (100, 100, 110)]
    assert [row[3:] for row in collect_sorted_rows(rolling_df)] == expected


def test_rollup_distinguishes_null_city_from_subtotal_and_has_null_shares_for_zero_total(
    spark,
):
    store_rows = [{"country": "FR"}, {"country": "FR", "city": "Metz"}]
    star = build_star_from_sales(
        spark,
        make_sale_on_date(None, 5),
        make_sale_on_date(None, -5, store_id=2),
        store=store_rows,
    )
    assert collect_sorted_rows(stores.geography_rollup(star)) == [
        ("city", "FR", None, 1, 1, 1, 5, None),
        ("city", "FR", "Metz", 1, 1, 1, -5, None),
        ("country", "FR", None, 2, 1, 2, 0, None),
        ("total", None, None, 2, 1, 2, 0, None),
    ]


def test_shelf_life_includes_release_and_expiry_dates(spark):
    shelf_life = {"release_date": date(2023, 1, 5), "expiry_date": date(2023, 1, 6)}
    star = build_star_from_sales(
        spark,
        *(make_sale_on_date(f"2023-01-0{day}", day) for day in (2, 5, 6, 7)),
        product=[shelf_life],
    )
    assert collect_sorted_rows(stores.shelf_life_violations(star)) == [
        (1, "after_expiry", 1, 1, 7, 1),
        (1, "before_release", 1, 1, 2, 3),
    ]


def test_returns_match_latest_prior_purchase_and_unmatched_returns_are_kept(spark):
    star = build_star_from_sales(
        spark,
        make_sale_on_date("2023-01-01", -1, sale_quantity=-1),
        make_sale_on_date("2023-01-05", -2, sale_quantity=-1),
        make_sale_on_date("2023-01-05", None, sale_quantity=-2),
        make_sale_on_date("2023-01-05", -4, sale_quantity=-1, customer_id=None),
        make_sale_on_date(None, -5, sale_quantity=-1),
        *(make_sale_on_date(f"2023-01-0{day}", 10) for day in (2, 3, 6)),
    )
    returns_df = deductions.match_returns_to_purchases(star)
    assert collect_sorted_rows(
        returns_df, "sale_id", "returned_units", "refund", "days_kept"
    ) == [
        (1, 1, 1, None),
        (2, 1, 2, 2),
        (3, 2, None, 2),
        (4, 1, 4, None),
        (5, 1, 5, None),
    ]


def test_revenue_bridge_rounds_half_cents_away_from_zero_and_includes_year_without_sales(
    spark,
):
    star = build_star_from_sales(
        spark,
        make_sale_on_date("2020-06-01", 10.01, sale_quantity=2),
        make_sale_on_date("2021-06-01", 6, sale_quantity=1, product_id=2),
        make_sale_on_date("2021-06-01", 1, sale_quantity=None),
        make_sale_on_date("2021-06-01", 20, product_id=3),
        make_sale_on_date("2023-06-01", 8),
        product=[{"name": "Ball"}, {"name": "Ball"}, {"name": "Rope"}],
    )
    assert collect_sorted_rows(revenue_bridge(star)) == [
        (2021, None, Decimal("10.01"), 27, Decimal("-5.01"), 1, 21),
        (2022, None, 27, 0, 0, 0, -27),
        (2023, None, 0, 8, 0, 0, 8),
    ]
