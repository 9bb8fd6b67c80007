"""Tests for data quality checks and history tables, using small inputs and hand-computed results."""

from datetime import date, datetime

from pyspark.sql import functions as F

from starloom.incremental import history
from starloom.quality import constraints, deliveries, members, reconciliation
from starloom.schemas import CUSTOMER, FACT_TABLE
from starloom.sources.tables import INPUT_TABLES
from tests.support.compare import collect_sorted_rows
from tests.support.rows import (
    make_fact_row,
    create_df,
    create_raw_sales_df,
    make_raw_sale,
    build_star_schema,
)


def test_latest_manifest_entry_determines_file_status(spark):
    entries = [
        (1, 1, 9),
        (1, 2, 1),
        (2, 1, None),
        (2, 1, 2),
        (3, 1, 0),
        (4, 1, None),
        (6, 1, 3),
    ]
    manifest = [
        {
            "file_id": file_id,
            "announced_at": datetime(2024, 1, day),
            "expected_rows": row_count,
        }
        for file_id, day, row_count in entries
    ]
    raw_df = create_raw_sales_df(
        spark, (make_raw_sale(file_id=file_id) for file_id in range(1, 6))
    )
    report_df = deliveries.row_count_report(
        raw_df, create_df(spark, INPUT_TABLES["load_manifest"], manifest)
    )
    assert collect_sorted_rows(report_df) == [
        (1, 1, 1, "complete"),
        (2, 2, 1, "short"),
        (3, 0, 1, "over"),
        (4, None, 1, "no_count"),
        (5, None, 1, "unannounced"),
        (6, 3, 0, "missing"),
    ]


def test_duplicate_file_report_compares_rows_as_multisets(spark):
    ids_by_file = {1: [7, 7, None], 2: [None, 7, 7], 3: [7, None, None]}
    raw_df = create_raw_sales_df(
        spark,
        (
            make_raw_sale(file_id=n, id=sale_id)
            for n, ids in ids_by_file.items()
            for sale_id in ids
        ),
    )
    expected = [(1, 3, 1, 1, False), (2, 3, 1, 1, True), (3, 3, 1, 3, False)]
    assert collect_sorted_rows(deliveries.duplicate_file_report(raw_df)) == expected


def test_arrival_delay_report_allows_negative_delays_and_sums_nulls_to_zero(spark):
    sale_dates = ["1/1/2024", "1/8/2024", "n/a"]
    raw_df = create_raw_sales_df(
        spark,
        (make_raw_sale(sale_date=text, sale_total_price=None) for text in sale_dates),
    )
    january = date(2024, 1, 1)
    assert collect_sorted_rows(deliveries.arrival_delay_report(raw_df)) == [
        (january, january, 2, 0, -2, 5, 1.5)
    ]


def test_reports_key_violations_orphans_duplicates_and_unused_members(spark):
    fact_rows = [
        *[make_fact_row(1, store_id=9)] * 3,
        make_fact_row(None, store_id=None),
        make_fact_row(2, store_id=5),
    ]
    star = build_star_schema(spark, fact_sales=fact_rows)
    key_report_df = constraints.key_report({(FACT_TABLE, "sale_id"): star.fact})
    assert collect_sorted_rows(key_report_df) == [
        (FACT_TABLE, "sale_id", 5, 1, 1, 2, False)
    ]
    fk_violations_df = constraints.foreign_key_report(
        star.fact, star, FACT_TABLE
    ).filter("NOT passed")
    assert collect_sorted_rows(fk_violations_df) == [
        (FACT_TABLE, "store_id", 1, 4, 2, 5, False)
    ]
    assert collect_sorted_rows(reconciliation.find_duplicate_sales(star.fact)) == [
        (1, 1, 3, 20)
    ]
    assert collect_sorted_rows(constraints.find_unused_members(star)) == [("store", 1)]


def test_length_report_counts_code_points_after_trimming(spark):
    sizes = ["\U0001f436" * 20, f" {'x' * 20} ", "\t" + "x" * 20, None]
    report_df = constraints.length_report(
        create_raw_sales_df(spark, (make_raw_sale(product_size=s) for s in sizes))
    )
    assert collect_sorted_rows(report_df.filter("NOT passed")) == [
        ("product_size", 20, 21, 1, False)
    ]


def test_spelling_variant_report_normalizes_case_whitespace_and_unicode(spark):
    names = [
        "Zoë",
        " Zoë",
        "ZOE\N{COMBINING DIAERESIS}\t",
        "\N{KELVIN SIGN}im",
        "kim",
        "",
        None,
    ]
    report_df = members.spelling_variant_report(
        create_raw_sales_df(spark, (make_raw_sale(seller_first_name=n) for n in names))
    )
    assert collect_sorted_rows(report_df.filter("split_count > 0")) == [
        ("seller", 6, 3, 3, 2)
    ]


def test_detects_key_collision_between_null_and_null_sentinel(spark):
    raw_df = create_raw_sales_df(
        spark,
        (
            make_raw_sale(store_city=city)
            for city in (None, "<NULL>", "<NULL> ", "Metz")
        ),
    )
    collisions_df = members.find_key_collisions(raw_df)
    assert collect_sorted_rows(
        collisions_df, "dimension", "tuple_count", "raw_rows"
    ) == [("store", 2, 3)]


def test_reverting_to_previous_address_creates_new_scd2_version(spark):
    observations = [(1, None), (2, None), (3, "DE"), (3, "FR"), (4, None)]
    raw_df = create_raw_sales_df(
        spark,
        (
            make_raw_sale(sale_date=f"1/{d}/2024", customer_country=c)
            for d, c in observations
        ),
    )
    history_df = history.address_history(raw_df)
    assert collect_sorted_rows(
        history_df, "version", "country", "valid_from", "valid_to", "is_current"
    ) == [
        (1, None, date(2024, 1, 1), date(2024, 1, 3), False),
        (2, "FR", date(2024, 1, 3), date(2024, 1, 4), False),
        (3, None, date(2024, 1, 4), None, True),
    ]


def test_id_remap_preserves_relative_order_of_old_ids(spark):
    raw_df = create_raw_sales_df(
        spark, (make_raw_sale(customer_age=age % 9, file_id=age) for age in range(12))
    )
    remap = collect_sorted_rows(
        history.id_remap(raw_df, CUSTOMER, F.col("file_id") < 4)
    )
    assert [new_id for _, _, new_id in remap] == list(range(1, 10))
    assert [old_id for _, old_id, _ in remap if old_id] == [1, 2, 3, 4]
