"""Store reports: geography, supply flows, rolling revenue and shelf-life violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import (
    MONEY,
    id_of_largest,
    money_sum,
    money_sum_or_zero,
    zero_if_null,
    safe_ratio,
)
from starloom.operators.frames import join_null_safe
from starloom.schemas import MEASURES
from starloom.star import StarSchema


def geography_rollup(star: StarSchema) -> DataFrame:
    """Roll up stores, distinct customers, sales and revenue by city, by country and in total.

    ``revenue_share`` is a city's share of its country or a country's share of the total. Only
    the customer count needs sale-level rows; other metrics are rolled up from one row per store.
    """
    geo_cols = ("store_country", "store_city")
    level = F.lit(["city", "country", "total"])[F.bit_count(F.grouping_id())].alias(
        "level"
    )
    totals = (
        star.fact.groupBy("store_id")
        .agg(F.count("*").alias("sales"), money_sum().alias("revenue"))
        .join(star.members("store", "country", "city"), "store_id")
        .rollup(*geo_cols)
        .agg(
            level,
            F.count("*").alias("store_count"),
            F.sum("sales").alias("total_sales"),
            money_sum("revenue").alias("total_revenue"),
        )
    )
    customer_counts = (
        star.sales("customer_id", store=["country", "city"])
        .rollup(*geo_cols)
        .agg(level, F.count_distinct("customer_id").alias("customer_count"))
    )
    parent_window = Window.partitionBy(
        "level", F.when(F.col("level") == "city", F.col("store_country"))
    )
    share = safe_ratio(
        F.col("total_revenue"), F.sum("total_revenue").over(parent_window)
    )
    return join_null_safe(
        totals, customer_counts, ["level", *geo_cols], "inner"
    ).select(
        "level",
        *geo_cols,
        "store_count",
        "customer_count",
        "total_sales",
        "total_revenue",
        F.when(F.col("level") != "total", share).alias("revenue_share"),
    )


def supply_flows(star: StarSchema) -> DataFrame:
    """Aggregate sales by supplier country and store country, with each pair's top supplier."""
    by_supplier = (
        star.sales("supplier_id", *MEASURES, store=["country"])
        .groupBy("supplier_id", "store_country")
        .agg(
            F.sum("sale_quantity").alias("quantity"),
            money_sum_or_zero().alias("revenue"),
        )
        .join(star.members("supplier", "country"), "supplier_id")
    )
    flows = by_supplier.groupBy("supplier_country", "store_country").agg(
        F.count("*").alias("supplier_count"),
        zero_if_null(F.sum("quantity")).alias("total_quantity"),
        money_sum("revenue").alias("total_revenue"),
        id_of_largest("supplier_id", "revenue").alias("top_supplier_id"),
    )
    store_country_revenue = F.sum("total_revenue").over(
        Window.partitionBy("store_country")
    )
    return flows.withColumn(
        "revenue_share", safe_ratio(F.col("total_revenue"), store_country_revenue)
    )


def rolling_revenue(
    star: StarSchema, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute each store's daily revenue, with trailing totals over calendar-day windows.

    Sales are pre-aggregated by day, so high-volume stores do not skew the window partitions.
    """
    daily_totals = (
        star.sales("store_id", "sale_total_price", date=["full_date"])
        .groupBy("store_id", "full_date")
        .agg(F.count("*").alias("total_sales"), money_sum_or_zero().alias("revenue"))
        .join(star.members("store"), "store_id")
    )
    store_window = Window.partitionBy("store_id").orderBy("day")
    rolling_cols = {
        f"revenue_{days}d": F.sum("revenue")
        .over(store_window.rangeBetween(1 - days, 0))
        .cast(MONEY)
        for days in window_days
    }
    return (
        daily_totals.withColumn("day", F.unix_date("full_date"))
        .withColumns(rolling_cols)
        .drop("day")
    )


def shelf_life_violations(star: StarSchema) -> DataFrame:
    """Summarise each store's sales made before a product's release or after its expiry."""
    sales = star.sales(
        "store_id",
        "sale_total_price",
        date=["full_date"],
        product=["release_date", "expiry_date"],
    )
    violation_cols = F.expr("""stack(2,
            'before_release', datediff(product_release_date, full_date),
            'after_expiry', datediff(full_date, product_expiry_date)
        ) AS (finding, days)""")
    return (
        sales.select("*", violation_cols)
        .filter("days > 0")
        .groupBy("store_id", "finding")
        .agg(
            F.count("*").alias("total_sales"),
            F.count_distinct("product_id").alias("product_count"),
            money_sum_or_zero().alias("total_revenue"),
            F.max("days").alias("max_days"),
        )
        .join(star.members("store"), "store_id")
    )
