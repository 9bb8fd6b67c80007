"""Reports on revenue deductions: discounts and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import year_and_month
from starloom.functions.measures import money_sum, safe_ratio
from starloom.operators.lookup import join_lookup_tables
from starloom.operators.staging import stage
from starloom.schemas import MEASURES
from starloom.star import StarSchema


def discounts(star: StarSchema) -> DataFrame:
    """Aggregate list-price revenue and discounts by month and category.

    Excludes returns and sales with a null amount or price.
    """
    list_amount = F.col("sale_quantity") * F.col("product_price")
    paid_amount = F.col("sale_total_price")
    return (
        star.sales(*MEASURES, date=["full_date"], product=["category", "price"])
        .filter(
            "sale_quantity > 0 AND sale_total_price IS NOT NULL AND product_price IS NOT NULL"
        )
        .groupBy(*year_and_month("full_date"), "product_category")
        .agg(
            F.count("*").alias("total_sales"),
            F.count_if(paid_amount < list_amount).alias("discounted_sales"),
            money_sum(list_amount).alias("list_revenue"),
            money_sum(list_amount - paid_amount).alias("discount"),
        )
        .withColumn(
            "discount_rate", safe_ratio(F.col("discount"), F.col("list_revenue"))
        )
    )


def match_returns_to_purchases(star: StarSchema) -> DataFrame:
    """Match each return to the customer's latest purchase of the product as of the return date.

    ``purchase_date`` is null if there is no match, or if the return lacks a customer, a product or
    a known date. Sales are pre-aggregated by day, so window partitions have at most one row per
    day, even for skewed keys such as the walk-in customer and the best seller.
    """
    purchase_keys = ("customer_id", "product_id")
    daily_keys = (*purchase_keys, "full_date")
    date_lookup = {"date_id": star.members("date", "full_date")}
    return_facts = star.fact.filter("sale_quantity < 0").select(
        "sale_id", "date_id", *purchase_keys, *MEASURES
    )
    returns = stage(join_lookup_tables(return_facts, date_lookup, "left"))

    sales = star.sales(*purchase_keys, "sale_quantity", date=["full_date"])
    purchase_day = F.max(F.when(F.col("sale_quantity") > 0, F.col("full_date")))
    as_of_window = Window.partitionBy(*purchase_keys).orderBy("full_date")
    latest_purchases = (
        join_lookup_tables(
            sales,
            {purchase_keys: stage(returns.select(*purchase_keys).distinct())},
            "left_semi",
        )
        .groupBy(*daily_keys)
        .agg(purchase_day.alias("purchase_day"))
        .select(
            *daily_keys, F.max("purchase_day").over(as_of_window).alias("purchase_date")
        )
    )
    return join_lookup_tables(
        returns, {daily_keys: stage(latest_purchases)}, "left"
    ).selectExpr(
        "sale_id",
        *purchase_keys,
        "full_date AS return_date",
        "-CAST(sale_quantity AS BIGINT) AS returned_units",
        "-sale_total_price AS refund",
        "purchase_date",
        "datediff(full_date, purchase_date) AS days_kept",
    )
