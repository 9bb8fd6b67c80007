"""Summary metrics for verifying a refresh, computed from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import MONEY, money_sum_or_zero
from starloom.operators.frames import union_all
from starloom.operators.numbering import get_top_n_rows
from starloom.plans.marts import compute_product_totals
from starloom.schemas import (
    CUSTOMER_MART,
    DATE_TABLE,
    FACT_TABLE,
    MARTS,
    PRODUCT_MART,
    RAW_TABLE,
    STAR_TABLES,
    TIME_MART,
    Mart,
)
from starloom.sources.warehouse import Version
from starloom.star import StarSchema


def count_star_rows(star: StarSchema) -> DataFrame:
    """Return the table_name and row_count of each of the seven star schema tables."""
    return union_all(
        star.table(table).agg(
            F.lit(table).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in STAR_TABLES
    )


def summarize_marts(version: Version) -> DataFrame:
    """Return the row count and total revenue of each mart."""

    def summarize_mart(mart: Mart) -> DataFrame:
        revenue = F.col("total_spent" if mart is CUSTOMER_MART else "total_revenue")
        return version.read(mart.table).agg(
            F.lit(mart.table).alias("table_name"),
            F.count("*").alias("row_count"),
            money_sum_or_zero(revenue.cast(MONEY))
            .cast("double")
            .alias("total_revenue"),
        )

    return union_all(map(summarize_mart, MARTS))


def get_monthly_metrics(version: Version) -> DataFrame:
    """Return the stored time mart in chronological order."""
    return version.read(TIME_MART.table).orderBy(*TIME_MART.sort_key)


def get_top_products(version: Version, top_n: int = 10) -> DataFrame:
    """Return the top-ranked products from the stored product mart."""
    top_products = version.read(PRODUCT_MART.table).filter(
        F.col("product_rank") <= top_n
    )
    return top_products.select("product_rank", "product_name", "total_revenue").orderBy(
        "product_rank"
    )


def build_refresh_summary(version: Version, top_n: int = 5) -> DataFrame:
    """Return the top products by revenue, each with the raw, fact and date table row counts."""
    sort_order = [F.desc_nulls_last("total_revenue"), F.asc_nulls_last("product_name")]
    totals = compute_product_totals(version.star).select(
        "product_name", "total_revenue"
    )
    tables_to_count = {
        "raw_rows": RAW_TABLE,
        "fact_rows": FACT_TABLE,
        "date_rows": DATE_TABLE,
    }
    row_counts = {
        name: version.read(table).agg(F.count("*")).scalar()
        for name, table in tables_to_count.items()
    }
    return (
        get_top_n_rows(totals, sort_order, top_n, "place")
        .select("place", "product_name", F.col("total_revenue").cast("double"))
        .withColumns(row_counts)
    )
