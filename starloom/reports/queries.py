"""Entry points that run reports on the star schema stored in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.reports import (
    customers,
    deductions,
    estimates,
    identity,
    periods,
    products,
    stores,
)
from starloom.reports.bridge import revenue_bridge
from starloom.sources.tables import read_star


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten products with the highest revenue."""
    return products.best_sellers(read_star(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five products by revenue for each month and category."""
    return products.monthly_best_sellers(read_star(spark, data_dir))


def rating_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between product rating and quantity sold."""
    return products.correlation_by_category(read_star(spark, data_dir))


def product_line_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product metrics by line, brand and category, with a grand total."""
    return products.line_rollup(read_star(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue share to identify the main revenue drivers."""
    return products.abc_classes(read_star(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought in the same basket and compute their lift."""
    return products.bought_together(read_star(spark, data_dir).fact)


def monthly_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue with prior periods, year-to-date totals and a best-month flag."""
    return periods.monthly_series(read_star(spark, data_dir))


def revenue_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's yearly revenue change into volume, price and other effects."""
    return revenue_bridge(read_star(spark, data_dir))


def weekday_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each year's revenue by product category and day of the week."""
    return periods.weekday_revenue(read_star(spark, data_dir))


def monthly_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual revenue with list-price revenue by month and category."""
    return deductions.discounts(read_star(spark, data_dir))


def returns_with_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest purchase of that product, if there is one."""
    return deductions.match_returns_to_purchases(read_star(spark, data_dir))


def store_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, stores and distinct customers by city, by country and in total."""
    return stores.geography_rollup(read_star(spark, data_dir))


def supplier_country_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by supplier country and store country, with the top supplier for each pair."""
    return stores.supply_flows(read_star(spark, data_dir))


def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's daily revenue with trailing 7-day and 28-day totals."""
    return stores.rolling_revenue(read_star(spark, data_dir))


def sales_outside_shelf_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stores that sold products before their release or after their expiry."""
    return stores.shelf_life_violations(read_star(spark, data_dir))


def customer_spend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers and spend by country, with the exact median and top customer."""
    return customers.spend_by_country(read_star(spark, data_dir))


def pet_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sales by pet type, age band and product category, with all subtotals."""
    return customers.segment_cube(read_star(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(read_star(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and revenue over time for each monthly cohort of new customers."""
    return customers.cohort_retention(read_star(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers transitively linked by email, or by name and postal code."""
    return identity.identity_groups(read_star(spark, data_dir))


def approx_check_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per category and year."""
    return estimates.amount_percentiles(read_star(spark, data_dir))
