"""Standalone queries that compute the star schema tables and marts from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.frames import union_all
from starloom.operators.parallel import map_together
from starloom.plans import cleaning, dimensions, layout, marts
from starloom.schemas import (
    CUSTOMER,
    DIMENSIONS,
    FACT_TABLE,
    MARTS,
    PRODUCT,
    REJECTED_TABLE,
    SELLER,
    STORE,
    SUPPLIER,
    TIME_MART,
    Mart,
)
from starloom.sources.tables import read_raw, read_star


def clean_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim every string column and parse the three date columns; malformed dates become null."""
    return cleaning.clean_sales(read_raw(spark, data_dir))


def raw_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows and missing or malformed dates."""
    return cleaning.compute_load_metrics(read_raw(spark, data_dir))


def natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the content-based natural keys of the five dimensions for every raw sale."""
    keyed_df = dimensions.with_natural_keys(
        cleaning.parse_sales(read_raw(spark, data_dir))
    )
    return keyed_df.select(
        "file_id", "id", *(dimension.key_column for dimension in DIMENSIONS)
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with deterministic, consecutive ids."""
    return dimensions.build_dimension(read_raw(spark, data_dir), CUSTOMER)


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension with deterministic, consecutive ids."""
    return dimensions.build_dimension(read_raw(spark, data_dir), SELLER)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension; a change in price, stock or rating creates a new member."""
    return dimensions.build_dimension(read_raw(spark, data_dir), PRODUCT)


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension with deterministic, consecutive ids."""
    return dimensions.build_dimension(read_raw(spark, data_dir), STORE)


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension with deterministic, consecutive ids."""
    return dimensions.build_dimension(read_raw(spark, data_dir), SUPPLIER)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct sale dates."""
    return dimensions.build_date_dimension(read_raw(spark, data_dir))


def mart_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units sold, revenue, averages and revenue rank for each product sold."""
    return marts.sales_by_product(
        marts.compute_product_totals(read_star(spark, data_dir))
    )


def mart_sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchase count, spend, average order value and rank for each customer with purchases."""
    return marts.sales_by_customer(read_star(spark, data_dir))


def mart_sales_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales count, revenue and average order size and value for each month."""
    return marts.sales_by_time(read_star(spark, data_dir))


def mart_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales count, revenue, average order value and rank for each store with sales."""
    return marts.sales_by_store(read_star(spark, data_dir))


def mart_sales_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units sold, revenue, average product price and rank for each supplier."""
    return marts.sales_by_supplier(read_star(spark, data_dir))


def mart_sales_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales count, distinct customers, revenue and rank for each seller."""
    return marts.sales_by_seller(read_star(spark, data_dir))


def mart_product_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rating, reviews, sales and both rating ranks for each product sold."""
    return marts.product_quality(
        marts.compute_product_totals(read_star(spark, data_dir))
    )
