"""Approximate reports that use mergeable sketches to avoid shuffling every sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import year_and_month
from starloom.functions.measures import SKETCH_PRECISION
from starloom.star import StarSchema

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def monthly_customer_sketches(star: StarSchema) -> DataFrame:
    """Count sales and build a HyperLogLog sketch of customers per store country and month."""
    return (
        star.sales("customer_id", date=["full_date"], store=["country"])
        .dropna(subset="customer_id")
        .groupBy("store_country", *year_and_month("full_date"))
        .agg(
            F.count("*").alias("total_sales"),
            F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month and per year (null month) from the sketches alone."""
    yearly_sketches = sketches.groupBy("store_country", "year").agg(
        F.sum("total_sales").alias("total_sales"),
        F.hll_union_agg("customers").alias("customers"),
    )
    all_sketches = sketches.unionByName(yearly_sketches, allowMissingColumns=True)
    estimate = F.hll_sketch_estimate("customers")
    return all_sketches.withColumn("customer_estimate", estimate).drop("customers")


def amount_percentiles(star: StarSchema) -> DataFrame:
    """Estimate the ``QUANTILES`` of sale amounts per product category and year."""
    percentiles = F.percentile_approx(
        "sale_total_price", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        star.sales("sale_total_price", date=["full_date"], product=["category"])
        .dropna(subset="sale_total_price")
        .groupBy("product_category", F.year("full_date").alias("year"))
        .agg(
            F.count("*").alias("sale_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
