"""File layouts for the marts and fact table that enable partition pruning and data skipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import year_and_month
from starloom.functions.measures import money_sum
from starloom.operators.lookup import join_lookup_tables
from starloom.operators.staging import stage
from starloom.schemas import FACT_COLUMNS, MEASURES, Mart
from starloom.star import StarSchema

MONTH_PARTITION_COLUMNS = ("year", "month")


def sort_for_write(df: DataFrame, mart: Mart) -> DataFrame:
    """Sort a mart so that it is written as sorted files with disjoint key ranges.

    Parquet's row group min/max statistics then act as a sparse index on the sort key.
    """
    return df.orderBy(*mart.sort_key)


def with_stored_position(stored_df: DataFrame) -> DataFrame:
    """Add ``position``, numbering the rows of each Parquet write in storage order across its files.

    Only the per-file row counts are sorted, not the rows themselves.
    """
    indexed_df = stored_df.select(
        "*",
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("row_index"),
    )
    # Files are named part-<task>-<write id>-c<counter>, and the numbers may exceed their zero padding.
    task_id, write_id, file_counter = (
        F.regexp_extract("file", r"^part-(\d+)-(.+)-c(\d+)\.", group)
        for group in (1, 2, 3)
    )
    running_window = Window.partitionBy(write_id).orderBy(
        task_id.cast("int"), file_counter.cast("int")
    )
    offsets_df = indexed_df.groupBy("file").count()
    offsets_df = offsets_df.select(
        "file", (F.sum("count").over(running_window) - F.col("count")).alias("before")
    )
    position = F.col("before") + F.col("row_index") + 1
    return join_lookup_tables(indexed_df, {"file": stage(offsets_df)}).select(
        *stored_df.columns, position.alias("position")
    )


def partition_fact_by_month(star: StarSchema) -> DataFrame:
    """Add ``MONTH_PARTITION_COLUMNS`` to the fact table and repartition it for a partitioned write.

    Sales without a known date go to the null partition. Ending the range partitioning key with
    sale_id spreads large months across many tasks while small months produce few files.
    """
    sales_df = star.sales(*FACT_COLUMNS, how="left", date=["full_date"])
    monthly_fact_df = sales_df.select(*FACT_COLUMNS, *year_and_month("full_date"))
    return monthly_fact_df.repartitionByRange(*MONTH_PARTITION_COLUMNS, "sale_id")


def build_quarter_report(
    monthly_fact_df: DataFrame, star: StarSchema, year: int, quarter: int
) -> DataFrame:
    """Aggregate sales by month, product category and store country, reading one quarter's partitions."""
    in_quarter = (F.col("year") == year) & F.col("month").between(
        3 * quarter - 2, 3 * quarter
    )
    sales_df = monthly_fact_df.filter(in_quarter).select(
        "month", "product_id", "store_id", *MEASURES
    )
    lookups = {
        "product_id": star.members("product", "category"),
        "store_id": star.members("store", "country"),
    }
    return (
        join_lookup_tables(sales_df, lookups)
        .groupBy("month", "product_category", "store_country")
        .agg(
            F.count("*").alias("total_sales"),
            F.sum("sale_quantity").alias("total_quantity"),
            money_sum().cast("double").alias("total_revenue"),
        )
    )


def denormalize_sales(star: StarSchema) -> DataFrame:
    """Return one row per sale with commonly used attributes, which are null for unmatched foreign keys."""
    attributes = {
        "customer": ("email", "country", "pet_type"),
        "seller": ("email",),
        "product": ("name", "category", "brand", "price"),
        "store": ("name", "city", "country"),
        "supplier": ("name", "country"),
    }
    sales_df = star.sales(
        "sale_id", *MEASURES, how="left", date=["full_date"], **attributes
    )
    attribute_columns = [
        f"{dimension}_{name}"
        for dimension, names in attributes.items()
        for name in names
    ]
    return sales_df.select("sale_id", "full_date", *attribute_columns, *MEASURES)
