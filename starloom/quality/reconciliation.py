"""Reconciliation of row counts, quantities and revenue between pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import year_and_month
from starloom.functions.measures import MONEY, money_sum_or_zero, zero_if_null
from starloom.operators.frames import (
    SLOT_COLUMN,
    explode_to_slots,
    get_slot_label,
    union_with_slot_index,
)
from starloom.operators.lookup import join_lookup_tables
from starloom.quality.constraints import require_checks_passed
from starloom.schemas import (
    CUSTOMER_MART,
    FOREIGN_KEYS,
    MEASURES,
    PRODUCT_MART,
    QUALITY_MART,
    STORE_MART,
    SUPPLIER_MART,
    TIME_MART,
)
from starloom.star import StarSchema

# The dimensions that a sale must match to be included in each mart.
_REQUIRED_DIMENSIONS = {
    PRODUCT_MART: ("product",),
    CUSTOMER_MART: ("customer",),
    TIME_MART: ("date",),
    STORE_MART: ("store",),
    SUPPLIER_MART: ("supplier", "product"),
    QUALITY_MART: ("product",),
}


def reconcile_totals(raw: DataFrame, fact: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return each table's row, quantity and revenue totals, and raw minus fact and rejected.

    ``raw`` may be pre-aggregated, with ``raw_rows`` holding the source row count of each row.
    """
    tables = {
        name: df if "raw_rows" in df.columns else df.withColumn("raw_rows", F.lit(1))
        for name, df in {
            "raw_total": raw,
            "fact_total": fact,
            "rejected_total": rejected,
        }.items()
    }
    measures = {
        "rows": F.sum("raw_rows"),
        "quantity": F.sum("sale_quantity"),
        "revenue": F.sum("sale_total_price"),
    }
    sums = [
        zero_if_null(total).cast(MONEY).alias(name) for name, total in measures.items()
    ]
    totals_by_table = [
        F.max(F.when(F.col(SLOT_COLUMN) == slot, F.col("total"))).alias(name)
        for slot, name in enumerate(tables)
    ]
    return (
        union_with_slot_index(df.agg(*sums) for df in tables.values())
        .unpivot(SLOT_COLUMN, list(measures), "measure", "total")
        .groupBy("measure")
        .agg(*totals_by_table)
        .withColumn(
            "difference", F.expr("raw_total - fact_total - rejected_total").cast(MONEY)
        )
    )


def require_reconciled(report: DataFrame) -> None:
    """Raise a DataQualityError if a ``reconcile_totals`` report shows a difference."""
    require_checks_passed(
        report.withColumn("passed", F.col("difference") == 0), "reconciliation"
    )


def find_duplicate_sales(fact: DataFrame) -> DataFrame:
    """Find groups of sales that are identical except for sale_id, and their excess revenue."""
    surplus_revenue = zero_if_null(
        F.col("sale_total_price") * (F.col("copies") - 1)
    ).cast(MONEY)
    return (
        fact.groupBy(*FOREIGN_KEYS, *MEASURES)
        .agg(
            F.min("sale_id").alias("first_sale_id"),
            F.max("sale_id").alias("last_sale_id"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .select(
            "first_sale_id",
            "last_sale_id",
            "copies",
            surplus_revenue.alias("surplus_revenue"),
        )
    )


def mart_omission_report(star: StarSchema) -> DataFrame:
    """Report total and omitted fact rows and revenue for each mart and month.

    The fact table is pre-aggregated by month and combination of matched dimensions, so it is
    scanned once for all six marts. Sales without a known date have a null year and month.
    """
    dimensions = ("customer", "product", "store", "supplier")
    lookups = {
        f"{name}_id": star.members(name).withColumn(f"has_{name}", F.lit(True))
        for name in dimensions
    }
    lookups["date_id"] = star.members("date", "full_date")
    sales = join_lookup_tables(
        star.fact.select(*lookups, "sale_total_price"), lookups, "left"
    )
    coverage_totals = (
        sales.groupBy(
            *year_and_month("full_date"), *(f"has_{name}" for name in dimensions)
        )
        .agg(F.count("*").alias("sales"), money_sum_or_zero().alias("revenue"))
        .withColumn("has_date", F.col("year").isNotNull())
        .fillna(False)
    )
    coverage_exprs = (
        " AND ".join(f"has_{name}" for name in names)
        for names in _REQUIRED_DIMENSIONS.values()
    )
    table_name = get_slot_label(mart.table for mart in _REQUIRED_DIMENSIONS).alias(
        "table_name"
    )
    is_omitted = ~F.col("is_covered")
    return (
        coverage_totals.select("*", explode_to_slots(coverage_exprs, "is_covered"))
        .groupBy(table_name, "year", "month")
        .agg(
            F.sum("sales").alias("fact_rows"),
            money_sum_or_zero("revenue").alias("fact_revenue"),
            zero_if_null(F.sum(F.when(is_omitted, F.col("sales")))).alias(
                "omitted_rows"
            ),
            money_sum_or_zero(F.when(is_omitted, F.col("revenue"))).alias(
                "omitted_revenue"
            ),
        )
    )
