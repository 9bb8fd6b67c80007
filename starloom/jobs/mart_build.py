"""Build and write the six marts from a star schema."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.operators.frames import union_all
from starloom.operators.parallel import map_together
from starloom.plans.layout import sort_for_write
from starloom.plans.marts import get_mart_builders
from starloom.quality.constraints import require_checks_passed
from starloom.schemas import CUSTOMER_MART, FACT_TABLE, STORE_MART, TIME_MART, Mart
from starloom.sources.warehouse import Draft, Version
from starloom.star import StarSchema

# The sale count column of each mart that has one.
_SALE_COUNT_COLUMNS = {
    TIME_MART: "total_sales",
    STORE_MART: "total_sales",
    CUSTOMER_MART: "total_purchases",
}


def write_marts(draft: Draft, star: StarSchema) -> None:
    """Overwrite the marts, ordering each by its sort key."""
    builders = get_mart_builders(star)

    def write_mart(mart: Mart) -> None:
        draft.replace(mart.table, sort_for_write(builders[mart](), mart))

    map_together(draft.spark, write_mart, builders)


def check_marts(version: Version) -> None:
    """Fail unless mart sale counts match the fact row count. Assumes no orphaned foreign keys."""
    sale_counts = union_all(
        version.read(mart.table).selectExpr(
            f"'{mart.table}' AS table_name", f"coalesce(sum({column}), 0) AS sales"
        )
        for mart, column in _SALE_COUNT_COLUMNS.items()
    )
    fact_count = version.read(FACT_TABLE).agg(F.count("*")).scalar()
    require_checks_passed(
        sale_counts.withColumn("passed", F.col("sales") == fact_count), "mart totals"
    )
