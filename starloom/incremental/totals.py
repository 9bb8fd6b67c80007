"""Marts maintained incrementally by applying deltas to stored totals, without rescanning sales.

Averages are not additive, so these marts also store exact sums and counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_name, parse_date, year_and_month
from starloom.functions.measures import (
    ranking_order,
    mean_amount,
    money_sum,
    safe_ratio,
)
from starloom.incremental.merge import upsert_totals
from starloom.operators.numbering import number_staged
from starloom.operators.staging import stage, temporary_staging
from starloom.schemas import FACT_TABLE, MEASURES
from starloom.sources.warehouse import Draft, Warehouse
from starloom.star import StarSchema

MONTHLY_MART = "monthly_sales"
STORE_TOTALS = "store_totals"
STORE_RANKING = "store_ranking"


def init_monthly_mart(warehouse: Warehouse, star: StarSchema) -> None:
    """Build and publish the monthly mart from the sales in ``star``."""
    sales = star.sales(*MEASURES, date=["full_date"])
    draft = warehouse.draft()
    totals = sales.groupBy(*year_and_month("full_date")).agg(*_additive_aggregates())
    draft.replace(MONTHLY_MART, _with_monthly_metrics(totals))
    draft.publish()


def merge_monthly_load(warehouse: Warehouse, raw: DataFrame, load_id: str) -> None:
    """Merge a load of raw sales into the monthly mart, unless it was already applied."""
    add_monthly_loads(warehouse, raw, F.lit(load_id))


@temporary_staging()
def add_monthly_loads(warehouse: Warehouse, raw: DataFrame, load_id: Column) -> None:
    """Apply a small number of pending loads, identified by ``load_id``, in one scan of ``raw``."""
    deltas = stage(compute_monthly_deltas(raw, load_id.alias("load_id")))
    for (load_name,) in sorted(deltas.select("load_id").distinct().collect()):
        draft = warehouse.draft()
        load_key = f"{MONTHLY_MART}/{load_name}"
        if not draft.has_load(load_key):
            fold_into_months(
                draft, deltas.filter(F.col("load_id") == load_name).drop("load_id")
            )
            draft.publish(load_key)


def compute_monthly_deltas(raw: DataFrame, *group_columns: Column) -> DataFrame:
    """Aggregate raw sales into monthly deltas. Sales without a valid date get a null month."""
    sales = raw.withColumn("full_date", parse_date("sale_date"))
    return sales.groupBy(*group_columns, *year_and_month("full_date")).agg(
        *_additive_aggregates()
    )


def fold_into_months(draft: Draft, deltas: DataFrame) -> None:
    """Upsert staged ``compute_monthly_deltas`` output into the mart, however late it arrives."""
    valid_deltas = deltas.dropna(subset="year")
    upsert_totals(
        draft, MONTHLY_MART, valid_deltas, ["year", "month"], _with_monthly_metrics
    )


@temporary_staging()
def start_store_mart(warehouse: Warehouse) -> None:
    """Initialize the store totals and ranking from the warehouse's own star schema.

    Incremental jobs then maintain both until a full refresh reassigns the store ids.
    """
    draft = warehouse.draft()
    draft.replace(
        STORE_TOTALS,
        draft.read(FACT_TABLE).groupBy("store_id").agg(*_additive_aggregates()),
    )
    ranking = _rank_stores(draft).withColumn("previous_rank", F.col("store_rank"))
    draft.replace(STORE_RANKING, ranking)
    draft.publish()


def update_store_mart(
    draft: Draft, added: DataFrame, removed: DataFrame | None = None
) -> None:
    """Apply fact table inserts and deletes to the store mart, if it exists.

    Only the totals of affected stores change. Stores with no remaining sales are dropped.
    """
    if STORE_TOTALS not in draft.tables:
        return
    changes = added.withColumn("sign", F.lit(1))
    if removed is not None:
        changes = changes.unionByName(removed.withColumn("sign", F.lit(-1)))
    deltas = stage(changes.groupBy("store_id").agg(*_additive_aggregates("sign")))
    if not deltas.isEmpty():
        upsert_totals(draft, STORE_TOTALS, deltas, ["store_id"], _drop_empty_totals)
        rerank_stores(draft)


def rerank_stores(draft: Draft) -> None:
    """Recompute the store ranking, if it exists, and record each store's previous rank."""
    if STORE_RANKING in draft.tables:
        previous_ranks = draft.read(STORE_RANKING).selectExpr(
            "store_id", "store_rank AS previous_rank"
        )
        draft.replace(
            STORE_RANKING, _rank_stores(draft).join(previous_ranks, "store_id", "left")
        )


def _additive_aggregates(sign: str = "1") -> list[Column]:
    """Return sum and count expressions for sales. Rows with a ``sign`` of -1 are subtracted."""
    return [
        F.expr(f"sum({sign}) AS total_sales"),
        F.expr(f"sum(nvl2(sale_quantity, {sign}, 0)) AS quantified_sales"),
        F.expr(f"sum(CAST(sale_quantity AS BIGINT) * {sign}) AS quantity"),
        F.expr(f"sum(nvl2(sale_total_price, {sign}, 0)) AS priced_sales"),
        money_sum(F.expr(f"sale_total_price * {sign}")).alias("revenue"),
    ]


def _drop_empty_totals(totals: DataFrame) -> DataFrame:
    return totals.filter("total_sales > 0")


def _with_monthly_metrics(totals: DataFrame) -> DataFrame:
    first_day = F.make_date("year", "month", F.lit(1))
    return totals.withColumns(
        {
            "month_name": month_name(first_day),
            "quarter": F.quarter(first_day),
            "total_revenue": F.col("revenue").cast("double"),
            "avg_order_size": safe_ratio(F.col("quantity"), F.col("quantified_sales")),
            "avg_order_value": mean_amount("revenue", "priced_sales").cast("double"),
        }
    )


def _rank_stores(draft: Draft) -> DataFrame:
    # Removing all of a store's priced sales leaves a sum of 0, but its revenue should be null.
    revenue = F.when(F.col("priced_sales") > 0, F.col("revenue")).alias("revenue")
    matched_totals = draft.read(STORE_TOTALS).join(
        draft.star.members("store"), "store_id", "left_semi"
    )
    metrics = matched_totals.select("store_id", "total_sales", revenue)
    return number_staged(
        metrics, ranking_order("revenue", "store_id"), "rank"
    ).selectExpr(
        "store_id",
        "total_sales",
        "CAST(revenue AS DOUBLE) AS total_revenue",
        "CAST(rank AS INT) AS store_rank",
    )
