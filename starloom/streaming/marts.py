"""Data marts updated incrementally from streams. Late-arriving rows are never dropped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import parse_date
from starloom.functions.measures import mean_amount, money_sum, money_sum_or_zero
from starloom.functions.text import trim_string_columns
from starloom.incremental.merge import upsert_totals
from starloom.incremental.totals import fold_into_months, compute_monthly_deltas
from starloom.operators.parallel import run_concurrently
from starloom.operators.staging import stage
from starloom.schemas import MEASURES
from starloom.sources.warehouse import Draft, Version, Warehouse
from starloom.star import StarSchema
from starloom.streaming.sink import publish_batches

BATCH_METRICS_TABLE = "monthly_sales_batches"
CUSTOMER_TOTALS_TABLE = "customer_totals"
WEEKLY_STORE_SALES_TABLE = "weekly_store_sales"
LATE_SALES_TABLE = "late_sales"

GRACE_DAYS = 3
BATCHES_PER_COMPACTION = 50

_STORE_WEEK_COLUMNS = ("week_start", "store_name", "store_city", "store_country")


def maintain_monthly_mart(
    raw_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Merge raw sales into the monthly mart, recording row and invalid date counts per batch.

    The stored mart is the only state, so the stream can take over a mart built by batch loads.
    """

    def write_batch(draft: Draft, batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = stage(compute_monthly_deltas(batch_df), draft.spark)
        metrics_df = deltas_df.selectExpr(
            f"{batch_id}L AS batch_id",
            "zeroifnull(sum(total_sales)) AS raw_rows",
            "zeroifnull(sum(total_sales) FILTER (WHERE year IS NULL)) AS invalid_sale_dates",
        )
        run_concurrently(
            draft.spark,
            partial(fold_into_months, draft, deltas_df),
            partial(draft.append, BATCH_METRICS_TABLE, metrics_df),
        )

    sales_df = raw_df.select("sale_date", *MEASURES)
    return publish_batches(sales_df, warehouse, "monthly_mart", write_batch, interval)


def maintain_customer_totals(
    fact_df: DataFrame,
    star: StarSchema,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain totals per known customer in ``CUSTOMER_TOTALS_TABLE`` from a stream of fact rows.

    Spark's state store holds the running totals. Each batch emits only the updated customers,
    which are joined to the customer dimension of ``star``. Updates are scattered across the mart,
    so they are upserted by appending them with their batch_id; use ``read_customer_totals`` to
    read the mart. Superseded rows are dropped every ``BATCHES_PER_COMPACTION`` batches.
    """
    customers_df = star.members("customer", "email", "country")
    totals_df = fact_df.groupBy("customer_id").agg(
        F.count("*").alias("total_purchases"),
        F.max("sale_id").alias("last_sale_id"),
        money_sum().cast("double").alias("total_spent"),
        mean_amount(money_sum(), F.count("sale_total_price"))
        .cast("double")
        .alias("avg_check"),
    )

    def write_batch(draft: Draft, updates_df: DataFrame, batch_id: int) -> None:
        # Stage first, because a join with an empty dimension would skip evaluating the batch.
        matched_df = customers_df.join(stage(updates_df, draft.spark), "customer_id")
        draft.append(
            CUSTOMER_TOTALS_TABLE,
            matched_df.selectExpr("*", f"{batch_id}L AS batch_id"),
        )
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            draft.replace(CUSTOMER_TOTALS_TABLE, _read_latest_totals(draft))

    return publish_batches(
        totals_df, warehouse, "customer_totals", write_batch, interval
    )


def read_customer_totals(version: Version) -> DataFrame:
    """Return the latest row per customer written by ``maintain_customer_totals``."""
    return _read_latest_totals(version).drop("batch_id")


def maintain_weekly_store_sales(
    raw_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    grace_days: int = GRACE_DAYS,
) -> StreamingQuery:
    """Aggregate sales by store and week, with separate totals for on-time and late sales.

    Weeks start on Monday and close ``grace_days`` after they end. Lateness is based on each row's
    ``loaded_at`` rather than a watermark, so the result is independent of batch boundaries. Late
    rows are also appended to ``LATE_SALES_TABLE``.
    """
    week_start = F.trunc(parse_date("sale_date"), "week")
    late_cutoff = F.date_add("week_start", 7 + grace_days).cast("timestamp_ntz")
    sales_df = (
        raw_df.withColumn("week_start", week_start)
        .dropna(subset="week_start")
        .withColumn("is_late", F.col("loaded_at") >= late_cutoff)
        .withColumn("late_row", F.when(F.col("is_late"), F.struct(*raw_df.columns)))
        .select(*_STORE_WEEK_COLUMNS, "sale_total_price", "is_late", "late_row")
    )

    def write_batch(draft: Draft, batch_df: DataFrame, batch_id: int) -> None:
        staged_df = stage(trim_string_columns(batch_df), draft.spark)
        run_concurrently(
            draft.spark,
            lambda: upsert_totals(
                draft,
                WEEKLY_STORE_SALES_TABLE,
                stage(_aggregate_weekly_sales(staged_df)),
                _STORE_WEEK_COLUMNS,
            ),
            lambda: draft.append(
                LATE_SALES_TABLE, staged_df.filter("is_late").select("late_row.*")
            ),
        )

    return publish_batches(
        sales_df, warehouse, "weekly_store_sales", write_batch, interval
    )


def _read_latest_totals(version: Version) -> DataFrame:
    row_num = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("batch_id"))
    )
    return (
        version.read(CUSTOMER_TOTALS_TABLE)
        .withColumn("age", row_num)
        .filter("age = 1")
        .drop("age")
    )


def _aggregate_weekly_sales(sales_df: DataFrame) -> DataFrame:
    is_late = F.col("is_late")
    amount = F.col("sale_total_price")
    return sales_df.groupBy(*_STORE_WEEK_COLUMNS).agg(
        F.count_if(~is_late).alias("on_time_sales"),
        money_sum_or_zero(F.when(~is_late, amount)).alias("on_time_revenue"),
        F.count_if(is_late).alias("late_sales"),
        money_sum_or_zero(F.when(is_late, amount)).alias("late_revenue"),
    )
