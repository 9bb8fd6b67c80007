"""Revenue reports by calendar period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_name, year_and_month
from starloom.functions.measures import ranking_order, money_sum, money_sum_or_zero
from starloom.operators.staging import stage
from starloom.star import StarSchema

# In the order of Spark's dayofweek(), which is 1 for Sunday.
WEEKDAYS = (
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
)


def monthly_series(star: StarSchema) -> DataFrame:
    """Return monthly revenue in date order, with prior-month, prior-year and year-to-date values.

    Prior periods are joined by date rather than row offset, so a month without sales yields null
    instead of shifting the comparison.
    """
    monthly_totals = stage(
        star.sales("sale_total_price", date=["full_date"])
        .groupBy(F.trunc("full_date", "month").alias("first_day"))
        .agg(money_sum().alias("revenue"), F.avg("sale_total_price").alias("mean"))
    )

    def lag_revenue(offset_months: int, output_col: str) -> DataFrame:
        return monthly_totals.select(
            F.add_months("first_day", offset_months).alias("first_day"),
            F.col("revenue").cast("double").alias(output_col),
        )

    best_month = (
        monthly_totals.orderBy(*ranking_order("revenue", "first_day"))
        .limit(1)
        .select("first_day")
    )
    ytd_window = Window.partitionBy(F.year("first_day")).orderBy("first_day")
    return (
        monthly_totals.join(
            lag_revenue(1, "previous_month_revenue"), "first_day", "left"
        )
        .join(lag_revenue(12, "previous_year_revenue"), "first_day", "left")
        .select(
            *year_and_month("first_day"),
            month_name("first_day").alias("month_name"),
            F.col("revenue").cast("double").alias("total_revenue"),
            F.col("mean").cast("double").alias("avg_order_value"),
            "previous_month_revenue",
            "previous_year_revenue",
            F.sum("revenue")
            .over(ytd_window)
            .cast("double")
            .alias("year_to_date_revenue"),
            (F.col("first_day") == best_month.scalar()).alias("is_best_month"),
        )
        .orderBy("year", "month")
    )


def weekday_revenue(star: StarSchema) -> DataFrame:
    """Pivot revenue by year and product category into one column per day of the week."""
    group_cols = (F.year("full_date").alias("year"), "product_category")
    by_weekday = (
        star.sales("sale_total_price", date=["full_date"], product=["category"])
        .groupBy(*group_cols, F.dayofweek("full_date").alias("weekday"))
        .agg(money_sum().alias("revenue"))
    )
    weekday_cols = [
        money_sum_or_zero(
            F.expr(f"CASE WHEN weekday = {day_number} THEN revenue END")
        ).alias(day_name)
        for day_number, day_name in enumerate(WEEKDAYS, start=1)
    ]
    return by_weekday.groupBy("year", "product_category").agg(
        *weekday_cols, money_sum_or_zero("revenue").alias("total_revenue")
    )
