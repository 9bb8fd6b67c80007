"""Queries that fit models to the star schema stored in a data directory.

Predictive models are trained up to a cutoff date and reported alongside the holdout actuals.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import zero_if_null
from starloom.models import (
    forecast,
    quantity,
    recommendations,
    repeat_purchase,
    segments,
)
from starloom.operators.frames import join_null_safe
from starloom.sources.tables import read_star


def sale_quantity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress quantity sold on rating and log price for each category."""
    return quantity.fit_quantity_regression(read_star(spark, data_dir))


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each category's daily revenue forecast on the last eight weeks of sales."""
    daily_df = forecast.daily_revenue(read_star(spark, data_dir))
    forecast_df = forecast.forecast_revenue(
        daily_df, _get_training_cutoff(daily_df, "full_date", forecast.HORIZON)
    )
    join_keys = ["product_category", "full_date"]
    return join_null_safe(forecast_df, daily_df, join_keys, "left").select(
        *join_keys, zero_if_null("revenue").alias("actual_revenue"), "forecast_revenue"
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per customer and flag those bought in the 90-day holdout."""
    purchases = recommendations.first_purchases(read_star(spark, data_dir))
    is_training = F.col("first_date") <= _get_training_cutoff(
        purchases, "last_date", datetime.timedelta(days=90)
    )
    holdout_df = purchases.filter(~is_training).withColumn("bought_later", F.lit(True))
    return (
        recommendations.recommend(purchases.filter(is_training))
        .join(holdout_df, ["customer_id", "product_id"], "left")
        .select("customer_id", "place", "product_id", "bought_later")
        .fillna(False)
    )


def _get_training_cutoff(
    rows: DataFrame, date: str, holdout_period: datetime.timedelta
) -> datetime.date:
    """Return the last date before the holdout period. The date is arbitrary for empty input."""
    return (rows.agg(F.max(date)).first()[0] or datetime.date.today()) - holdout_period
