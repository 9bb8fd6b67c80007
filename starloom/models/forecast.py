"""Daily revenue forecasts per category, with multiplicative trend, weekday and seasonal effects.

Spark aggregates sales to one row per product category and day, then fits the categories in
parallel. Series length depends on the date range, not on sales volume.
"""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import money_sum_or_zero
from starloom.operators.staging import stage
from starloom.star import StarSchema

HORIZON = datetime.timedelta(weeks=8)

_DAYS_PER_YEAR = 365.25
_FOURIER_ORDER = 3
_NEWTON_STEPS = 25

# L2 penalty that shrinks each effect towards zero, weighted as this many average days.
_SHRINKAGE_DAYS = 5.0


def daily_revenue(star: StarSchema) -> DataFrame:
    """Aggregate ``revenue`` by product_category and full_date, omitting days without sales."""
    sales = star.sales("sale_total_price", product=["category"], date=["full_date"])
    grouped_sales = sales.groupBy("product_category", "full_date")
    return stage(grouped_sales.agg(money_sum_or_zero().alias("revenue")))


def forecast_revenue(
    daily_df: DataFrame, cutoff: datetime.date, horizon: datetime.timedelta = HORIZON
) -> DataFrame:
    """Forecast each category's daily revenue after the cutoff, using history through the cutoff."""

    def forecast_category(key: tuple, category_pdf: pd.DataFrame) -> pd.DataFrame:
        revenue = pd.Series(
            category_pdf["revenue"].to_numpy(), index=category_pdf["age"].to_numpy()
        )
        history = revenue.reindex(
            range(revenue.index.max(), -1, -1), fill_value=0.0
        ).to_numpy()
        dates = np.datetime64(cutoff) + np.arange(1 - len(history), horizon.days + 1)
        return pd.DataFrame(
            {
                "product_category": key[0],
                "full_date": dates[len(history) :].tolist(),
                "forecast_revenue": forecast_series(history, dates),
            }
        )

    training_df = daily_df.where(F.col("full_date") <= cutoff).select(
        "product_category",
        F.datediff(F.lit(cutoff), "full_date").alias("age"),
        F.col("revenue").cast("double"),
    )
    return training_df.groupBy("product_category").applyInPandas(
        forecast_category,
        "product_category string, full_date date, forecast_revenue double",
    )


def forecast_series(history: np.ndarray, dates: np.ndarray) -> np.ndarray:
    """Forecast a daily series over the remaining ``dates`` using penalised Poisson regression."""
    history = history.clip(min=0)
    level = history.mean()
    if level == 0:
        return np.zeros(len(dates) - len(history))
    x_train, x_future = np.split(
        _calendar_features(dates, len(history)), [len(history)]
    )
    penalty = np.diag([0.0] + [_SHRINKAGE_DAYS] * (x_train.shape[1] - 1))
    coefficients = np.zeros(x_train.shape[1])
    for _ in range(_NEWTON_STEPS):
        expected = np.exp(x_train @ coefficients)
        gradient = x_train.T @ (history / level - expected) - penalty @ coefficients
        step = np.linalg.solve((x_train.T * expected) @ x_train + penalty, gradient)
        # Damp the Newton step so a single outlier day cannot cause divergence.
        coefficients += step / max(1.0, np.abs(step).max())
    return np.where(
        _detect_annual_closures(history, dates),
        0.0,
        level * np.exp(x_future @ coefficients),
    )


def _calendar_features(dates: np.ndarray, history_days: int) -> np.ndarray:
    """Build intercept and weekday features, plus trend and seasonality given over a year of data."""
    days = dates.astype("int64")
    columns = [np.ones(len(days)), *(days % 7 == weekday for weekday in range(7))]
    if history_days > _DAYS_PER_YEAR:
        years = (days - days[:history_days].mean()) / _DAYS_PER_YEAR
        angles = 2 * np.pi * np.outer(np.arange(1, _FOURIER_ORDER + 1), years)
        columns += [years, *np.sin(angles), *np.cos(angles)]
    return np.column_stack(columns)


def _detect_annual_closures(history: np.ndarray, dates: np.ndarray) -> np.ndarray:
    """Flag future dates with zero revenue in every past year (at least two), if zeros are rare."""
    months = dates.astype("datetime64[M]")
    day_of_year = months.astype("int64") % 12 * 31 + (dates - months).astype("int64")
    past, future = np.split(day_of_year, [len(history)])
    observed_counts, nonzero_counts = (
        np.bincount(days, minlength=12 * 31) for days in (past, past[history > 0])
    )
    return (
        (observed_counts[future] >= 2)
        & (nonzero_counts[future] == 0)
        & (np.mean(history > 0) > 0.95)
    )
