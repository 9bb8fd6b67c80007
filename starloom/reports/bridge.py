"""Year-over-year revenue bridge, split into volume, price and other effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import money_sum, money_sum_or_zero, zero_if_null
from starloom.operators.staging import stage
from starloom.schemas import MEASURES
from starloom.star import StarSchema

_PRODUCT_LINE_COLUMNS = ("product_category", "product_brand", "product_name")
_EFFECT_TYPE = "decimal(38,2)"


def revenue_bridge(star: StarSchema) -> DataFrame:
    """Split the revenue change into three effects, per category and year after the first.

    A product line (category, brand and name) is comparable if it has positive net units in both
    years. The volume effect is its change in units at the prior year's average price, and the
    price effect is the rest of its change. The other effect is mostly new and discontinued lines.
    """
    yearly_totals = stage(_aggregate_by_line_and_year(star))
    first_year, last_year = (
        yearly_totals.agg(agg_func("year")).scalar() for agg_func in (F.min, F.max)
    )
    # Emit each row twice: for its own year and as the prior-year baseline for the next.
    exploded = yearly_totals.withColumn("age", F.explode(F.lit([0, 1])))
    year_over_year = exploded.groupBy(
        (F.col("year") + F.col("age")).alias("year"), *_PRODUCT_LINE_COLUMNS
    ).agg(
        *(
            F.max(F.when(F.col("age") == year_offset, F.col(name))).alias(prefix + name)
            for year_offset, prefix in enumerate(("", "previous_"))
            for name in ("revenue", "units", "takings")
        )
    )

    def sum_comparable_lines(amount: Column) -> Column:
        is_comparable = (F.col("units") > 0) & (F.col("previous_units") > 0)
        # Reserve two digits of precision so Spark does not drop the cents in the subtractions below.
        return zero_if_null(F.sum(F.when(is_comparable, amount))).cast("decimal(36,2)")

    units_delta = F.col("units") - F.col("previous_units")
    volume_effect = sum_comparable_lines(
        _prorate(F.col("previous_takings"), units_delta, F.col("previous_units"))
    )
    comparable_delta = sum_comparable_lines(
        F.col("takings") - F.col("previous_takings")
    )
    previous_revenue = money_sum_or_zero("previous_revenue")
    revenue = money_sum_or_zero("revenue")
    return (
        year_over_year.filter(
            (F.col("year") > first_year) & (F.col("year") <= last_year)
        )
        .groupBy("year", "product_category")
        .agg(
            previous_revenue.alias("previous_revenue"),
            revenue.alias("revenue"),
            volume_effect.cast(_EFFECT_TYPE).alias("volume_effect"),
            (comparable_delta - volume_effect).cast(_EFFECT_TYPE).alias("price_effect"),
            (revenue - previous_revenue - comparable_delta)
            .cast(_EFFECT_TYPE)
            .alias("other_effect"),
        )
    )


def _aggregate_by_line_and_year(star: StarSchema) -> DataFrame:
    """Aggregate revenue and units by product line and year.

    ``units`` and ``takings`` sum the quantity and amount of sales where both are non-null.
    """
    quantity, amount = map(F.col, MEASURES)
    by_product = (
        star.sales("product_id", *MEASURES, date=["full_date"])
        .groupBy("product_id", F.year("full_date").alias("year"))
        .agg(
            money_sum().alias("revenue"),
            F.sum(F.when(amount.isNotNull(), quantity)).alias("units"),
            money_sum(F.when(quantity.isNotNull(), amount)).alias("takings"),
        )
    )
    return (
        by_product.join(
            star.members("product", "category", "brand", "name"), "product_id"
        )
        .groupBy("year", *_PRODUCT_LINE_COLUMNS)
        .agg(
            money_sum("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            money_sum("takings").alias("takings"),
        )
    )


def _prorate(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return ``amount * numerator / denominator`` rounded to the cent, half away from zero.

    ``denominator`` must be positive. Uses integer cents to avoid double rounding, since decimal
    division already rounds its result.
    """
    scaled = (amount * 100).cast("decimal(24,0)") * numerator
    remainder = F.abs(scaled) % denominator
    cents = ((F.abs(scaled) - remainder) / denominator).cast("decimal(32,0)")
    rounded = cents + (2 * remainder >= denominator).cast("int")
    return F.when(scaled < 0, -rounded).otherwise(rounded) * F.expr("0.01")
