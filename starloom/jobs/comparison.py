"""Compare two refreshes. Dense ids are not stable, so members are matched by natural key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import money_sum, zero_if_null
from starloom.operators.frames import union_all
from starloom.plans.dimensions import get_member_keys
from starloom.schemas import DIMENSIONS
from starloom.star import StarSchema

_ITEM_KEY_COLUMNS = ["dimension", "item_key"]
_METRICS = ("sales", "quantity", "revenue")


def diff_stars(old: StarSchema, new: StarSchema) -> DataFrame:
    """Return the members and months that were 'added' or 'removed', or whose metrics 'changed'.

    Each row has the old and new id, sales, quantity and revenue; all four are null on the side
    where the item is missing. A different id alone does not count as a change.
    """
    stars = {"old": old, "new": new}
    before, after = (
        _summarize_items(star).withColumnRenamed("item", side)
        for side, star in stars.items()
    )
    is_unchanged = F.expr(
        " AND ".join(f"old.{name} <=> new.{name}" for name in _METRICS)
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    value_exprs = (
        f"{side}.{name} AS {side}_{name}"
        for name in ("id", *_METRICS)
        for side in stars
    )
    changed = (
        before.join(after, _ITEM_KEY_COLUMNS, "full")
        .filter(~is_unchanged)
        .withColumn("change", change_type)
    )
    return changed.selectExpr(*_ITEM_KEY_COLUMNS, "change", *value_exprs)


def _summarize_items(star: StarSchema) -> DataFrame:
    """Summarize all members and the months with sales. Members sharing a key use the smallest id."""
    month_keys = star.members("date", "year", "month").select(
        "date_id", F.format_string("%04d-%02d", "year", "month")
    )
    daily_totals = (
        _with_sales_totals(star, "month", month_keys)
        .dropna(subset="sales")
        .withColumn("id", F.lit(None))
    )
    member_totals = (
        _with_sales_totals(
            star,
            dimension.name,
            get_member_keys(star.table(dimension.table), dimension),
        )
        for dimension in DIMENSIONS
    )
    summary = F.struct(
        F.min("id").alias("id"),
        zero_if_null(F.sum("sales")).alias("sales"),
        F.sum("quantity").alias("quantity"),
        money_sum("revenue").alias("revenue"),
    )
    return (
        union_all([*member_totals, daily_totals])
        .groupBy(*_ITEM_KEY_COLUMNS)
        .agg(summary.alias("item"))
    )


def _with_sales_totals(star: StarSchema, dimension: str, keys: DataFrame) -> DataFrame:
    """Left join sales totals onto the ids and keys of one dimension."""
    totals = star.fact.groupBy(F.col(keys.columns[0]).alias("id")).agg(
        F.count("*").alias("sales"),
        F.sum("sale_quantity").alias("quantity"),
        money_sum().alias("revenue"),
    )
    items = keys.toDF("id", "item_key").withColumn("dimension", F.lit(dimension))
    return items.join(totals, "id", "left")
