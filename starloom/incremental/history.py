"""Change tracking across loads: customer address history and surrogate id remapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.keys import natural_key
from starloom.functions.text import lower_ascii
from starloom.operators.numbering import add_running_total
from starloom.plans.cleaning import get_dated_sales, parse_sales
from starloom.schemas import Dimension


def address_history(raw_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer country and postal code, keyed by lowercased email.

    Each day uses the most recently loaded address, breaking ties by greatest address. Rows are
    aggregated by day before windowing, so even a hot key such as the walk-in customer contributes
    only one row per day.
    """
    address = F.expr(
        "struct(customer_country AS country, customer_postal_code AS postal_code)"
    )
    email = lower_ascii(F.col("customer_email")).alias("email")
    daily_addresses = (
        get_dated_sales(raw_df)
        .filter("customer_email <> ''")
        .groupBy(email, F.col("sale_date").alias("valid_from"))
        .agg(
            F.max(F.struct("loaded_at", address.alias("address")))["address"].alias(
                "address"
            )
        )
    )
    window = Window.partitionBy("email").orderBy("valid_from")
    address_changes = daily_addresses.withColumn(
        "before", F.lag("address").over(window)
    ).filter("address IS DISTINCT FROM before")
    return address_changes.select(
        "email",
        F.row_number().over(window).alias("version"),
        "address.*",
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def id_remap(raw_df: DataFrame, dimension: Dimension, was_loaded: Column) -> DataFrame:
    """Map each natural key to its old and new surrogate id.

    Old ids come from a refresh of the rows matching ``was_loaded``, and new ids from all rows.
    Both are assigned in key order, so a single sort is enough: the old id is the running count of
    keys present in the earlier refresh.
    """
    old_id = f"old_{dimension.id_column}"
    new_id = f"new_{dimension.id_column}"
    keys = (
        parse_sales(raw_df)
        .groupBy(natural_key(dimension.sources.values()).alias("natural_key"))
        .agg((F.count_if(was_loaded) > 0).cast("int").alias("was_known"))
    )
    numbered = add_running_total(keys, ["natural_key"], "was_known", old_id, new_id)
    old_id_expr = F.when(F.col("was_known") == 1, F.col(old_id))
    return numbered.select("natural_key", old_id_expr.alias(old_id), new_id)
