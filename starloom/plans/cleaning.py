"""Clean raw sales and split them into valid and rejected rows.

Rows are rejected only for a null or malformed sale date. Malformed product dates are set to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import parse_date
from starloom.functions.measures import money_sum
from starloom.functions.text import trim_string_columns
from starloom.schemas import DATE_TEXT_COLUMNS, RAW_COLUMNS


def clean_sales(raw: DataFrame) -> DataFrame:
    """Select the raw columns, trim all strings and append the three parsed date columns."""
    parsed_dates = {
        target: parse_date(source) for source, target in DATE_TEXT_COLUMNS.items()
    }
    return trim_string_columns(raw.selectExpr(*RAW_COLUMNS)).withColumns(parsed_dates)


def parse_sales(raw: DataFrame) -> DataFrame:
    """Trim all strings and replace any date string columns with their parsed dates."""
    parsed_dates = {
        name: parse_date(name) for name in DATE_TEXT_COLUMNS if name in raw.columns
    }
    return trim_string_columns(raw).withColumns(parsed_dates)


def get_dated_sales(raw: DataFrame) -> DataFrame:
    """Return the parsed sales eligible for the fact table: those with a valid sale date."""
    return parse_sales(raw).filter(F.col("sale_date").isNotNull())


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return rows with an invalid sale date, unmodified, with the reason 'null' or 'malformed'."""
    reason = F.when(F.col("sale_date").isNull(), "null").otherwise("malformed")
    rejected_df = raw.filter(parse_date("sale_date").isNull())
    return rejected_df.selectExpr(*RAW_COLUMNS).withColumn("reason", reason)


def compute_file_totals(raw: DataFrame) -> DataFrame:
    """Compute the latest load time, load metrics and measure totals for each file_id."""
    return raw.groupBy("file_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        *(expr.alias(name) for name, expr in _load_metric_exprs().items()),
        F.sum("sale_quantity").alias("sale_quantity"),
        money_sum().alias("sale_total_price"),
    )


def compute_load_metrics(raw: DataFrame) -> DataFrame:
    """Return a single row with counts of raw rows and of missing or malformed dates."""
    return raw.agg(*(expr.alias(name) for name, expr in _load_metric_exprs().items()))


def aggregate_file_metrics(file_totals_df: DataFrame) -> DataFrame:
    """Roll up ``compute_file_totals`` output into load metrics without rescanning the raw rows."""
    return file_totals_df.selectExpr(
        *(f"zeroifnull(sum({name})) AS {name}" for name in _load_metric_exprs())
    )


def _load_metric_exprs() -> dict[str, Column]:
    return {
        "raw_rows": F.count("*"),
        "null_sale_dates": F.count_if(F.col("sale_date").isNull()),
        "invalid_sale_dates": F.count_if(parse_date("sale_date").isNull()),
        "malformed_release_dates": F.count_if(_is_malformed("product_release_date")),
        "malformed_expiry_dates": F.count_if(_is_malformed("product_expiry_date")),
    }


def _is_malformed(date_column: str) -> Column:
    return F.col(date_column).isNotNull() & parse_date(date_column).isNull()
