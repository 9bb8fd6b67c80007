"""Completeness, uniqueness and timeliness checks for delivered source files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import fingerprint
from starloom.functions.measures import money_sum_or_zero, zero_if_null
from starloom.operators.fingerprint import multiset_fingerprint
from starloom.operators.lookup import join_lookup_tables
from starloom.operators.staging import stage
from starloom.plans.cleaning import get_dated_sales
from starloom.schemas import SOURCE_COLUMNS
from starloom.sources.csv_records import records_of_texts
from starloom.sources.csv_sales import judge_files, parse_records

_COUNT_MISMATCH_STATUSES = ("short", "over")


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Validate archived files (file_id, file_name, expected_rows, content) without loading them.

    File sizes are skewed, so records are rebalanced across partitions before parsing.
    """
    records = records_of_texts(
        deliveries.selectExpr("file_id AS file", "content AS text")
    )
    parsed = parse_records(
        records.withColumnRenamed("file", "file_id").hint("rebalance")
    )
    return judge_files(
        parsed, deliveries.select("file_id", "file_name", "expected_rows")
    ).select(
        "file_id",
        "file_name",
        "records",
        "bad_records",
        "first_bad_record",
        "reason",
        "column_name",
        "status",
    )


def get_expected_row_counts(manifest: DataFrame) -> DataFrame:
    """Return expected_rows from each file's latest manifest entry, taking the largest on ties."""
    latest = F.max(F.struct("announced_at", "expected_rows"))
    return manifest.groupBy("file_id").agg(
        latest["expected_rows"].alias("expected_rows")
    )


def row_count_report(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare expected and loaded row counts for each file in the manifest or the raw table."""
    expected_counts = get_expected_row_counts(manifest).withColumn(
        "is_announced", F.lit(True)
    )
    files = expected_counts.join(raw.groupBy("file_id").count(), "file_id", "full")
    expected = F.col("expected_rows")
    loaded = zero_if_null("count")
    status = (
        F.when(F.col("is_announced").isNull(), "unannounced")
        .when(expected.isNull(), "no_count")
        .when(loaded == expected, "complete")
        .when(loaded == 0, "missing")
        .when(loaded < expected, "short")
        .otherwise("over")
    )
    return files.select(
        "file_id", expected, loaded.alias("loaded_rows"), status.alias("status")
    )


def duplicate_file_report(raw: DataFrame) -> DataFrame:
    """Report each loaded file's duplicate row count and the earliest file with identical rows.

    Files are grouped by a fingerprint of their rows to avoid pairwise comparison.
    """
    files = stage(_fingerprint_files(raw))
    earliest_file_id = F.min(F.struct("loaded_at", "file_id"))["file_id"]
    originals = files.groupBy("content").agg(earliest_file_id.alias("original_file_id"))
    return join_lookup_tables(files, {"content": originals}).select(
        "file_id",
        "row_count",
        "repeated_rows",
        "original_file_id",
        (F.col("original_file_id") != F.col("file_id")).alias("is_resent"),
    )


def find_files_to_quarantine(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return file_id, raw_rows and ``reason`` for loaded files to exclude from the star schema.

    The reason is 'short' or 'over' if the row count differs from the manifest, or 'resent' if the
    file duplicates an earlier one. An original with no expected count is accepted, but a duplicate
    with none is not: an original with a count mismatch can only be replaced by the first duplicate
    that matches its own expected count.
    """
    report = row_count_report(raw, manifest).select("file_id", "status")
    files = stage(_fingerprint_files(raw).join(report, "file_id"))
    load_order = F.struct("loaded_at", "file_id", "status")
    first = F.min(load_order)
    first_complete = F.min(F.when(F.col("status") == "complete", load_order))
    canonical_file = F.when(
        first["status"].isin(*_COUNT_MISMATCH_STATUSES), first_complete
    ).otherwise(first)
    accepted_files = files.groupBy("content").agg(
        canonical_file["file_id"].alias("file_id")
    )
    reason = F.when(
        F.col("status").isin(*_COUNT_MISMATCH_STATUSES), F.col("status")
    ).otherwise("resent")
    return files.join(accepted_files, "file_id", "left_anti").select(
        "file_id", F.col("row_count").alias("raw_rows"), reason.alias("reason")
    )


def arrival_delay_report(raw: DataFrame) -> DataFrame:
    """Report row counts, revenue and arrival delay in days, by sale month and load month."""
    load_date = F.col("loaded_at").cast("date")
    delay_days = F.datediff(load_date, "sale_date")
    return (
        get_dated_sales(raw.select("sale_date", "loaded_at", "sale_total_price"))
        .groupBy(
            F.trunc("sale_date", "month").alias("sale_month"),
            F.trunc(load_date, "month").alias("load_month"),
        )
        .agg(
            F.count("*").alias("row_count"),
            money_sum_or_zero().alias("revenue"),
            F.min(delay_days).alias("min_delay_days"),
            F.max(delay_days).alias("max_delay_days"),
            F.avg(delay_days).alias("avg_delay_days"),
        )
    )


def _fingerprint_files(raw: DataFrame) -> DataFrame:
    row_fingerprint = fingerprint("row", SOURCE_COLUMNS)
    return (
        raw.withColumns(row_fingerprint)
        .groupBy("file_id", *row_fingerprint)
        .agg(F.count("*").alias("copies"), F.min("loaded_at").alias("loaded_at"))
        .groupBy("file_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            F.min("loaded_at").alias("loaded_at"),
            multiset_fingerprint("row", "copies").alias("content"),
        )
    )
