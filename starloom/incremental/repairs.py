"""Recover sales missing from the marts due to orphan foreign keys or quarantine."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import parse_date
from starloom.functions.measures import money_sum_or_zero
from starloom.functions.text import strip_whitespace
from starloom.incremental.star_load import append_sales, get_key_index
from starloom.incremental.totals import rerank_stores
from starloom.operators.frames import union_all
from starloom.operators.lookup import join_lookup_tables
from starloom.operators.parallel import run_concurrently
from starloom.operators.staging import stage, temporary_staging
from starloom.schemas import (
    DIMENSIONS,
    FACT_TABLE,
    LOADED_FILES_TABLE,
    REJECTED_TABLE,
    Dimension,
    conform_to_schema,
)
from starloom.sources.warehouse import Draft, Version, Warehouse

INFERRED_MEMBERS = "inferred_members"
UNKNOWN_DATES = "unknown_dates"
RECOVERED_SALES = "recovered_sales"

# Maximum days a recovered sale's date may precede (late) or follow (early) its file's arrival.
MAX_DAYS_LATE = 3650
MAX_DAYS_EARLY = 90

# Regex replacements that convert unambiguous formats to M/d/yyyy: ISO dates and dates with a
# trailing time. Formats like 8.12.2024 are excluded because the day and month are ambiguous.
_DATE_REWRITES = {
    r"\A(\d{4})-(\d\d)-(\d\d)\z": "$2/$3/$1",
    r"\A(\d\d?/\d\d?/\d{4}) \d\d?:\d\d(:\d\d)?\z": "$1",
}
_TWO_DIGIT_YEAR_PATTERN = r"\A(\d\d?/\d\d?/)(\d\d)\z"


@temporary_staging()
def add_missing_members(warehouse: Warehouse) -> Version:
    """Insert an inferred member with all-null attributes for each orphan id in the fact table.

    Its sales are then included in the marts, and later loads never assign its id to another member
    or a new sale. ``INFERRED_MEMBERS`` lists the new members and their sales for manual backfill.
    Dates cannot be inferred, so orphan date ids are only recorded in ``UNKNOWN_DATES``.
    """
    draft = warehouse.draft()
    _, *inferred_members = run_concurrently(
        draft.spark,
        lambda: draft.replace(UNKNOWN_DATES, _find_orphan_ids(draft, "date")),
        *(partial(_add_inferred_members, draft, dimension) for dimension in DIMENSIONS),
    )
    draft.append(INFERRED_MEMBERS, union_all(inferred_members))
    rerank_stores(draft)
    return draft.publish()


@temporary_staging()
def recover_rejected(warehouse: Warehouse) -> Version:
    """Move quarantined rows into the star schema if their dates parse after normalisation.

    They are removed from quarantine in the same version, so reruns are idempotent.
    ``RECOVERED_SALES`` stores the original rows with their parsed ``full_date``. Two-digit years
    resolve to the year nearest the file's arrival. Rows dated too far from it stay quarantined.
    """
    draft = warehouse.draft()
    rejected_df = draft.read(REJECTED_TABLE)
    arrivals = draft.read(LOADED_FILES_TABLE).selectExpr(
        "file_id", "to_date(loaded_at) AS arrival"
    )
    delay = F.datediff("arrival", parse_date("rewritten"))
    valid_date = F.when(
        delay.between(-MAX_DAYS_EARLY, MAX_DAYS_LATE), parse_date("rewritten")
    )
    parsed_df = stage(
        join_lookup_tables(rejected_df, {"file_id": arrivals}, "left")
        .withColumn("rewritten", _normalize_date_text())
        .withColumn("full_date", valid_date)
    )
    recovered_df = parsed_df.filter("full_date IS NOT NULL").drop("reason", "arrival")
    remaining_df = parsed_df.filter("full_date IS NULL").select(*rejected_df.columns)
    run_concurrently(
        draft.spark,
        partial(
            append_sales,
            draft,
            recovered_df.withColumn("sale_date", F.col("rewritten")),
        ),
        partial(draft.append, RECOVERED_SALES, recovered_df.drop("rewritten")),
        partial(draft.replace, REJECTED_TABLE, remaining_df),
    )
    return draft.publish()


def _normalize_date_text() -> Column:
    text = strip_whitespace("sale_date")
    month_and_day, short_year = (
        F.regexp_extract(text, _TWO_DIGIT_YEAR_PATTERN, group) for group in (1, 2)
    )
    min_year = F.year("arrival") - 50
    year = min_year + F.pmod(short_year.try_cast("int") - min_year, F.lit(100))
    for pattern, replacement in _DATE_REWRITES.items():
        text = F.regexp_replace(text, pattern, replacement)
    return F.coalesce(F.concat(month_and_day, year.cast("string")), text)


def _find_orphan_ids(draft: Draft, dimension: str) -> DataFrame:
    member_ids = draft.star.members(dimension).toDF("member_id")
    return (
        draft.read(FACT_TABLE)
        .groupBy(F.col(f"{dimension}_id").alias("member_id"))
        .agg(F.count("*").alias("fact_rows"), money_sum_or_zero().alias("revenue"))
        .dropna(subset="member_id")
        .join(member_ids, "member_id", "left_anti")
        .select(F.lit(dimension).alias("dimension"), "*")
    )


def _add_inferred_members(draft: Draft, dimension: Dimension) -> DataFrame:
    # Build the key index first so a sale with all-null attributes cannot match an inferred member.
    get_key_index(draft, dimension)
    orphans_df = stage(_find_orphan_ids(draft, dimension.name))
    orphan_ids = orphans_df.withColumnRenamed("member_id", dimension.id_column)
    inferred_df = orphan_ids.withColumns(
        dict.fromkeys(dimension.attributes, F.lit(None))
    )
    draft.append(dimension.table, conform_to_schema(inferred_df, dimension.columns))
    return orphans_df
