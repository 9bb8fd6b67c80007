"""Load staged rows into the fact table as new sales or corrections.

Staged rows have the fact table's columns, with wider measure types, plus ``staged_at``. Each batch
is published atomically and recorded under an id (by default a fingerprint of its rows), so
replaying it is a no-op.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.incremental.merge import upsert
from starloom.incremental.totals import update_store_mart
from starloom.operators.fingerprint import table_fingerprint
from starloom.operators.lookup import join_lookup_tables
from starloom.operators.numbering import largest_id, add_row_index
from starloom.operators.parallel import run_concurrently
from starloom.operators.staging import stage, temporary_staging
from starloom.schemas import (
    FACT_COLUMNS,
    FACT_TABLE,
    FOREIGN_KEYS,
    MEASURES,
    conform_to_schema,
)
from starloom.sources.warehouse import Draft, Warehouse
from starloom.star import StarSchema

APPEND_LOG = "fact_append_log"
REJECTED_ROWS = "refused_fact_rows"
CHANGE_LOG = "fact_change_log"
IGNORED_CORRECTIONS = "ignored_corrections"
CORRECTIONS_TABLE = "fact_statements"

APPEND_LOAD_PREFIX = "append/"
CORRECTION_LOAD_PREFIX = "corrections/"


@temporary_staging()
def append_staged(
    warehouse: Warehouse, staged: DataFrame, batch_id: str | None = None
) -> None:
    """Append rows that satisfy the fact table's constraints and quarantine the rest.

    ``APPEND_LOG`` records every input row with its outcome and stored sale id.
    """
    draft = warehouse.draft()
    load_id = APPEND_LOAD_PREFIX + (batch_id or table_fingerprint(staged))
    if draft.has_load(load_id):
        return
    outcomes = validate_staged_rows(staged.select(*FACT_COLUMNS), draft.star)
    valid_df = outcomes.filter("outcome = 'appended'").withColumn(
        "sale_id", F.col("stored_sale_id")
    )
    sales_df = conform_to_schema(valid_df, FACT_COLUMNS)
    run_concurrently(
        draft.spark,
        partial(draft.append, FACT_TABLE, sales_df),
        partial(update_store_mart, draft, sales_df),
        partial(draft.append, REJECTED_ROWS, outcomes.filter("outcome <> 'appended'")),
        partial(draft.append, APPEND_LOG, outcomes),
    )
    draft.publish(load_id)


def validate_staged_rows(staged: DataFrame, star: StarSchema) -> DataFrame:
    """Validate staged rows, adding ``outcome`` and, for valid rows, ``stored_sale_id``.

    The outcome is the first match among 'duplicate_key' (the id already exists or repeats in the
    batch), 'unknown_member', 'out_of_range' and 'appended'. Nulls do not violate any constraint.
    Valid rows without an id get consecutive ids above the largest existing or staged id.
    """
    staged_ids = staged.select("sale_id").dropna()
    existing_ids = star.fact.select("sale_id")
    id_counts = stage(staged_ids.groupBy("sale_id").count())
    duplicate_ids = id_counts.filter("count > 1").select("sale_id")
    conflicts = (
        existing_ids.join(id_counts, "sale_id", "left_semi")
        .union(duplicate_ids)
        .distinct()
    )

    dimensions = {key: star.table(table) for key, table in FOREIGN_KEYS.items()}
    tables = {"sale_id": stage(conflicts), **dimensions}
    lookups = {
        key: table.selectExpr(key, f"true AS found_{key}")
        for key, table in tables.items()
    }
    is_orphan = " OR ".join(
        f"({key} IS NOT NULL AND found_{key} IS NULL)" for key in FOREIGN_KEYS
    )
    outcome = (
        F.when(F.col("found_sale_id"), "duplicate_key")
        .when(F.expr(is_orphan), "unknown_member")
        .when(_is_out_of_range(), "out_of_range")
        .otherwise("appended")
        .alias("outcome")
    )
    validated_df, max_id = run_concurrently(
        staged.sparkSession,
        lambda: stage(
            join_lookup_tables(staged, lookups, "left").select(*FACT_COLUMNS, outcome)
        ),
        lambda: largest_id(existing_ids.union(staged_ids), "sale_id"),
    )

    is_appended = F.col("outcome") == "appended"
    needs_id = is_appended & F.col("sale_id").isNull()
    numbered_df = add_row_index(validated_df.filter(needs_id), "stored_sale_id", max_id)
    provided_id = F.when(is_appended, F.col("sale_id"))
    return (
        validated_df.filter(~needs_id)
        .withColumn("stored_sale_id", provided_id)
        .unionByName(numbered_df)
    )


@temporary_staging()
def apply_corrections(
    warehouse: Warehouse, staged: DataFrame, batch_id: str | None = None
) -> None:
    """Upsert corrections into the fact table by sale_id, without validating foreign keys.

    Rows with a null id or out-of-range measure are quarantined. ``CHANGE_LOG`` records the old and
    new values of each changed sale. The store mart, if present, is updated in the same version.

    ``CORRECTIONS_TABLE`` stores the latest correction per sale, and new rows are compared with it.
    The final fact table is therefore independent of batching, ordering and duplicate delivery.
    """
    draft = warehouse.draft()
    load_id = CORRECTION_LOAD_PREFIX + (batch_id or table_fingerprint(staged))
    if draft.has_load(load_id):
        return
    reason = F.when(F.col("sale_id").isNull(), "no_id").when(
        _is_out_of_range(), "out_of_range"
    )
    validated_df = staged.withColumn("reason", reason)
    corrections = stage(
        _resolve_corrections(draft, validated_df.filter("reason IS NULL"))
    )
    changes = stage(detect_fact_changes(draft.read(FACT_TABLE), corrections))
    replaced_df = changes.filter("change = 'updated'").select("old.*")
    run_concurrently(
        draft.spark,
        partial(
            upsert, draft, FACT_TABLE, changes.select("sale_id", "new.*"), ["sale_id"]
        ),
        partial(upsert, draft, CORRECTIONS_TABLE, corrections, ["sale_id"]),
        partial(
            draft.append, CHANGE_LOG, changes.withColumn("version", F.lit(draft.number))
        ),
        partial(
            draft.append, IGNORED_CORRECTIONS, validated_df.filter("reason IS NOT NULL")
        ),
        partial(update_store_mart, draft, changes.select("new.*"), replaced_df),
    )
    draft.publish(load_id)


def get_latest_corrections(staged: DataFrame) -> DataFrame:
    """Return the latest staged row per sale_id, breaking ties by greatest column values."""
    latest = F.max(F.struct("staged_at", *FOREIGN_KEYS, *MEASURES)).alias("latest")
    return staged.groupBy("sale_id").agg(latest).select("sale_id", "latest.*")


def detect_fact_changes(fact_df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return sale_id, ``new``, ``old`` and ``change`` for corrections that alter the fact table."""
    values = F.struct(*FOREIGN_KEYS, *MEASURES)
    # Semi-join first: an outer join would shuffle the whole fact table, even for few corrections.
    matched_df = fact_df.join(corrections, "sale_id", "left_semi")
    return (
        corrections.select("sale_id", values.alias("new"))
        .join(matched_df.select("sale_id", values.alias("old")), "sale_id", "left")
        .filter("new IS DISTINCT FROM old")
        .withColumn(
            "change", F.when(F.col("old").isNull(), "inserted").otherwise("updated")
        )
    )


def _resolve_corrections(draft: Draft, staged: DataFrame) -> DataFrame:
    """Return the latest new or stored correction per staged sale, cast to the fact schema."""
    incoming_df = conform_to_schema(
        staged, {**FACT_COLUMNS, "staged_at": "timestamp_ntz"}
    )
    if CORRECTIONS_TABLE not in draft.tables:
        return get_latest_corrections(incoming_df)
    existing_df = draft.read(CORRECTIONS_TABLE).join(
        incoming_df, "sale_id", "left_semi"
    )
    return get_latest_corrections(incoming_df.unionByName(existing_df))


def _is_out_of_range() -> Column:
    """Check whether any measure, rounded half away from zero, overflows its fact column type."""
    return F.expr(
        " OR ".join(
            f"({name} IS NOT NULL AND try_cast({name} AS {dtype}) IS NULL)"
            for name, dtype in MEASURES.items()
        )
    )
