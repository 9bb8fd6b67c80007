"""Incremental loads of raw sales into a stored star schema, preserving existing surrogate ids."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.incremental.totals import update_store_mart
from starloom.operators.frames import union_all
from starloom.operators.lookup import join_lookup_tables, prefilter_by_keys
from starloom.operators.numbering import largest_id, add_row_index
from starloom.operators.parallel import map_together, run_concurrently
from starloom.operators.staging import stage, temporary_staging
from starloom.plans import dimensions
from starloom.plans.cleaning import compute_file_totals, get_rejected_rows
from starloom.plans.fact import resolve_sales
from starloom.schemas import (
    DATE_TABLE,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_TABLE,
    QUARANTINED_FILES_TABLE,
    LOADED_FILES_TABLE,
    ORIGINS_TABLE,
    REJECTED_TABLE,
    Dimension,
    conform_to_schema,
)
from starloom.sources.warehouse import Draft, Version, Warehouse


@temporary_staging()
def merge_members(warehouse: Warehouse, raw: DataFrame) -> Version:
    """Insert the members of ``raw`` that are missing from the five stored dimensions."""
    draft = warehouse.draft()

    def merge_dimension(dimension: Dimension) -> None:
        variants = dimensions.find_member_variants(raw, dimension)
        existing_keys = _read_existing_keys(draft, variants, dimension)
        _add_members(
            draft,
            variants.join(existing_keys, dimension.key_column, "left_anti"),
            dimension,
        )

    map_together(draft.spark, merge_dimension, DIMENSIONS)
    return draft.publish()


@temporary_staging()
def load_sales(warehouse: Warehouse, raw: DataFrame) -> Version:
    """Load the members, dates and sales from the files in ``raw`` that are not yet loaded.

    The list of loaded files is published with their rows, so reruns are idempotent. Files
    quarantined by the last refresh are skipped.
    """
    draft = warehouse.draft()
    file_tables = [
        table
        for table in (LOADED_FILES_TABLE, QUARANTINED_FILES_TABLE)
        if table in draft.tables
    ]
    if file_tables:
        processed_files = union_all(
            draft.read(table).select("file_id") for table in file_tables
        )
        raw = stage(join_lookup_tables(raw, {"file_id": processed_files}, "left_anti"))
        if raw.isEmpty():
            return warehouse.current()
    run_concurrently(
        draft.spark,
        partial(append_sales, draft, raw),
        partial(draft.append, REJECTED_TABLE, get_rejected_rows(raw)),
        partial(draft.append, LOADED_FILES_TABLE, compute_file_totals(raw)),
    )
    return draft.publish()


def append_sales(draft: Draft, raw: DataFrame) -> None:
    """Append the new members and dates in ``raw``, then its dated sales with new sale ids."""
    id_lookups, date_dim, max_sale_id = run_concurrently(
        draft.spark,
        partial(
            map_together,
            draft.spark,
            partial(_resolve_surrogate_ids, draft, raw),
            DIMENSIONS,
        ),
        partial(_add_dates, draft, raw),
        partial(largest_id, draft.read(FACT_TABLE), "sale_id"),
    )
    resolved = resolve_sales(raw, id_lookups, date_dim, "file_id")
    sales = add_row_index(resolved, "sale_id", max_sale_id)
    run_concurrently(
        draft.spark,
        partial(draft.append, FACT_TABLE, conform_to_schema(sales, FACT_COLUMNS)),
        partial(draft.append, ORIGINS_TABLE, sales.select("sale_id", "file_id")),
        partial(update_store_mart, draft, sales),
    )


def get_key_index(draft: Draft, dimension: Dimension) -> DataFrame:
    """Return the surrogate id and natural key of each member that new sales may reference.

    The index is built once after a full refresh and is append-only from then on, so a load does
    not have to read or hash the attributes of existing members.
    """
    if dimension.key_table not in draft.tables:
        members = draft.read(dimension.table)
        draft.replace(
            dimension.key_table, dimensions.get_member_keys(members, dimension)
        )
    return draft.read(dimension.key_table)


def _resolve_surrogate_ids(
    draft: Draft, raw: DataFrame, dimension: Dimension
) -> DataFrame:
    """Map each variant to the smallest existing id for its key, adding a member if there is none."""
    key_column = dimension.key_column
    id_column = dimension.id_column
    variants = dimensions.find_member_variants(raw, dimension)
    existing_keys = _read_existing_keys(draft, variants, dimension)
    min_ids = existing_keys.groupBy(key_column).agg(F.min(id_column).alias(id_column))
    joined = stage(variants.join(min_ids, key_column, "left"))
    new_members = _add_members(
        draft, joined.filter(F.col(id_column).isNull()), dimension
    )
    matched = joined.dropna(subset=id_column)
    return matched.select(
        id_column, *dimensions.variant_columns(dimension)
    ).unionByName(dimensions.map_variants_to_ids(new_members, dimension))


def _read_existing_keys(
    draft: Draft, variants: DataFrame, dimension: Dimension
) -> DataFrame:
    """Read the key index, prefiltered by ``variants``. Unmatched keys may still be included."""
    return prefilter_by_keys(
        get_key_index(draft, dimension), variants, dimension.key_column
    )


def _add_members(
    draft: Draft, new_variants: DataFrame, dimension: Dimension
) -> DataFrame:
    """Assign ids above the current maximum to the new natural keys and append the members."""
    max_id = largest_id(draft.read(dimension.table), dimension.id_column)
    members = dimensions.assign_member_ids(new_variants, dimension, max_id)
    run_concurrently(
        draft.spark,
        partial(
            draft.append, dimension.table, conform_to_schema(members, dimension.columns)
        ),
        partial(
            draft.append,
            dimension.key_table,
            dimensions.get_member_keys(members, dimension),
        ),
    )
    return members


def _add_dates(draft: Draft, raw: DataFrame) -> DataFrame:
    """Append new sale dates and return the full date dimension."""
    date_dim = draft.read(DATE_TABLE)
    new_dates = dimensions.get_distinct_sale_dates(raw).join(
        date_dim, "full_date", "left_anti"
    )
    draft.append(
        DATE_TABLE,
        dimensions.assign_date_ids(new_dates, largest_id(date_dim, "date_id")),
    )
    return draft.read(DATE_TABLE)
