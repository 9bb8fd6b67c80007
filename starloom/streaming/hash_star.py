"""Maintain a star schema from a stream, using hash keys instead of sequential surrogate keys.

A hash key depends only on the dimension member's attributes, so fact rows need no lookup join
to get their keys, and existing keys stay stable when members are added.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.keys import content_key
from starloom.functions.measures import zero_if_null
from starloom.operators.frames import (
    SLOT_COLUMN,
    explode_to_slots,
    get_slot_label,
    union_with_slot_index,
)
from starloom.operators.lookup import prefilter_by_keys
from starloom.operators.parallel import run_concurrently
from starloom.operators.staging import stage
from starloom.plans.cleaning import get_dated_sales, get_rejected_rows
from starloom.plans.dimensions import get_distinct_attribute_tuples
from starloom.schemas import DIMENSIONS, MEASURES, RAW_COLUMNS, Dimension
from starloom.sources.warehouse import Draft, Version, Warehouse
from starloom.streaming.sink import publish_batches

KEYED_FACT_TABLE = "keyed_fact_sales"
KEYED_REJECTED_TABLE = "keyed_rejected_sales"
KEYED_DIMENSION_TABLES = {
    dimension: f"keyed_{dimension.table}" for dimension in DIMENSIONS
}

_FACT_KEYS = {dimension: f"{dimension.name}_key" for dimension in DIMENSIONS}


def maintain_star(
    raw: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each batch's new dimension members, dated sales and rejected rows in one version."""
    return publish_batches(
        raw.selectExpr(*RAW_COLUMNS), warehouse, "keyed_star", _write_batch, interval
    )


def get_member_usage(version: Version) -> DataFrame:
    """Return the fact row count and first sale date for every dimension member."""
    members_df = union_with_slot_index(
        version.read(table).select("member_key")
        for table in KEYED_DIMENSION_TABLES.values()
    )
    usage_df = (
        version.read(KEYED_FACT_TABLE)
        .select(explode_to_slots(_FACT_KEYS.values(), "member_key"), "sale_date")
        .groupBy(SLOT_COLUMN, "member_key")
        .agg(F.count("*").alias("sales"), F.min("sale_date").alias("first_sale_date"))
    )
    return members_df.join(usage_df, [SLOT_COLUMN, "member_key"], "left").select(
        get_slot_label(dimension.name for dimension in DIMENSIONS).alias("dimension"),
        "member_key",
        zero_if_null("sales").alias("fact_rows"),
        "first_sale_date",
    )


def _write_batch(draft: Draft, batch: DataFrame, batch_id: int) -> None:
    raw = stage(batch, draft.spark)
    keys = [
        content_key(dim.sources.values()).alias(name)
        for dim, name in _FACT_KEYS.items()
    ]
    run_concurrently(
        draft.spark,
        *(
            partial(_append_new_members, draft, raw, dimension)
            for dimension in DIMENSIONS
        ),
        partial(
            draft.append,
            KEYED_FACT_TABLE,
            get_dated_sales(raw).select(*keys, "sale_date", *MEASURES),
        ),
        partial(draft.append, KEYED_REJECTED_TABLE, get_rejected_rows(raw)),
    )


def _append_new_members(draft: Draft, raw: DataFrame, dimension: Dimension) -> None:
    table = KEYED_DIMENSION_TABLES[dimension]
    key = content_key(dimension.attributes).alias("member_key")
    members_df = get_distinct_attribute_tuples(raw, dimension).select(
        key, *dimension.attributes
    )
    if table in draft.tables:
        existing_df = prefilter_by_keys(
            draft.read(table).select("member_key"), members_df, "member_key"
        )
        members_df = members_df.join(existing_df, "member_key", "left_anti")
    draft.append(table, members_df)
