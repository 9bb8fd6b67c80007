"""Delete sales loaded from bad files from a published star schema, preserving surrogate ids."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from starloom.incremental.merge import delete
from starloom.incremental.totals import update_store_mart
from starloom.jobs.mart_build import write_marts
from starloom.operators.lookup import join_lookup_tables
from starloom.operators.parallel import run_concurrently
from starloom.operators.staging import stage, temporary_staging
from starloom.schemas import (
    FACT_TABLE,
    LOADED_FILES_TABLE,
    ORIGINS_TABLE,
    REJECTED_TABLE,
    WITHDRAWN_FILES_TABLE,
)
from starloom.sources.warehouse import Version, Warehouse


@temporary_staging()
def withdraw_files(warehouse: Warehouse, files: DataFrame) -> Version:
    """Delete the rows loaded from ``files`` (file_id) from the fact and rejected rows tables.

    Only data files containing those rows are rewritten, and the dimensions are unchanged. The marts
    are rebuilt from the remaining sales and published in the same version. Files that are not loaded
    or are already withdrawn are ignored. Withdrawn files are excluded until the next full refresh.
    """
    draft = warehouse.draft()
    bad_files = draft.read(LOADED_FILES_TABLE).join(files, "file_id", "left_semi")
    if WITHDRAWN_FILES_TABLE in draft.tables:
        bad_files = bad_files.join(
            draft.read(WITHDRAWN_FILES_TABLE), "file_id", "left_anti"
        )
    bad_files = stage(bad_files.select("file_id", "raw_rows"))
    if bad_files.isEmpty():
        return warehouse.current()

    sale_ids = join_lookup_tables(
        draft.read(ORIGINS_TABLE), {"file_id": bad_files}, "left_semi"
    )
    removed_sales = stage(draft.read(FACT_TABLE).join(sale_ids, "sale_id", "left_semi"))
    run_concurrently(
        draft.spark,
        partial(delete, draft, FACT_TABLE, removed_sales, ["sale_id"]),
        partial(delete, draft, REJECTED_TABLE, bad_files, ["file_id"]),
        partial(update_store_mart, draft, removed_sales.limit(0), removed_sales),
        partial(draft.append, WITHDRAWN_FILES_TABLE, bad_files),
    )
    write_marts(draft, draft.star)
    return draft.publish()
