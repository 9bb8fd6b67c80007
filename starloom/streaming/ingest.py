"""Streaming sales ingestion: CSV loading from a landing directory, and deduplication."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from starloom.functions.keys import fingerprint
from starloom.functions.text import trim_string_columns
from starloom.jobs.raw_load import ACCEPTED_FILES_TABLE, read_deliveries
from starloom.operators.parallel import map_together
from starloom.operators.staging import stage
from starloom.schemas import LOADED_COLUMNS, RAW_TABLE, SOURCE_COLUMNS
from starloom.session import default_settings
from starloom.sources.files import extract_relative_path, small_file_settings
from starloom.sources.landing import file_id
from starloom.sources.warehouse import Draft, Warehouse
from starloom.streaming.arrivals import FileArrivalTracker, PollingQuery
from starloom.streaming.sink import publish_batches

DISTINCT_SALES_TABLE = "distinct_sales"
FILES_PER_BATCH = 1000


def ingest_csv_files(
    landing_dir: str,
    warehouse: Warehouse,
    interval: str | None = None,
    numbered: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append each new file in ``landing_dir`` to the raw table, or quarantine it, exactly once.

    The stream contains only file paths. The batch loader reads the files, so streaming and batch
    loads apply the same rules and both split large files. Files must arrive atomically: upload
    under a name starting with '_' or '.', then rename.
    """
    spark = warehouse.spark
    warehouse.declare(RAW_TABLE, LOADED_COLUMNS)

    def write_batch(draft: Draft, batch_df: DataFrame, batch_id: int) -> None:
        files_df = batch_df.withColumn(
            "within", extract_relative_path(spark, landing_dir, "path")
        )
        loaded_df = _find_matching_loaded_files(draft, files_df)
        if paths := _get_unloaded_paths(files_df, loaded_df):
            tables = read_deliveries(
                spark, landing_dir, numbered=numbered, paths=paths, loaded=loaded_df
            )

            def append_table(table: str) -> None:
                # Every batch reads the accepted files table, so compact it instead of
                # accumulating one directory per batch.
                writes_to_compact = (
                    _count_writes_to_compact(batch_id)
                    if table == ACCEPTED_FILES_TABLE
                    else 0
                )
                draft.append(table, tables[table], writes_to_compact)

            map_together(spark, append_table, tables)

    tracker = FileArrivalTracker(
        spark, landing_dir, f"{warehouse.root}/_streams/csv_lists", files_per_batch
    )
    tracker.poll()
    query = publish_batches(
        tracker.stream(), warehouse, "csv_arrivals", write_batch, interval
    )
    return PollingQuery(query, tracker, interval) if interval else query


def run_csv_ingest(
    landing_dir: str,
    warehouse: Warehouse,
    interval: str | None = None,
    numbered: bool = False,
) -> None:
    """Run ``ingest_csv_files`` until it terminates, with settings tuned for many small files."""
    with default_settings(warehouse.spark, small_file_settings(warehouse.spark)):
        ingest_csv_files(landing_dir, warehouse, interval, numbered).awaitTermination()


def deduplicate_sales_stream(
    raw_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Trim and deduplicate a sales stream, appending the result to ``DISTINCT_SALES_TABLE``.

    Duplicates can arrive arbitrarily late, so there is no watermark. The state store holds a
    16-byte fingerprint per sale rather than the full row.
    """
    key_columns = fingerprint("sale", SOURCE_COLUMNS)
    sales_df = trim_string_columns(raw_df.selectExpr(*SOURCE_COLUMNS)).withColumns(
        key_columns
    )
    # Deduplicate within each Arrow batch first: streaming deduplication has no map-side step, so
    # all duplicates of a row would be shuffled to one task. A salted first stage would also work,
    # but doubles the state and shuffles every wide row twice.
    is_first_in_arrow_batch = F.pandas_udf(
        _is_first_occurrence, BooleanType()
    ).asNondeterministic()
    deduplicated_df = sales_df.where(
        is_first_in_arrow_batch(*key_columns)
    ).dropDuplicates(list(key_columns))

    def write_batch(draft: Draft, batch_df: DataFrame, batch_id: int) -> None:
        draft.append(DISTINCT_SALES_TABLE, batch_df)

    return publish_batches(
        deduplicated_df.drop(*key_columns),
        warehouse,
        "distinct_sales",
        write_batch,
        interval,
    )


def _find_matching_loaded_files(draft: Draft, batch_df: DataFrame) -> DataFrame | None:
    """Return the small set of accepted files that may match a file in the batch by path or ID.

    Earlier loads may have used either ``numbered`` setting, so both IDs of each path are checked.
    """
    if ACCEPTED_FILES_TABLE not in draft.tables:
        return None
    candidate_ids = F.array(
        *(file_id("within", numbered) for numbered in (False, True))
    )
    ids_df = batch_df.select(F.explode(candidate_ids).alias("file_id"))
    return stage(
        draft.read(ACCEPTED_FILES_TABLE).join(
            F.broadcast(ids_df), "file_id", "left_semi"
        )
    )


def _get_unloaded_paths(batch_df: DataFrame, loaded_df: DataFrame | None) -> list[str]:
    """Return the batch's file paths, excluding those already loaded by a full refresh."""
    if loaded_df is not None:
        batch_df = batch_df.join(
            loaded_df.selectExpr("path AS within"), "within", "left_anti"
        )
    return sorted({row.path for row in batch_df.select("path").collect()})


def _count_writes_to_compact(batch_id: int) -> int:
    """Return how many previous writes to compact: the number of trailing 1 bits in ``batch_id``.

    This leaves at most about log2(n) writes after n batches.
    """
    return (batch_id ^ (batch_id + 1)).bit_length() - 1


def _is_first_occurrence(high: pd.Series, low: pd.Series) -> pd.Series:
    return ~pd.DataFrame({"high": high, "low": low}).duplicated()
