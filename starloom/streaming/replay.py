"""Replay a stored table through a streaming query to backfill its output tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.parallel import map_together
from starloom.operators.staging import create_temp_folder, temporary_staging
from starloom.sources import files

DEFAULT_BATCHES = 3


@temporary_staging()
def replay(
    rows: DataFrame,
    order: str,
    start: Callable[[DataFrame], StreamingQuery],
    batches: int = DEFAULT_BATCHES,
) -> None:
    """Write ``rows`` to a streaming source directory in batches, ordered by the ``order`` column.

    After each batch, ``start`` is called with a stream over that directory and must return a query
    that stops once all available data is processed. Every batch after the first therefore resumes
    from the checkpoint.
    """
    spark = rows.sparkSession
    staging_dir = create_temp_folder(spark, "outbox")
    source_dir = create_temp_folder(spark, "inbox")
    batch_dfs = dict(enumerate(split_by_range(rows, order, batches)))
    map_together(
        spark, lambda i: batch_dfs[i].write.parquet(f"{staging_dir}/{i}"), batch_dfs
    )
    reader = spark.readStream.schema(rows.schema).option("recursiveFileLookup", True)
    for i in batch_dfs:
        files.move(spark, f"{staging_dir}/{i}", f"{source_dir}/{i}")
        start(reader.parquet(files.escape_glob(source_dir))).awaitTermination()


def split_by_range(
    rows: DataFrame, order: str, batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split ``rows`` into contiguous ``order`` ranges of roughly equal size, with nulls first."""
    if batches == 1:
        return [rows]
    quantiles = F.percentile_approx(
        order, [i / batches for i in range(1, batches)], 100
    )
    # Collect the bounds as strings to avoid conversion to Python's local time zone.
    bound_strings = rows.select(quantiles.cast("array<string>")).first()[0] or []
    bounds = [
        F.lit(bound).cast(rows.schema[order].dataType)
        for bound in dict.fromkeys(bound_strings)
    ]
    ranges = zip([None, *bounds], [*bounds, None])
    return [
        rows.filter(_in_range(F.col(order), lower, upper)) for lower, upper in ranges
    ]


def _in_range(value: Column, lower: Column | None, upper: Column | None) -> Column:
    within_upper = F.lit(True) if upper is None else value <= upper
    return (
        value.isNull() | within_upper
        if lower is None
        else (value > lower) & within_upper
    )
