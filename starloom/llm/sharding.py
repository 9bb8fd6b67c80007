"""Shuffling a corpus into shards with a two-pass external shuffle.

The first pass scatters the records by a seeded hash into buckets that fit a task's memory. The
second puts each bucket through a Fisher-Yates shuffle. Together they give a uniformly random order
of the whole table without sorting it, and the shards are equal stretches of that order. The records
are moved once, and no step leaves the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.expressions import (
    apply_doubling_steps,
    bind_once,
    integer_divide,
    text_or_empty,
)
from starloom.llm.scatter import with_shuffle_key
from starloom.operators.frames import get_unused_column_name
from starloom.operators.numbering import add_running_total
from starloom.sources.files import escape_glob

BUCKET_BYTES = 128 * 2**20
BUCKET_ROWS = 250_000
RECORD_OVERHEAD_BYTES = 16


def estimate_record_size() -> Column:
    """The bytes that a document is reckoned with: those of its text and a fixed overhead."""
    return F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES


def shuffle_into_shards(
    documents: DataFrame,
    shards: int,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add each row's ``shard``, from 0, and its ``slot`` there, gapless from 0.

    The shards' row counts are at most one apart, and reruns with one seed agree. Rows are scattered
    by ``key``, so equal texts and large sources spread like all others. Rows that repeat a key, or
    have a null one, get a slot each; see ``with_draw``.

    Texts stay as they are, be they null, empty or very long, and so do all other columns but an
    earlier shard or slot. An empty table gives no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    rows, size = documents.agg(F.count("*"), F.sum(estimate_record_size())).first()
    buckets = math.ceil(max(shards, rows / BUCKET_ROWS, (size or 0) / bucket_bytes))
    bucket, arrival, places = (
        get_unused_column_name(documents, n) for n in ("bucket", "arrival", "places")
    )

    drawn = with_shuffle_key(documents, arrival, key, seed)
    scattered = drawn.withColumn(bucket, F.pmod(arrival, F.lit(buckets)).cast("int"))
    orders = _assign_bucket_positions(
        scattered.select(F.col(bucket).alias("bucket")), buckets, seed
    )
    arrived = scattered.repartitionById(buckets, bucket).withColumn(
        arrival, F.row_number().over(Window.partitionBy(bucket).orderBy(arrival)) - 1
    )
    # The orders grow with the table, so they are joined bucket by bucket and never broadcast.
    placed = arrived.join(orders.toDF(bucket, places).hint("merge"), bucket)

    place = F.col(places)[F.col(arrival)]
    shard = integer_divide(place * shards, max(rows, 1))
    slot = place - integer_divide(shard * rows + (shards - 1), shards)
    return placed.withColumns({"shard": shard.cast("int"), "slot": slot}).drop(
        bucket, arrival, places
    )


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write a new folder with one subfolder per shard, and return the stored table.

    A shard's files, taken by name, hold its rows in the order of their slots.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(escape_glob(folder))


def fisher_yates_places(draws: Column) -> Column:
    """Where each item ends up if, for t = 0, 1 ..., place t is swapped with place draws[t] <= t.

    Arrays cannot be changed in place, and a copy per swap would cost n². So the items are followed
    instead. Step t seats two: the displaced one at place t (seating t), and item t at draws[t]
    (seating n + t). Whoever is seated stays until a later step u draws that place, and then takes
    seating u. Following these pointers by doubling gives the same order in n log n steps.
    """
    n = F.size(draws)

    def place_of(seating: Column) -> Column:
        return F.when(seating < n, seating).otherwise(draws[seating - n])

    def pointers(by_place: Column) -> Column:
        def with_successor(own: Column, at: Column) -> Column:
            later = F.get(by_place, at + 1)
            moved = F.when(later["place"] == own["place"], later["seating"] - n)
            return F.struct(
                own["seating"], moved.otherwise(own["seating"]).alias("successor")
            )

        return F.sort_array(F.transform(by_place, with_successor))["successor"]

    def jump(successors: Column, _: Column) -> Column:
        return F.transform(successors, lambda seating: successors[seating])

    seatings = F.transform(
        F.sequence(F.lit(0), 2 * n - 1),
        lambda seating: F.struct(
            place_of(seating).alias("place"), seating.alias("seating")
        ),
    )
    last = bind_once(
        bind_once(F.sort_array(seatings), pointers),
        lambda first: apply_doubling_steps(first, jump),
    )
    return F.transform(F.slice(last, n + 1, n), place_of)


def _assign_bucket_positions(
    scattered: DataFrame, buckets: int, seed: int
) -> DataFrame:
    """For each bucket, the places in the whole order that its rows take, by their arrival."""
    counts = scattered.groupBy("bucket").agg(F.count("*").alias("rows"))
    ranges = add_running_total(counts, ["bucket"], "rows", "end", "number")
    draws = F.transform(
        F.sequence(F.lit(0), F.col("rows").cast("int") - 1),
        lambda step: F.pmod(F.xxhash64(F.lit(seed), "bucket", step), step + 1).cast(
            "int"
        ),
    )
    start = F.col("end") - F.col("rows")
    places = F.transform(
        bind_once(draws, fisher_yates_places), lambda place: start + place
    )
    return ranges.repartitionById(buckets, "bucket").select("bucket", places)
