"""Global row numbers and running totals without a single-partition window.

The table is range-sorted and staged with each row's partition id ("block") and position within
that block. Per-block aggregates then give each block's starting offset. Staging pins the
sampled range boundaries, so row numbers are stable across task retries.
"""

from __future__ import annotations

import decimal
import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.staging import stage

_BLOCK_ID_COLUMN = "_block"
_BLOCK_POSITION_COLUMN = "_place"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_MAX_ROWS_PER_BLOCK = 2**33
_MAX_DECIMAL_PRECISION = 38


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str, after: int = 0
) -> DataFrame:
    """Add the row number column ``name``, ordered by ``order`` and starting at ``after + 1``.

    ``order`` should end in a unique column. The tiebreaker makes the numbering deterministic and
    lets the sort split a run of equal values across partitions.
    """
    return add_row_index(rows.orderBy(*order), name, after)


def number_staged(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Stage ``rows`` before numbering them, so an upstream join or aggregation runs only once.

    A range sort reads its input twice: once to sample the boundaries and once to shuffle the rows.
    """
    return number_rows(stage(rows), order, name)


def add_row_index(rows: DataFrame, name: str, after: int = 0) -> DataFrame:
    """Number the rows consecutively in their current order, without a shuffle."""
    blocks_df = _stage_blocks(rows)
    offset = _compute_block_offsets(blocks_df, {name: F.count("*")})[name]
    return blocks_df.withColumn(
        name, offset + F.col(_BLOCK_POSITION_COLUMN) + (after + 1)
    ).drop(_BLOCK_ID_COLUMN, _BLOCK_POSITION_COLUMN)


def largest_id(rows: DataFrame, column: str) -> int:
    """Return the maximum id in ``column``, or 0 if there is none. New ids start after it."""
    return rows.agg(F.max(column)).first()[0] or 0


def get_top_n_rows(
    rows: DataFrame, order: Sequence[Column | str], n: int, name: str
) -> DataFrame:
    """Return the top ``n`` rows by ``order``, numbered from 1, without a global sort.

    Each task keeps only its local top ``n`` rows, and the results are merged.
    """
    top_df = rows.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return top_df.withColumn(name, (F.monotonically_increasing_id() + 1).cast("int"))


def add_running_total(
    rows: DataFrame,
    order: Sequence[Column | str],
    value_column: str,
    total_column: str,
    row_number_column: str,
) -> DataFrame:
    """Add an inclusive running total of ``value_column`` and a 1-based row number.

    ``value_column`` must contain non-null integers or decimals.
    """
    blocks_df = _stage_blocks(rows.orderBy(*order))
    offsets = _compute_block_offsets(
        blocks_df, {row_number_column: F.count("*"), total_column: F.sum(value_column)}
    )
    running_window = (
        Window.partitionBy(_BLOCK_ID_COLUMN)
        .orderBy(_BLOCK_POSITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocks_df.withColumns(
        {
            row_number_column: offsets[row_number_column]
            + F.col(_BLOCK_POSITION_COLUMN)
            + 1,
            total_column: offsets[total_column]
            + F.sum(value_column).over(running_window),
        }
    ).drop(_BLOCK_ID_COLUMN, _BLOCK_POSITION_COLUMN)


def _stage_blocks(rows: DataFrame) -> DataFrame:
    position = F.monotonically_increasing_id() % _MAX_ROWS_PER_BLOCK
    return stage(
        rows.withColumns(
            {_BLOCK_ID_COLUMN: F.spark_partition_id(), _BLOCK_POSITION_COLUMN: position}
        )
    )


def _compute_block_offsets(
    blocks_df: DataFrame, aggregates: Mapping[str, Column]
) -> dict[str, Column]:
    """Sum each aggregate over all blocks preceding a row's block. No file spans multiple blocks."""
    if len(blocks_df.inputFiles()) == 1:
        return dict.fromkeys(aggregates, F.lit(0))
    totals_df = blocks_df.groupBy(_BLOCK_ID_COLUMN).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    totals_by_block = {row[_BLOCK_ID_COLUMN]: row for row in totals_df.collect()}
    preceding_totals = [
        totals_by_block.get(block_id)
        for block_id in range(max(totals_by_block, default=0))
    ]
    offsets = {}
    for name in aggregates:
        with decimal.localcontext(prec=_MAX_DECIMAL_PRECISION):
            prefix_sums = itertools.accumulate(
                (row[name] if row else 0 for row in preceding_totals), initial=0
            )
            offsets_csv = ",".join(map(str, prefix_sums))
        # One string literal, constant-folded into an array, keeps the plan small with many partitions.
        element_type = totals_df.schema[name].dataType.simpleString()
        offsets[name] = F.split(F.lit(offsets_csv), ",").cast(f"array<{element_type}>")[
            F.col(_BLOCK_ID_COLUMN)
        ]
    return offsets
