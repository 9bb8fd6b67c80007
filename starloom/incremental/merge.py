"""Copy-on-write upserts into warehouse tables. Only files containing a changed key are rewritten.

Key matching is null-safe. The input changes are read more than once, so stage them first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import join_null_safe
from starloom.operators.parallel import map_together
from starloom.sources.warehouse import Draft, Version, Warehouse
from starloom.star import StarSchema


def copy_star(warehouse: Warehouse, star: StarSchema, tables: Iterable[str]) -> Version:
    """Initialise a warehouse with tables copied from a star schema, leaving the source intact."""
    draft = warehouse.draft()
    map_together(
        draft.spark, lambda table: draft.replace(table, star.table(table)), tables
    )
    return draft.publish()


def upsert(draft: Draft, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
    """Replace existing rows that match ``rows`` on ``keys``, and insert the rest."""
    _merge(
        draft,
        table,
        rows,
        keys,
        lambda target_df: join_null_safe(
            target_df, rows, keys, "left_anti"
        ).unionByName(rows),
    )


def delete(draft: Draft, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
    """Delete existing rows that match ``rows`` on ``keys``."""
    _merge(
        draft, table, rows, keys, lambda df: join_null_safe(df, rows, keys, "left_anti")
    )


def upsert_totals(
    draft: Draft,
    table: str,
    deltas: DataFrame,
    keys: Sequence[str],
    finalize: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> None:
    """Add the non-key columns of ``deltas`` to the existing totals for each key.

    ``finalize`` converts the new totals into output rows, for example by deriving averages. Rows
    are range-partitioned by key, so deltas covering few values of the first key rewrite few files.
    """
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in deltas.dtypes
        if name not in keys
    ]

    def apply_deltas(target_df: DataFrame) -> DataFrame:
        combined_df = (
            target_df.select(*deltas.columns).union(deltas).repartitionByRange(*keys)
        )
        return finalize(combined_df.groupBy(*keys).agg(*sums))

    _merge(draft, table, deltas, keys, apply_deltas)


def _merge(
    draft: Draft,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the files containing a key from ``changes``, applying ``merge_fn`` to their rows."""
    if table not in draft.tables:
        draft.replace(table, merge_fn(changes.limit(0)))
        return
    paths = draft.data_files(table)
    affected = (
        set(paths)
        if len(paths) <= 1
        else _find_files_with_keys(draft.read(table), changes, keys)
    )
    target_df = draft.read(table, [paths[name] for name in affected])
    draft.rewrite(
        table,
        merge_fn(target_df),
        [paths[name] for name in sorted(paths.keys() - affected)],
    )


def _find_files_with_keys(
    target_df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> set[str]:
    """Return the names of the files containing a key from ``changes``.

    Only key columns are read, and Parquet predicate pushdown skips data outside the changed range.
    """
    first_key = F.col(keys[0])
    min_key, max_key = changes.agg(F.min(first_key), F.max(first_key)).first()
    candidates = target_df.filter(
        first_key.isNull() | first_key.between(min_key, max_key)
    )
    keys_with_file = candidates.select(
        *keys, F.col("_metadata.file_name").alias("file")
    )
    matches = join_null_safe(keys_with_file, changes, keys, "left_semi")
    return {row.file for row in matches.select("file").distinct().collect()}
