"""Order-independent fingerprints of groups of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import fingerprint, fingerprint_columns


def multiset_fingerprint(name: str, multiplicity: str = "1") -> Column:
    """Build an aggregate that gives equal digests for equal multisets of row fingerprints.

    Each half of the fingerprint ``name`` is summed exactly. The sums are order-independent, so
    groups of any size are aggregated in parallel without moving all their rows to one task.
    """
    sums_sql = ", ".join(
        f"sum(CAST({column} AS DECIMAL(19,0)) * CAST({multiplicity} AS BIGINT))"
        for column in fingerprint_columns(name)
    )
    return F.expr(f"sha2(concat_ws(',', sum({multiplicity}), {sums_sql}), 256)")


def table_fingerprint(df: DataFrame) -> str:
    """Return a digest of all rows, used to detect replayed batches."""
    fingerprinted_df = df.withColumns(fingerprint("row", df.columns))
    return fingerprinted_df.agg(multiset_fingerprint("row")).first()[0]
