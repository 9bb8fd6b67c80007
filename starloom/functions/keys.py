"""Hash keys computed from row content.

Source system ids vary between files, so a dimension member is identified only by its attributes.
In string hash inputs, decimals are formatted at full scale and dates as yyyy-MM-dd.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import quoted

# Delimiter and null placeholder used in the natural key's hash input.
KEY_SEPARATOR = "||"
NULL_MARKER = "<NULL>"


def natural_key(columns: Iterable[str]) -> Column:
    """Return the hex SHA-256 of the values joined with '||', using '<NULL>' for nulls.

    Dense surrogate ids are assigned in this key's order. Values are not escaped, so ('a||b', 'c')
    and ('a', 'b||c') collide, as do null and the literal string '<NULL>'.
    """
    values = ", ".join(
        f"coalesce({_cast_to_string_sql(name)}, '{NULL_MARKER}')" for name in columns
    )
    return F.expr(f"sha2(concat_ws('{KEY_SEPARATOR}', {values}), 256)")


def content_key(columns: Iterable[str]) -> Column:
    """Return the hex SHA-256 of an unambiguous, length-prefixed encoding of the values.

    Each value is encoded as its UTF-8 byte length, ':' and its string form, and null as '-'.
    For example, ('ab', null, '') is encoded as '2:ab-0:'.
    """
    # concat_ws skips the length and string form of a null, and copies each value only once.
    values = ", ".join(
        f"CAST(octet_length({expr}) AS STRING), IF({expr} IS NULL, '-', ':'), {expr}"
        for expr in map(_cast_to_string_sql, columns)
    )
    return F.expr(f"sha2(concat_ws('', {values}), 256)")


def fingerprint(name: str, columns: Iterable[str]) -> dict[str, Column]:
    """Return a 128-bit hash of the values as two bigints named by ``fingerprint_columns(name)``.

    This is much cheaper than the SHA-256 keys because it builds no strings, and bigints are the
    fastest to sort and join. The collision probability across a trillion distinct tuples is about
    1 in 10**15. The hash is not cryptographically secure.
    """
    values = [quoted(column) for column in columns]
    # xxhash64 skips nulls, so null flags are needed to distinguish (null, 'a') from ('a', null).
    with_null_flags = [*(f"{value} IS NULL" for value in values), *values]
    hashes = (
        F.expr(f"xxhash64({', '.join(inputs)})") for inputs in (with_null_flags, values)
    )
    return dict(zip(fingerprint_columns(name), hashes))


def fingerprint_columns(name: str) -> tuple[str, str]:
    """Return the column names for a fingerprint's high and low 64 bits."""
    return f"{name}_high", f"{name}_low"


def _cast_to_string_sql(name: str) -> str:
    return f"CAST({quoted(name)} AS STRING)"
