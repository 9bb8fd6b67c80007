"""String trimming and case folding."""

from __future__ import annotations

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_WHITESPACE_CHARS = " \t\r\n\N{NO-BREAK SPACE}"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim spaces (U+0020 only) from every string column. Blank strings become ''."""
    return df.selectExpr(
        *(
            (
                f"trim({quoted(name)}) AS {quoted(name)}"
                if dtype == "string"
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs, line breaks and non-breaking spaces."""
    return F.btrim(text, F.lit(_WHITESPACE_CHARS))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii(text), F.lower(text)).otherwise(translated)


def fold_text(text: Column) -> Column:
    """Trim, lowercase and NFC-normalise the text, returning null if the result is empty.

    Spark has no Unicode normalisation, so a pandas UDF is used, for non-ASCII values only.
    """
    stripped = F.nullif(strip_whitespace(text), F.lit(""))
    normalize_udf = F.pandas_udf(_lower_and_normalize, StringType())
    return F.coalesce(
        normalize_udf(F.when(~is_ascii(text), stripped)), fold_ascii(text)
    )


def fold_ascii(text: Column) -> Column:
    """Normalise text known to be ASCII like ``fold_text``, but without a Python UDF."""
    return F.lower(F.nullif(strip_whitespace(text), F.lit("")))


def is_ascii(text: Column) -> Column:
    """Check whether the text contains only ASCII (single-byte) characters."""
    return F.length(text) == F.octet_length(text)


def _lower_and_normalize(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda text: unicodedata.normalize("NFC", text.lower()), na_action="ignore"
    )
