"""Build dimensions with one member per natural key and surrogate ids assigned in key order.

Members repeat across sales, so raw rows are first deduplicated into *variants*: the distinct raw
value combinations of a dimension's columns. A frequent member is then shuffled once per task,
and strings are trimmed, parsed and hashed once per variant instead of once per sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import calendar_attributes, parse_date
from starloom.functions.keys import fingerprint, fingerprint_columns, natural_key
from starloom.operators.lookup import MATCHING_ROWS, estimate_size_bytes
from starloom.operators.numbering import add_row_index, number_rows
from starloom.plans.cleaning import parse_sales
from starloom.schemas import DATE_COLUMNS, DIMENSIONS, Dimension, conform_to_schema
from starloom.session import get_shuffle_partitions

_BYTES_PER_RANGE = 8 * 2**20


def with_natural_keys(parsed_df: DataFrame) -> DataFrame:
    """Add the natural keys of the five dimensions to parsed sales."""
    return parsed_df.withColumns(
        {
            dimension.key_column: natural_key(dimension.sources.values())
            for dimension in DIMENSIONS
        }
    )


def get_member_keys(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the surrogate id and natural key of each row in a dimension table."""
    key = natural_key(dimension.attributes).alias(dimension.key_column)
    return members_df.select(dimension.id_column, key)


def get_distinct_attribute_tuples(raw: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the dimension's distinct attribute tuples, each with its ``raw_rows`` count."""
    parsed_df = parse_sales(raw.selectExpr(*dimension.sources.values())).toDF(
        *dimension.attributes
    )
    return parsed_df.groupBy(*dimension.attributes).agg(F.count("*").alias("raw_rows"))


def variant_fingerprint(dimension: Dimension) -> dict[str, Column]:
    """Return the fingerprint columns used to join an unmodified raw row to its variant."""
    return fingerprint(dimension.name, dimension.sources.values())


def variant_columns(dimension: Dimension) -> tuple[str, ...]:
    """Return the fingerprint and row count column names needed to resolve sales to members."""
    return *fingerprint_columns(dimension.name), MATCHING_ROWS


def find_member_variants(raw: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per variant with its ``variant_columns``, attributes and natural key."""
    sources = dimension.sources
    variants_df = raw.groupBy(*sources.values()).agg(F.count("*").alias(MATCHING_ROWS))
    return (
        parse_sales(variants_df.withColumns(variant_fingerprint(dimension)))
        .withColumnsRenamed(
            {source: attribute for attribute, source in sources.items()}
        )
        .withColumn(dimension.key_column, natural_key(dimension.attributes))
    )


def assign_member_ids(
    variants_df: DataFrame, dimension: Dimension, after: int = 0
) -> DataFrame:
    """Deduplicate variants by natural key and assign surrogate ids in key order.

    Each member keeps its smallest attribute tuple and lists its variants in the ``spellings`` column.

    A single shuffle both co-locates each key's variants and orders the keys. Keys are uniformly
    distributed, so range boundaries are fixed and need no sampling pass. Variants differ mostly in
    leading or trailing spaces, so even a frequent member has only a few.
    """
    key_column = dimension.key_column
    target_partitions = estimate_size_bytes(variants_df) // _BYTES_PER_RANGE + 1
    num_partitions = min(
        target_partitions, get_shuffle_partitions(variants_df.sparkSession)
    )
    leading_bits = F.conv(F.substring(key_column, 1, 8), 16, 10).cast("bigint")
    dedup_window = Window.partitionBy("range", key_column).orderBy(
        *dimension.attributes
    )
    unbounded_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    variant = F.struct(*variant_columns(dimension))
    members_df = (
        variants_df.withColumn(
            "range", F.shiftright(leading_bits * num_partitions, 32).cast("int")
        )
        .repartitionById(num_partitions, "range")
        .select(
            key_column,
            *dimension.attributes,
            F.row_number().over(dedup_window).alias("choice"),
            F.collect_list(variant).over(unbounded_window).alias("spellings"),
        )
        .filter("choice = 1")
        .sortWithinPartitions(key_column)
        .drop(key_column, "choice")
    )
    return add_row_index(members_df, dimension.id_column, after)


def build_members(raw: DataFrame, dimension: Dimension) -> DataFrame:
    """Build dimension members from all raw rows, including rejected ones, with ids starting at 1."""
    return assign_member_ids(find_member_variants(raw, dimension), dimension)


def build_dimension(raw: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the dimension table from all raw rows."""
    return conform_to_schema(build_members(raw, dimension), dimension.columns)


def map_variants_to_ids(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Explode members into one row per variant, with the member id and ``variant_columns``."""
    return members_df.select(dimension.id_column, F.inline("spellings"))


def get_distinct_sale_dates(raw: DataFrame) -> DataFrame:
    """Return the distinct valid sale dates as ``full_date``, parsing each distinct string once."""
    date_strings_df = raw.select("sale_date").distinct()
    # Drop nulls via explode(). A filter would be pushed below distinct() and parse every row.
    valid_date = F.explode(F.array_compact(F.array(parse_date("sale_date"))))
    return date_strings_df.select(valid_date.alias("full_date")).distinct()


def assign_date_ids(dates_df: DataFrame, after: int = 0) -> DataFrame:
    """Build date dimension rows from distinct dates, assigning ids in chronological order."""
    numbered_df = number_rows(dates_df, ["full_date"], "date_id", after)
    return conform_to_schema(
        numbered_df.withColumns(calendar_attributes("full_date")), DATE_COLUMNS
    )


def build_date_dimension(raw: DataFrame) -> DataFrame:
    """Build the date dimension with one row per sale date and ids starting at 1."""
    return assign_date_ids(get_distinct_sale_dates(raw))
