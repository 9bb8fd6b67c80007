"""Dimension member identity checks: source ids, natural key collisions and spelling variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import fingerprint, fingerprint_columns, natural_key
from starloom.functions.text import fold_ascii, fold_text, is_ascii
from starloom.operators.frames import (
    SLOT_COLUMN,
    explode_to_slots,
    label_slots,
    get_slot_label,
    union_all,
    union_with_slot_index,
)
from starloom.operators.parallel import map_together
from starloom.operators.staging import stage
from starloom.plans.cleaning import parse_sales
from starloom.plans.dimensions import get_distinct_attribute_tuples
from starloom.schemas import CUSTOMER, DIMENSIONS, PRODUCT, SELLER, Dimension

_DIMENSION_NAMES = [dimension.name for dimension in DIMENSIONS]
_DIMENSIONS_WITH_SOURCE_IDS = (CUSTOMER, SELLER, PRODUCT)

# An identifier is either the source id alone or the source id combined with its file_id.
_SCOPES = ["global", "file"]


def source_id_report(raw: DataFrame) -> DataFrame:
    """Check whether source ids map one-to-one to members, globally and within each file.

    An identifier is ambiguous if it maps to multiple members, and a member is split if it
    has multiple identifiers.
    """
    is_member = F.col("kind") == "member"
    is_split = F.expr("several_numbers OR scope = 'file' AND several_files")
    metrics = (
        _group_source_ids_and_members(raw)
        .select("*", F.posexplode(F.lit(_SCOPES)).alias("place", "scope"))
        .filter("kind IN ('member', scope)")
        .groupBy(
            (F.col(SLOT_COLUMN) * len(_SCOPES) + F.col("place")).alias(SLOT_COLUMN)
        )
        .agg(
            F.count_if(~is_member).alias("identifiers"),
            F.count_if(is_member).alias("members"),
            F.count_if("several_members").alias("ambiguous_identifiers"),
            F.count_if(is_member & is_split).alias("split_members"),
        )
    )
    labels = (
        (dimension.name, scope)
        for dimension in _DIMENSIONS_WITH_SOURCE_IDS
        for scope in _SCOPES
    )
    names, scopes = zip(*labels)
    return label_slots(metrics, {"dimension": names, "scope": scopes}).fillna(0)


def find_key_collisions(raw: DataFrame) -> DataFrame:
    """Find natural keys shared by distinct attribute tuples and count the affected raw rows."""
    keys = union_with_slot_index(
        get_distinct_attribute_tuples(raw, dimension).select(
            natural_key(dimension.attributes).alias("natural_key"), "raw_rows"
        )
        for dimension in DIMENSIONS
    )
    return (
        keys.groupBy(get_slot_label(_DIMENSION_NAMES).alias("dimension"), "natural_key")
        .agg(F.count("*").alias("tuple_count"), F.sum("raw_rows").alias("raw_rows"))
        .filter("tuple_count > 1")
    )


def spelling_variant_report(raw: DataFrame) -> DataFrame:
    """Count tuples per dimension differing only in case, surrounding whitespace or Unicode form."""
    hashes_by_dimension = map_together(
        raw.sparkSession,
        lambda dimension: _hash_normalized_attributes(raw, dimension),
        DIMENSIONS,
    )
    hashes = union_with_slot_index(hashes_by_dimension.values())
    metrics = (
        hashes.groupBy(*hashes.columns)
        .count()
        .groupBy(SLOT_COLUMN)
        .agg(
            F.sum("count").alias("tuple_count"),
            F.count("*").alias("folded_count"),
            F.count_if(F.col("count") > 1).alias("split_count"),
            F.max("count").alias("max_variants"),
        )
    )
    return label_slots(metrics, {"dimension": _DIMENSION_NAMES}).fillna(0)


def _group_source_ids_and_members(raw: DataFrame) -> DataFrame:
    """Return one row per identifier in each scope and one per member, distinguished by ``kind``.

    Comparing min and max detects groups with multiple values in a single shuffle.
    """
    sales = parse_sales(raw)
    for dimension in _DIMENSIONS_WITH_SOURCE_IDS:
        sales = sales.withColumns(
            fingerprint(dimension.name, dimension.sources.values())
        )
    id_mappings = (
        sales.select(
            "file_id",
            explode_to_slots(
                map(_source_id_mapping_sql, _DIMENSIONS_WITH_SOURCE_IDS), "sighting"
            ),
        )
        .select(SLOT_COLUMN, "file_id", "sighting.*")
        .filter("number IS NOT NULL")
    )
    grouping_sets = [
        (SLOT_COLUMN, "number"),
        (SLOT_COLUMN, "file_id", "number"),
        (SLOT_COLUMN, "high", "low"),
    ]
    kind = F.when(F.grouping("number") == 1, "member").when(
        F.grouping("file_id") == 1, "global"
    )
    return id_mappings.groupingSets(grouping_sets, *id_mappings.columns).agg(
        kind.otherwise("file").alias("kind"),
        (_has_multiple_values("high") | _has_multiple_values("low")).alias(
            "several_members"
        ),
        _has_multiple_values("number").alias("several_numbers"),
        _has_multiple_values("file_id").alias("several_files"),
    )


def _source_id_mapping_sql(dimension: Dimension) -> str:
    """Build a SQL struct of a row's source id and member fingerprint for the dimension."""
    high, low = fingerprint_columns(dimension.name)
    return f"struct(sale_{dimension.name}_id AS number, {high} AS high, {low} AS low)"


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _hash_normalized_attributes(raw: DataFrame, dimension: Dimension) -> DataFrame:
    string_columns = [
        name for name, dtype in dimension.attribute_columns.items() if dtype == "string"
    ]
    tuples = stage(get_distinct_attribute_tuples(raw, dimension))
    is_ascii_row = is_ascii(F.concat_ws("", *string_columns))
    normalized = union_all(
        tuples.filter(condition).withColumns(
            {name: normalize(F.col(name)) for name in string_columns}
        )
        for condition, normalize in (
            (is_ascii_row, fold_ascii),
            (~is_ascii_row, fold_text),
        )
    )
    hash_columns = fingerprint("folded", dimension.attributes)
    return normalized.withColumns(hash_columns).select(*hash_columns)
