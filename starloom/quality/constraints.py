"""Relational constraint checks that return reports with a ``passed`` column.

Parquet does not enforce primary keys, foreign keys or lengths, so jobs validate them before
publishing. Values are pre-aggregated before joins and comparisons, which reduces a hot key to
one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.errors import DataQualityError
from starloom.functions.text import quoted
from starloom.operators.frames import (
    SLOT_COLUMN,
    explode_to_slots,
    label_slots,
    get_slot_label,
    union_all,
    union_with_slot_index,
)
from starloom.plans.cleaning import parse_sales
from starloom.schemas import (
    DATE_TABLE,
    DECLARED_LENGTHS,
    DIMENSIONS,
    FOREIGN_KEYS,
    MAX_PLAUSIBLE_AGE,
    PRIMARY_KEYS,
)
from starloom.star import StarSchema

# Star schema columns that must be unique and non-null, as (table, column) pairs.
STAR_KEYS = (*PRIMARY_KEYS.items(), (DATE_TABLE, "full_date"))

# Validation rules for a sale, as SQL predicates over the parsed raw columns.
VALUE_RULES = {
    "plausible_age": f"customer_age BETWEEN 0 AND {MAX_PLAUSIBLE_AGE}",
    "rating_on_scale": "product_rating BETWEEN 0 AND 5",
    "price_not_negative": "product_price >= 0",
    "stock_not_negative": "product_quantity >= 0",
    "quantity_not_zero": "sale_quantity <> 0",
    "amount_has_sign_of_quantity": "sign(sale_quantity) * sign(sale_total_price) >= 0",
    "amount_within_list_price": "abs(sale_total_price) <= abs(sale_quantity * product_price)",
    "released_before_expiry": "product_release_date <= product_expiry_date",
    "sold_before_arrival": "sale_date <= CAST(loaded_at AS DATE)",
}


def require_checks_passed(report: DataFrame, check_name: str) -> None:
    """Raise a DataQualityError listing the report's failed rows, if any."""
    failures = [row.asDict() for row in report.collect() if not row.passed]
    if failures:
        raise DataQualityError(f"{check_name} failed: {failures}")


def key_report(keys: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Count nulls and duplicates in integer or date columns, keyed by (table name, column name)."""
    key_values = union_with_slot_index(
        _select_as_integer(df, column) for (_, column), df in keys.items()
    )
    is_not_null = F.col("value").isNotNull()
    row_count = F.col("count")
    metrics = (
        key_values.groupBy(SLOT_COLUMN, "value")
        .count()
        .groupBy(SLOT_COLUMN)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(~is_not_null, row_count)).alias("null_rows"),
            F.count_if(is_not_null & (row_count > 1)).alias("repeated_values"),
            F.sum(F.when(is_not_null, row_count - 1)).alias("surplus_rows"),
        )
    )
    tables, columns = zip(*keys)
    report = label_slots(
        metrics, {"table_name": tables, "column_name": columns}
    ).fillna(0)
    return report.withColumn("passed", F.expr("null_rows = 0 AND repeated_values = 0"))


def foreign_key_report(fact: DataFrame, star: StarSchema, table_name: str) -> DataFrame:
    """Count nulls and orphans for each foreign key of ``fact``. Only orphans fail the check."""
    columns = list(FOREIGN_KEYS)
    member_ids = _get_member_ids(star, columns)
    unmatched = _count_foreign_key_values(fact, columns).join(
        member_ids, [SLOT_COLUMN, "id"], "left_anti"
    )
    metrics = unmatched.groupBy(SLOT_COLUMN).agg(
        F.sum(F.when(F.col("id").isNull(), F.col("count"))).alias("null_rows"),
        F.sum(F.when(F.col("id").isNotNull(), F.col("count"))).alias("orphan_rows"),
        F.count("id").alias("orphan_ids"),
        F.min("id").alias("smallest_orphan_id"),
    )
    labels = {"table_name": [table_name] * len(columns), "column_name": columns}
    report = label_slots(metrics, labels).fillna(
        0, ["null_rows", "orphan_rows", "orphan_ids"]
    )
    return report.withColumn("passed", F.col("orphan_rows") == 0)


def find_unused_members(star: StarSchema) -> DataFrame:
    """Return the dimension and member_id of each member not referenced by any sale."""
    columns = [dimension.id_column for dimension in DIMENSIONS]
    referenced_ids = _count_foreign_key_values(star.fact, columns)
    dimension_name = get_slot_label(dimension.name for dimension in DIMENSIONS)
    unused = _get_member_ids(star, columns).join(
        referenced_ids, [SLOT_COLUMN, "id"], "left_anti"
    )
    return unused.select(
        dimension_name.alias("dimension"), F.col("id").alias("member_id")
    )


def length_report(raw: DataFrame) -> DataFrame:
    """For each raw column with a declared length, count the trimmed strings that exceed it."""
    lengths = raw.selectExpr(
        *(f"length(trim({name})) AS {name}" for name in DECLARED_LENGTHS)
    )
    agg_exprs = [
        f"""struct('{name}' AS column_name, {limit} AS declared_length,
            max({name}) AS max_length, count_if({name} > {limit}) AS too_long_rows)"""
        for name, limit in DECLARED_LENGTHS.items()
    ]
    return _aggregate_and_unpivot(lengths, agg_exprs).withColumn(
        "passed", F.col("too_long_rows") == 0
    )


def value_report(raw: DataFrame, rules: Mapping[str, str] = VALUE_RULES) -> DataFrame:
    """Count the raw rows that violate each rule. Null results are skipped, as in a SQL CHECK."""
    agg_exprs = [
        f"""struct({slot} AS {SLOT_COLUMN},
            count({predicate}) AS checked_rows, count_if(NOT ({predicate})) AS failed_rows)"""
        for slot, predicate in enumerate(rules.values())
    ]
    return _aggregate_and_unpivot(parse_sales(raw), agg_exprs).select(
        get_slot_label(rules).alias("rule"),
        "checked_rows",
        "failed_rows",
        (F.col("failed_rows") == 0).alias("passed"),
    )


def null_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the nulls in every column of the tables."""
    report = union_all(
        _count_nulls(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return report.withColumn("passed", F.col("null_rows") == 0)


def _count_nulls(df: DataFrame) -> DataFrame:
    agg_exprs = [
        f"struct({slot} AS {SLOT_COLUMN}, count(*) AS row_count, count({quoted(name)}) AS filled)"
        for slot, name in enumerate(df.columns)
    ]
    return _aggregate_and_unpivot(df, agg_exprs).select(
        get_slot_label(df.columns).alias("column_name"),
        "row_count",
        (F.col("row_count") - F.col("filled")).alias("null_rows"),
    )


def _aggregate_and_unpivot(df: DataFrame, struct_exprs: Sequence[str]) -> DataFrame:
    """Evaluate structs of aggregates over the whole DataFrame and return one row per struct."""
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS figures").select(
        F.inline("figures")
    )


def _select_as_integer(df: DataFrame, column: str) -> DataFrame:
    is_date = dict(df.dtypes)[column] == "date"
    return df.select((F.unix_date(column) if is_date else F.col(column)).alias("value"))


def _count_foreign_key_values(fact: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        fact.select(explode_to_slots(columns, "id")).groupBy(SLOT_COLUMN, "id").count()
    )


def _get_member_ids(star: StarSchema, columns: Sequence[str]) -> DataFrame:
    return union_with_slot_index(
        star.table(FOREIGN_KEYS[column]).selectExpr(f"{column} AS id")
        for column in columns
    )
