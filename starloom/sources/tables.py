"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``.

The raw sales and star schema readers also accept a warehouse root as the data directory.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starloom.errors import SchemaError
from starloom.schemas import (
    FACT_COLUMNS,
    FACT_TABLE,
    RAW_TABLE,
    SOURCE_COLUMNS,
    STAR_TABLES,
    Columns,
    to_ddl,
    require_columns,
)
from starloom.sources.files import escape_glob
from starloom.sources.warehouse import Warehouse
from starloom.star import StarSchema

# Maps each star schema table to its name in a data directory.
STORED_NAMES = {
    table: "star_fact" if table == FACT_TABLE else table.replace("dim_", "star_")
    for table in STAR_TABLES
}

INPUT_TABLES: dict[str, Columns] = {
    "raw_pet_sales": {
        **SOURCE_COLUMNS,
        "file_id": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    "load_manifest": {
        "file_id": "bigint",
        "file_name": "string",
        "announced_at": "timestamp_ntz",
        "expected_rows": "int",
    },
    "csv_files": {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "expected_rows": "int",
        "content": "string",
    },
    "staged_fact": {
        **FACT_COLUMNS,
        "sale_quantity": "bigint",
        "sale_total_price": "decimal(20,4)",
        "staged_at": "timestamp_ntz",
    },
    **{STORED_NAMES[table]: columns for table, columns in STAR_TABLES.items()},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        _table_path(data_dir, name)
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales: the source columns plus ``file_id`` and ``loaded_at``."""
    current_version = Warehouse(spark, data_dir).current()
    if current_version.tables:
        return current_version.read(RAW_TABLE)
    return read_table(spark, data_dir, "raw_pet_sales")


def read_star(
    spark: SparkSession, data_dir: str, verify: Iterable[str] = ()
) -> StarSchema:
    """Read the star schema from a warehouse or a data directory.

    For a data directory, first validate the tables in ``verify`` against their declared schemas.
    """
    current_version = Warehouse(spark, data_dir).current()
    if current_version.tables:
        return current_version.star
    for table in verify:
        _validate_table_schema(spark, data_dir, STORED_NAMES[table])
    return StarSchema(lambda table: read_table(spark, data_dir, STORED_NAMES[table]))


def _validate_table_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    try:
        df = spark.read.parquet(_table_path(data_dir, name))
    except AnalysisException as error:
        raise SchemaError(f"table {name} is missing from {data_dir}") from error
    require_columns(df, INPUT_TABLES[name], name)


def _table_path(data_dir: str, name: str) -> str:
    return escape_glob(f"{data_dir}/{name}.parquet")
