"""Schemas and readers for corpus tables, stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.lookup import estimate_size_bytes
from starloom.schemas import Columns, to_ddl
from starloom.sources.files import escape_glob

DOCUMENT_COLUMNS: Columns = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

CORPUS_TABLES: dict[str, Columns] = {
    "documents": DOCUMENT_COLUMNS,
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

_SMALL_TABLE_BYTES = 64 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema.

    Text processing is expensive, so a small table with fewer files than cores is repartitioned to
    use every core.
    """
    path = escape_glob(f"{data_dir}/{table_name}.parquet")
    df = spark.read.schema(to_ddl(CORPUS_TABLES[table_name])).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(df) <= _SMALL_TABLE_BYTES
        and len(df.inputFiles()) < parallelism
    ):
        return df.repartition(parallelism, df.columns[0])
    return df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return read_corpus_table(spark, data_dir, "documents")
