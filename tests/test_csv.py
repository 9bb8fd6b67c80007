"""Tests for CSV ingestion. The malformed records are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from starloom.jobs.refresh import refresh_raw
from starloom.sources.landing import unpack_deliveries
from starloom.sources.tables import INPUT_TABLES
from tests.support.rows import (
    format_csv_file,
    format_csv_record,
    create_df,
    make_raw_sale,
)

VALID_RECORD = format_csv_record(make_raw_sale())


def write_landing_files(landing_dir, sale_ids_by_file):
    for name, sale_id in sale_ids_by_file.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(
            format_csv_file(format_csv_record(make_raw_sale(id=sale_id)))
        )
    return str(landing_dir)


def test_unpacks_entire_archive_in_small_batches(spark, tmp_path, arrow_batch_bytes):
    line = "made up, é \U0001f436\r\n"
    content = F.concat(F.col("id").cast("string"), F.repeat(F.lit(line), 10_000))
    archive_df = spark.range(100, numPartitions=1).select(
        F.col("id").alias("file_id"),
        F.lit("a.csv").alias("file_name"),
        content.alias("content"),
    )
    unpack_deliveries(archive_df, str(tmp_path))
    assert max(arrow_batch_bytes()) < 3 * 2**20
    assert len(list(tmp_path.iterdir())) == 100
    for file_id in range(100):
        assert (
            tmp_path / f"{file_id}__a.csv"
        ).read_bytes() == f"{file_id}{line * 10_000}".encode()


def test_unpacks_files_exceeding_batch_size_in_chunks(
    spark, tmp_path, arrow_batch_bytes
):
    # Synthetic text with unique lines, where most byte offsets fall inside a multibyte character.
    long_text = "".join(f"{i}é" + "\U0001f436" * 20 + "\r\n" for i in range(100_000))
    contents = [
        long_text,
        "",
        "short",
        *("x" * (2**20 + delta) for delta in (-1, 0, 1)),
        long_text[::-1],
    ]
    rows = [
        {"file_id": file_id, "file_name": "a.csv", "content": content}
        for file_id, content in enumerate(contents)
    ]
    archive_df = create_df(spark, INPUT_TABLES["csv_files"], [rows[0], *rows]).coalesce(
        1
    )
    unpack_deliveries(archive_df, str(tmp_path))
    assert max(arrow_batch_bytes()) < 3 * 2**20
    assert len(list(tmp_path.iterdir())) == len(contents)
    for file_id, content in enumerate(contents):
        assert (tmp_path / f"{file_id}__a.csv").read_bytes() == content.encode()
