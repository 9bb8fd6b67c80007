"""Tests for streaming behavior across batches, restarts and crashes."""

import datetime
import os
import time

import pytest
from starloom.streaming.replay import split_by_range
from tests.support.compare import collect_sorted_values
from tests.support.rows import format_csv_file, format_csv_record, make_raw_sale


def make_sale_loaded_on(month, day, **overrides):
    return make_raw_sale(loaded_at=datetime.datetime(2024, month, day), **overrides)


def test_split_by_range_yields_consecutive_batches_and_preserves_all_rows(spark):
    df = spark.range(30).selectExpr("nullif(id DIV 2, 3) AS place")
    batches = [
        collect_sorted_values(batch_df, "place")
        for batch_df in split_by_range(df, "place")
    ]
    assert len(batches) == 3 and all(batches)
    assert sum(batches, []) == collect_sorted_values(df, "place")


def write_landing_files_in_order(folder, file_names):
    """Write one sale per CSV file with increasing mtimes, using the file index as the sale ID."""
    folder.mkdir(exist_ok=True)
    for index, file_name in enumerate(file_names):
        (folder / ".upload").write_text(
            format_csv_file(format_csv_record(make_raw_sale(id=index)))
        )
        os.utime(folder / ".upload", (index + 1, index + 1))
        (folder / ".upload").rename(folder / file_name)
    return str(folder)
