"""Utilities for the landing folder, which holds incoming CSV files for ingestion.

A file is identified by its relative path, and its id is a hash of that path. When a manifest must
reference files, the caller can use *numbered* names instead: an id, two underscores and the
original file name, percent-encoded as needed, as in ``17__till export (3).csv``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import default_settings
from starloom.sources import files

_ID_SEPARATOR = "__"
_FILE_ID_PATTERN = rf"(?:^|/)(-?\d+){_ID_SEPARATOR}"
_SAFE_PUNCTUATION = " ()[]"
# File systems limit name length, so longer names are split across nested folders.
_MAX_PATH_SEGMENT_LENGTH = 200
# These rows hold file contents, so the default Arrow batch size would exhaust Python worker memory.
_SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# Batches only split on row boundaries, so large files must be chunked into multiple rows.
_CHUNK_BYTES = 256 * 1024


def file_id(path: Column | str, numbered: bool) -> Column:
    """Derive a file's id from its path relative to the landing folder."""
    if not numbered:
        return F.xxhash64(path)
    id_prefix = F.regexp_extract(F.substring_index(path, "/", -1), _FILE_ID_PATTERN, 1)
    return F.coalesce(id_prefix.try_cast("bigint"), F.xxhash64(path))


def original_name_from_path(path_col: str, numbered: bool) -> Column:
    """Recover a file's original name from its landing path."""
    if not numbered:
        return F.col(path_col)
    encoded_name = F.regexp_replace(path_col, f"(?:^.*?)?{_FILE_ID_PATTERN}", "")
    return F.coalesce(
        F.try_url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))),
        encoded_name,
    )


def build_numbered_path(file_id: int, file_name: str) -> str:
    """Build a landing path that ``file_id`` and ``original_name_from_path`` invert."""
    # Spark ignores files whose name ends in "._COPYING_".
    encoded_name = quote(file_name, safe=_SAFE_PUNCTUATION).replace("._", ".%5F")
    segments = (
        encoded_name[i : i + _MAX_PATH_SEGMENT_LENGTH]
        for i in range(0, max(len(encoded_name), 1), _MAX_PATH_SEGMENT_LENGTH)
    )
    return "/".join(f"{file_id}{_ID_SEPARATOR}{segment}" for segment in segments)


def unpack_deliveries(deliveries: DataFrame, folder: str) -> None:
    """Write archived deliveries (file_id, file_name, content) as numbered files, byte for byte.

    Tasks write to a hidden temporary file and then rename it, so a failed or retried task never
    exposes a partial file. Python workers receive a few megabytes at a time, regardless of file
    count or size, and write the bytes without decoding.
    """
    spark = deliveries.sparkSession
    files.make_folder(spark, folder)
    uri = re.sub(r"^s3[an]:", "s3:", files.qualified_uri(spark, folder))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, target_dir = pyarrow.fs.FileSystem.from_uri(uri)
        temp_path = f"{target_dir}/.{uuid.uuid4().hex}"
        stream = None
        for batch in batches:
            for file_id, file_name, chunk, is_last in zip(*batch.columns):
                if stream is None or stream.closed:
                    stream = file_system.open_output_stream(temp_path)
                stream.write(chunk.as_buffer())
                if is_last.as_py():
                    stream.close()
                    relative_path = build_numbered_path(
                        file_id.as_py(), file_name.as_py()
                    )
                    path = f"{target_dir}/{relative_path}"
                    if "/" in relative_path:
                        file_system.create_dir(path.rpartition("/")[0])
                    file_system.move(temp_path, path)
            yield batch.select(["file_id"])

    chunks = _split_into_chunks(deliveries)
    with default_settings(spark, _SMALL_ARROW_BATCH_SETTINGS):
        chunks.mapInArrow(write_files, "file_id bigint").write.format("noop").mode(
            "append"
        ).save()


def _split_into_chunks(deliveries: DataFrame) -> DataFrame:
    """Split each file into rows of file_id, file_name, ``piece`` and ``is_last``.

    An empty file yields one row. There is no shuffle, so a file's chunks stay contiguous and in
    order within one task.
    """
    binary_files = deliveries.selectExpr(
        "file_id", "file_name", "CAST(content AS binary) AS bytes"
    )
    file_size = F.length("bytes")
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(file_size, F.lit(1)), F.lit(_CHUNK_BYTES)
    )
    return binary_files.withColumn("start", F.explode(chunk_starts)).select(
        "file_id",
        "file_name",
        F.substring("bytes", F.col("start"), _CHUNK_BYTES).alias("piece"),
        (file_size - F.col("start") < _CHUNK_BYTES).alias("is_last"),
    )
