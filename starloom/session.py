"""Spark session configuration and the shared working folder for jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from starloom.errors import SettingsError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# The JVM does not JIT-compile methods over 8000 bytes, a limit that codegen for 50 columns exceeds.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    **WIDE_ROW_SETTINGS,
}

# Number of active contexts using each default, keyed by session id and setting name.
_default_ref_counts: Counter[tuple[int, str]] = Counter()
_defaults_lock = threading.Lock()


def build_session(
    app_name: str = "starloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session with the Spark UI disabled; spark-submit sets the cluster."""
    options = {**_SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the settings that the user has not set explicitly.

    Settings are session-wide, so they should only affect performance. When contexts overlap
    across threads, a setting stays in effect until the last one exits.
    """
    with _defaults_lock:
        keys = ((id(spark), name) for name in settings)
        applied_keys = [
            key
            for key in keys
            if _default_ref_counts[key] or spark.conf.get(key[1], None) is None
        ]
        for _, name in applied_keys:
            spark.conf.set(name, settings[name])
        _default_ref_counts.update(applied_keys)
    try:
        yield
    finally:
        with _defaults_lock:
            _default_ref_counts.subtract(applied_keys)
            for _, name in (
                key for key in applied_keys if not _default_ref_counts[key]
            ):
                spark.conf.unset(name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise SettingsError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/starloom/{prefix}-{uuid.uuid4().hex}"
