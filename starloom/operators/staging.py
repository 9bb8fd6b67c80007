"""Materialize intermediate results as Parquet tables in the shared folder.

Unlike a cached DataFrame, a staged table survives executor loss, is never recomputed,
supports column pruning and gives the planner accurate size statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starloom.session import generate_unique_path
from starloom.sources.files import resolve_hadoop_path, escape_glob

_cleanup: ContextVar[ExitStack | None] = ContextVar("staging_cleanup", default=None)


def stage(df: DataFrame, reader_session: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``df`` to a temporary folder and return a DataFrame that reads it back.

    The result is bound to ``reader_session``, which defaults to the session of ``df``.
    """
    spark = reader_session or df.sparkSession
    folder = create_temp_folder(spark, "stage")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(escape_glob(folder))


def iterate_until_converged(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until the staged result passes ``is_done``, keeping at most two iterations on disk."""
    staged_df = stage(df)
    previous_cleanup = ExitStack()
    if is_done(staged_df):
        return staged_df
    try:
        while True:
            with previous_cleanup, temporary_staging() as current_cleanup:
                staged_df = stage(step(staged_df))
                previous_cleanup = current_cleanup.pop_all()
            if is_done(staged_df):
                return stage(staged_df)
    finally:
        previous_cleanup.close()


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty temporary folder under the shared folder.

    It is deleted when the enclosing ``temporary_staging`` block exits or, outside such a block,
    when the application exits.
    """
    folder = generate_unique_path(spark, purpose)
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    cleanup = _cleanup.get()
    if cleanup is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        cleanup.callback(file_system.delete, hadoop_path, True)
    return folder


@contextmanager
def temporary_staging() -> Iterator[ExitStack]:
    """Delete the tables staged within a ``with`` block or decorated function on exit.

    Intended for work that writes out all its results, such as a job or a streaming micro-batch.
    """
    with ExitStack() as cleanup:
        token = _cleanup.set(cleanup)
        try:
            yield cleanup
        finally:
            _cleanup.reset(token)
