"""Stream the paths of new files in a landing directory.

When reading the directory directly, Spark's file source relists the whole batch for every file
name containing brackets or braces, and keeps all of those listings in memory. To avoid this, new
paths are written to small Parquet file lists, one per batch, which the file source reads instead.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.errors import SettingsError
from starloom.operators.numbering import number_rows
from starloom.operators.staging import stage, temporary_staging
from starloom.session import default_settings
from starloom.sources.files import escape_glob, make_folder, small_file_settings

_FILE_LIST_SCHEMA = "path string"


class FileArrivalTracker:
    """Track the files discovered under ``landing_dir``, recording their paths in ``lists_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        lists_dir: str,
        files_per_batch: int,
    ):
        if files_per_batch < 1:
            raise SettingsError(
                f"a batch must hold at least one file, not {files_per_batch}"
            )
        self.spark = spark
        self._folder = landing_dir
        self._lists = lists_dir
        self._files_per_batch = files_per_batch
        self._one_at_a_time = threading.Lock()
        make_folder(spark, lists_dir)

    def stream(self) -> DataFrame:
        """Stream the ``path`` of every file found by ``poll``, one file list per micro-batch."""
        reader = self.spark.readStream.schema(_FILE_LIST_SCHEMA).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(escape_glob(self._lists), recursiveFileLookup=True)

    def poll(self) -> None:
        """Record new files, oldest first. After a failure, the next call picks up the rest."""
        settings = default_settings(self.spark, small_file_settings(self.spark))
        with self._one_at_a_time, temporary_staging(), settings:
            new_files_df = stage(self._unseen())
            if not (file_count := new_files_df.count()):
                return
            numbered_df = stage(
                number_rows(new_files_df, ["modificationTime", "path"], "place")
            )
            poll_id = uuid.uuid4().hex
            # Write sequentially, because the stream reads file lists in modification time order.
            for offset in range(0, file_count, self._files_per_batch):
                in_batch = F.col("place").between(
                    offset + 1, offset + self._files_per_batch
                )
                paths_df = numbered_df.filter(in_batch).select("path").coalesce(1)
                paths_df.write.parquet(f"{self._lists}/{poll_id}-{offset:012d}")

    def _unseen(self) -> DataFrame:
        files_df = self.spark.read.load(
            escape_glob(self._folder), "binaryFile", recursiveFileLookup=True
        )
        seen_df = self.spark.read.schema(_FILE_LIST_SCHEMA).parquet(
            escape_glob(self._lists), recursiveFileLookup=True
        )
        # Force a sort-merge join; otherwise every poll would broadcast all previously seen paths.
        return files_df.select("path", "modificationTime").join(
            seen_df.hint("merge"), "path", "anti"
        )


class PollingQuery(StreamingQuery):
    """A streaming query that polls ``tracker`` for new files every ``interval`` while active.

    A failed poll stops the query, and ``awaitTermination`` re-raises the error.
    """

    def __init__(
        self, query: StreamingQuery, tracker: FileArrivalTracker, interval: str
    ):
        super().__init__(query._jsq)
        trigger = tracker.spark._jvm.org.apache.spark.sql.streaming.Trigger
        self._seconds = trigger.ProcessingTime(interval).intervalMs() / 1000
        self._arrivals = tracker
        self._failure: Exception | None = None
        self._stopped = threading.Event()
        self._poller = threading.Thread(target=self._keep_polling, daemon=True)
        self._poller.start()

    def processAllAvailable(self) -> None:
        self._arrivals.poll()
        super().processAllAvailable()
        self._raise_failure()

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        terminated = super().awaitTermination(timeout)
        self._raise_failure()
        return terminated

    def exception(self) -> Exception | None:
        return self._failure or super().exception()

    def stop(self) -> None:
        self._stopped.set()
        super().stop()
        self._poller.join()

    def _keep_polling(self) -> None:
        try:
            while not self._stopped.wait(self._seconds) and self.isActive:
                self._arrivals.poll()
        except Exception as error:
            self._failure = error
            super().stop()

    def _raise_failure(self) -> None:
        if self._failure is not None:
            raise self._failure
