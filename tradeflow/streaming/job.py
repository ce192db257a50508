"""Base classes and a runner for streaming jobs."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tradeflow.session import scratch_scope, get_shuffle_partitions
from tradeflow.settings import DEFAULT_SETTINGS, Settings
from tradeflow.sources.folder import Folder

_WINDOWS_FILE = "windows.json"
_QUERY_START_LOCK = threading.Lock()


class StreamJob:
    """A streaming query whose checkpoint and tables share one directory.

    A job recreated on the same directory resumes from the checkpoint. Subclasses define their
    streaming plan in `transform` and write each micro-batch in `process`, which must be
    idempotent so that batches can be safely replayed.
    """

    def __init__(
        self, source: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = source.sparkSession
        self.source = source
        self.folder = str(folder)
        self.settings = settings
        self.query: StreamingQuery | None = None

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations between the source and `process`."""
        return stream_df

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Spark replays the last one after a crash."""
        raise NotImplementedError

    def on_start(self) -> None:
        """Resume unfinished work from the previous run, even if there is no new input."""

    def query_options(self) -> dict[str, str]:
        """Return Spark config overrides that apply only to this query."""
        return {"spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark))}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggered every ``interval`` or, by default, with ``availableNow``."""
        self._require_unchanged_windows()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(self.output).trigger(**trigger)
        self.query = None
        self.on_start()
        with _QUERY_START_LOCK, _override_session_settings(
            self.spark, self.query_options()
        ):
            self.query = writer.option(
                "checkpointLocation", self.path("checkpoint")
            ).start()
        return self.query

    def catch_up(self) -> Self:
        """Process all currently available input, then stop."""
        self.start().awaitTermination()
        return self

    @cached_property
    def output(self) -> DataFrame:
        """The streaming DataFrame that the job writes."""
        return self.transform(self.source)

    @property
    def is_stopping(self) -> bool:
        return self.query is not None and not self.query.isActive

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._run_batch)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(batch_df, batch_id)

    def _require_unchanged_windows(self) -> None:
        """Reject a changed window configuration, which would silently corrupt saved aggregates."""
        folder = Folder(self.spark, self.folder)
        window_config = asdict(self.settings.windows)
        saved = folder.read_json(_WINDOWS_FILE)
        if saved is None:
            folder.write_json(_WINDOWS_FILE, window_config)
        elif saved != window_config:
            raise ValueError(
                f"{self.folder} holds state for the windows {saved}; use a new folder"
            )


class FileSinkJob(StreamJob):
    """A job that writes through Spark's built-in exactly-once Parquet sink."""

    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read all rows that the job has written."""
        schema = self.output.schema
        return (
            self.spark.read.schema(schema)
            .parquet(self.path("output"))
            .select(*schema.names)
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.format("parquet").option(
            "path", self.path("output")
        )
        return writer.partitionBy(*self.partition_by)


def run_jobs(jobs: Sequence[StreamJob], interval: str | None = None) -> None:
    """Run a pipeline of jobs, listed from upstream to downstream.

    With an ``interval`` they run concurrently until any of them terminates. Without one, they run
    sequentially, each processing all available input.
    """
    if interval is None:
        for job in jobs:
            job.catch_up()
        return
    queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            queries.append(job.start(interval))
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings.

    A query copies the session config on start, so it is safe to restore immediately afterwards.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
