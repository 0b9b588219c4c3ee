"""Base classes and helpers for streaming jobs: startup, recovery and group history lookups."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from crowdsift.functions.times import HOUR
from crowdsift.operators.skew import broadcast_if_small
from crowdsift.runtime import run_concurrently, output_folder
from crowdsift.sources.folders import Folder
from crowdsift.sources.kafka import Broker
from crowdsift.sources.store import Table
from crowdsift.sources.tables import stream_table

_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    Attributes:
        output: Output directory. Defaults to a new directory under the checkpoint directory.
        checkpoint: Streaming checkpoint location. Defaults to a directory inside ``output``.
        every: Trigger interval, such as ``10 seconds``, for running until stopped. If unset, the
            job processes the available input and returns.
        files_per_batch: Maximum number of input files per micro-batch.
        keep_seconds: How long a ``result`` stays readable while the job continues writing.
        idle_seconds: Idle timeout after which a running job flushes pending results.
    """

    output: str | None = None
    checkpoint: str | None = None
    every: str | None = None
    files_per_batch: int | None = None
    keep_seconds: float = HOUR
    idle_seconds: float = 330


DRAIN_OPTIONS = StreamOptions()


class StreamJob(ABC):
    """Base class for jobs that incrementally update output tables from streaming ``inputs``.

    Writes are idempotent per micro-batch ID, so no rows are lost or duplicated when Spark replays
    a batch after a failure.
    """

    name: str
    inputs: tuple[str, ...]
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, options: StreamOptions = DRAIN_OPTIONS
    ) -> None:
        self.spark, self.options = spark, options
        self.root = f"{output_folder(spark, options.output)}/{self.name}"
        self.checkpoint = options.checkpoint or f"{self.root}/_checkpoint"
        self._writing = Lock()

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Return the single stream whose micro-batches are passed to ``process``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch. ``batch_df`` is not cached."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the output tables. Safe to call while the job is running."""

    def finish(self) -> None:
        """Flush any pending results once the input has ended."""

    def between_batches(self) -> None:
        """Run time-based work. Called by ``follow`` every second."""

    def claim_output(self) -> None:
        """Ensure that the output is new or was written with this job's checkpoint."""
        checkpoint_dir = Folder(self.spark, self.checkpoint)
        if Folder(self.spark, self.root).children() and not checkpoint_dir.exists():
            raise ValueError(
                f"{self.root} belongs to another checkpoint than {checkpoint_dir.path}"
            )
        checkpoint_dir.make("")

    def files_of(self, data_dir: str, name: str) -> DataFrame:
        """Read a table in ``data_dir`` as a stream."""
        self.claim_output()
        max_files = self.options.files_per_batch
        return stream_table(self.spark, data_dir, name, max_files, self.checkpoint)

    def sources(self, data_dir: str) -> list[DataFrame]:
        """Return a streaming DataFrame for each of the ``inputs``."""
        return [self.files_of(data_dir, name) for name in self.inputs]

    def start(self, *streams: DataFrame) -> StreamingQuery:
        """Start or resume the query on any streams that match the schemas of the ``inputs``."""
        self.claim_output()
        interval = self.options.every
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start(checkpointLocation=self.checkpoint)
        )

    def follow(self, query: StreamingQuery) -> None:
        """Wait for the query to terminate, calling ``between_batches`` on each poll."""
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                with self._writing:
                    self.between_batches()
        finally:
            query.stop()

    def run(self, data_dir: str) -> DataFrame:
        """Run on the job's sources until the stream ends, and return the result."""
        self.follow(self.start(*self.sources(data_dir)))
        if not self.options.every:
            self.finish()
        return self.result()

    def own(self, table: Table, *, one_pass: bool = True) -> Table:
        """Configure a table with this job as its only writer, so small batches can be compacted.

        Disable ``one_pass`` for rows copied from a cached micro-batch, so that a backlog is
        written in parallel.
        """
        retention_seconds = self.options.keep_seconds
        return replace(
            table, streamed=True, one_pass=one_pass, keep_seconds=retention_seconds
        )

    def table(
        self, name: str, schema: str, *, one_pass: bool = True, **layout
    ) -> Table:
        """Define an output table owned by this job."""
        return self.own(
            Table(self.spark, self.root, name, schema, **layout), one_pass=one_pass
        )

    def append(self, batch_id: int, *writes: tuple[Table, DataFrame]) -> None:
        """Append rows to multiple tables concurrently."""
        run_concurrently(
            self.spark, *[partial(table.append, df, batch_id) for table, df in writes]
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Let AQE coalesce small cached results. This only affects the stream's cloned session.
        conf = batch_df.sparkSession.conf
        conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        with self._writing:
            self.process(batch_df, batch_id)


class RequestStreamJob(StreamJob):
    """Base class for jobs that read the request feed from a broker if given, or from files."""

    inputs = ("cdn_messages",)

    def __init__(
        self,
        spark: SparkSession,
        options: StreamOptions = DRAIN_OPTIONS,
        broker: Broker | None = None,
    ) -> None:
        super().__init__(spark, options)
        self.broker = broker

    def sources(self, data_dir: str) -> list[DataFrame]:
        if self.broker:
            return [self.broker.messages(self.spark, self.broker.request_topic)]
        return super().sources(data_dir)


def filter_to_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the rows that match one of ``groups``, using a null-safe semi join."""
    join_conditions = [
        expr(f"stored.{name} <=> touched.{name}") for name in groups.columns
    ]
    return df.alias("stored").join(groups.alias("touched"), join_conditions, "semi")


def recall(history: Table, groups: DataFrame, batch_id: int) -> DataFrame:
    """Read the rows that earlier batches stored for the given groups.

    ``groups`` must include the table's time partitioning column, so that only the matching
    five-minute windows are read.
    """
    if batch_id == 0:
        return history.empty()
    groups = broadcast_if_small(groups.distinct())
    return filter_to_groups(history.read_beside(groups, before=batch_id), groups)


def union_with_group_history(
    history: Table, batch_df: DataFrame, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Union ``batch_df`` with all previously stored rows for the same groups."""
    history_df = recall(history, batch_df.select(*keys), batch_id)
    return batch_df.select(*history.columns).unionByName(history_df)
