"""Streaming sinks with separate checkpoints, and helpers for running queries concurrently."""

import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from filmloom.operators.ranking import latest_per_key
from filmloom.session import clone_session
from filmloom.sources import files
from filmloom.sources.versions import VersionedTable

OUTPUT_MODES = ("append", "update", "complete")
POLL_SECONDS = 0.05


@dataclass(frozen=True)
class ParquetSink:
    """A streaming Parquet sink at ``FOLDER/NAME``. A replayed batch overwrites only its own output.

    ``append`` adds finalized rows. ``update`` writes each batch's changed rows to a ``report`` partition, and
    reads return the latest row per ``key``. ``complete`` replaces the whole table after each batch.
    """

    folder: str
    name: str
    mode: str = "append"
    key: Sequence[str] = ("window_start",)

    def __post_init__(self):
        if self.mode not in OUTPUT_MODES:
            raise ValueError(
                f"unknown output mode {self.mode}; choose from {', '.join(OUTPUT_MODES)}"
            )

    @property
    def path(self) -> str:
        return files.join(self.folder, self.name)

    def checkpointed(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the writer with this sink's output mode and checkpoint location."""
        checkpoint_path = files.join(self.folder, "checkpoints", self.name)
        return writer.outputMode(self.mode).option(
            "checkpointLocation", checkpoint_path
        )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that writes the streaming ``df`` to this sink."""

        def write_updates(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.write.mode("overwrite").options(
                **files.COMMIT_MARKER_OPTIONS
            ).parquet(f"{self.path}/report={batch_id}")

        if self.mode == "append":
            return self.checkpointed(
                df.writeStream.format("parquet").option("path", self.path)
            )
        commit_snapshot = VersionedTable(df.sparkSession, self.path, df.schema).commit
        return self.checkpointed(
            df.writeStream.foreachBatch(
                write_updates if self.mode == "update" else commit_snapshot
            )
        )

    def console_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that prints ``df`` to the console instead of storing it."""
        return self.checkpointed(
            df.writeStream.format("console").option("truncate", False)
        )

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the sink's current contents."""
        if self.mode == "complete":
            return VersionedTable(spark, self.path, schema).read()
        if not files.exists(spark, self.path):
            return files.empty_table(spark, schema)
        if self.mode == "append":
            return spark.read.schema(schema).parquet(self.path)
        updates = spark.read.schema(f"{schema}, report bigint").parquet(self.path)
        return latest_per_key(updates, self.key, "report").drop(col("report"))


def create_stateful_session(
    spark: SparkSession, state_partitions: int | None
) -> SparkSession:
    """Return a session for a stateful query. The query's first run permanently fixes its state partition count
    to ``state_partitions``, which defaults to the caller's shuffle partition count.
    """
    if state_partitions is None:
        return spark
    return clone_session(spark, {"spark.sql.shuffle.partitions": state_partitions})


def pin_settings(spark: SparkSession, folder: str, settings: dict) -> None:
    """Persist the settings that a stream's state depends on, and raise if they differ on restart."""
    path = files.join(folder, "settings.json")
    if not files.exists(spark, path):
        files.write_json(spark, path, settings)
    elif (saved_settings := files.read_json(spark, path)) != settings:
        raise ValueError(
            f"the stream in {folder} was started with {saved_settings}; take a new output folder for {settings}"
        )


def run_streams(
    writers: Sequence[DataStreamWriter],
    trigger_seconds: float | None = None,
    timeout: float | None = None,
) -> None:
    """Run queries concurrently and stop them together, after at most ``timeout`` seconds. Failures propagate.

    With ``trigger_seconds``, run until any query terminates. Otherwise, wait for each query in order to process
    all available data, so a query can consume the output of an earlier one.
    """
    queries = []
    interval = f"{round((trigger_seconds or 0) * 1000)} milliseconds"

    def stop_all() -> None:
        for query in queries:
            query.stop()

    timeout_timer = threading.Timer(timeout, stop_all)
    try:
        for writer in writers:
            queries.append(writer.trigger(processingTime=interval).start())
        timeout_timer.start()
        if trigger_seconds is None:
            for query in queries:
                query.processAllAvailable()
        else:
            while not any(query.awaitTermination(POLL_SECONDS) for query in queries):
                pass
    finally:
        timeout_timer.cancel()
        stop_all()
