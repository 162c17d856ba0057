"""Intermediate tables in the cluster's shared checkpoint folder.

Materialized tables survive executor loss, truncate the lineage of iterative jobs, and provide the size
statistics used to choose broadcast joins.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from filmloom.sources import files
from filmloom.sources.sizes import is_small

# Each process creates its own folder and only writes and deletes scratch data inside it.
_PROCESS_FOLDER_NAME = f"filmloom-{uuid.uuid4().hex}"


def _configured_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def _make_temp_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = files.get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may fall back to the temp folder."""
    checkpoint_folder = _configured_folder(spark)
    is_local_mode = spark.sparkContext.master.partition("[")[0] == "local"
    if not checkpoint_folder and not is_local_mode:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return checkpoint_folder or Path(tempfile.gettempdir()).as_uri()


def _get_process_folder(spark: SparkSession) -> str:
    folder = files.join(shared_folder(spark), _PROCESS_FOLDER_NAME)
    if not _configured_folder(spark):
        _make_temp_folder(spark, folder)
    return folder


def _unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex[:12]}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under this process's scratch folder."""
    return files.join(_get_process_folder(spark), _unique_name(label))


def new_table_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for an intermediate table or index that is deleted when the application exits."""
    intermediate_folder = files.join(_get_process_folder(spark), "intermediate")
    _make_temp_folder(spark, intermediate_folder)
    return files.join(intermediate_folder, _unique_name(label))


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.options(**files.COMPRESSION_OPTIONS).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _remove(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = files.get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and return it as a scan of the written table."""
    return _write_and_reload(df, new_table_folder(df.sparkSession, label))


@contextmanager
def materialized(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``df`` and delete it on context exit, so long-running streams do not accumulate per-batch files."""
    folder = new_table_folder(df.sparkSession, label)
    try:
        yield _write_and_reload(df, folder)
    finally:
        _remove(df.sparkSession, folder)


def materialize_unless_small(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to give joins a reliable size estimate, unless it is already small enough to broadcast."""
    return df if is_small(df) else materialize(df, label)


def clear_scratch(spark: SparkSession) -> None:
    """Delete all scratch data written by this process, invalidating any DataFrames that read it."""
    _remove(spark, _get_process_folder(spark))


class IterationState:
    """The materialized state table of an iterative job. Each update deletes the previous version."""

    def __init__(self, initial: DataFrame, label: str):
        self._label = label
        self._folder = new_table_folder(initial.sparkSession, label)
        self.table = _write_and_reload(initial, self._folder)

    def update(self, next_df: DataFrame) -> DataFrame:
        """Materialize ``next_df`` as the new state. It may be derived from the current table."""
        spark = next_df.sparkSession
        previous_folder, self._folder = self._folder, new_table_folder(
            spark, self._label
        )
        self.table = _write_and_reload(next_df, self._folder)
        _remove(spark, previous_folder)
        return self.table
