"""File and folder utilities for any file system accessible from the Spark session."""

import json
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMIT_MARKER = "_SUCCESS"
# Our readers require the commit marker, so writers enable it regardless of the cluster's default.
COMMIT_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Tables of ids and names are about a third smaller with zstd than with the default codec.
COMPRESSION_OPTIONS = {"compression": "zstd"}


def join(root: str, *parts: str) -> str:
    return "/".join((str(root).rstrip("/"), *parts))


def base_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def parent(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[0]


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the commit marker of a completed Spark write."""
    return exists(spark, join(folder, COMMIT_MARKER))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def literal(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_input_files(df: DataFrame) -> list[str]:
    """Return the sorted, URL-decoded paths of a DataFrame's input files."""
    return sorted(map(unquote, df.inputFiles()))


def version(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file is rewritten or a folder's files are added, removed or resized."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return f"{summary.getFileCount()}-{summary.getLength()}-{fs.getFileStatus(hadoop_path).getModificationTime()}"


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the folders that match the pattern and have a commit marker."""
    return [parent(marker) for marker in glob(spark, join(pattern, COMMIT_MARKER))]


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target`` within one file system. The target must not exist."""
    fs, source_path = get_fs_and_path(spark, source)
    make_folder(spark, parent(target))
    if exists(spark, target) or not fs.rename(
        source_path, get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Create a small JSON file atomically by writing a temporary file and renaming it."""
    fs, temp_path = get_fs_and_path(spark, f"{path}.draft")
    stream = fs.create(temp_path)
    stream.write(json.dumps(content).encode())
    stream.close()
    move(spark, f"{path}.draft", path)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a file written by ``write_json``, or return an empty dict if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame to represent a missing folder. ``limit(0)`` tells the optimiser that it is empty."""
    return spark.createDataFrame([], schema).limit(0)
