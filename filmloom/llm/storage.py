"""Binary file I/O on shared storage from within Spark tasks.

Each task attempt writes uniquely named files and reports them in its output rows. Only files listed in
a committed table are valid, so a failed or duplicate attempt cannot corrupt the result.
"""

import json
import mmap
import os
import struct
import uuid
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import SparkSession

from filmloom.sources import files

ARRAYS_MAGIC = b"FLARRAY1"
ARRAYS_HEADER = struct.Struct("<8sQ")
ALIGNMENT = 64
MAPPED_FILES, LOADED_FILES = 256, 4


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves the same way on every node."""
    filesystem, location = files.get_fs_and_path(spark, path)
    return filesystem.makeQualified(location).toString()


def create_folder(spark: SparkSession, path: str) -> str:
    """Create the folder for a new archive or index and return its qualified path. Fail if it is not empty."""
    filesystem, location = files.get_fs_and_path(spark, path)
    if filesystem.exists(location) and len(filesystem.listStatus(location)):
        raise FileExistsError(f"{path} is not empty")
    filesystem.mkdirs(location)
    return qualify_path(spark, path)


def make_attempt_filename(stem: str, suffix: str) -> str:
    """Generate a filename that is unique across tasks and task attempts."""
    return f"{stem}-{uuid.uuid4().hex[:16]}{suffix}"


def _is_local_path(path: str) -> bool:
    return path.startswith(("file:", "/"))


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if _is_local_path(path):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, location = _resolve(path)
    filesystem.create_dir(files.parent(location))
    return filesystem.open_output_stream(location, compression=None)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, location = _resolve(path)
    return filesystem.open_input_file(location)


def _padding(size: int) -> bytes:
    return bytes(-size % ALIGNMENT)


def _build_header(metadata: dict[str, tuple]) -> bytes:
    metadata_json = json.dumps(metadata).encode()
    header = ARRAYS_HEADER.pack(ARRAYS_MAGIC, len(metadata_json)) + metadata_json
    return header + _padding(len(header))


def save_arrays(path: str, **arrays: np.ndarray) -> None:
    """Write named arrays uncompressed and aligned, after a JSON header of their dtypes, shapes and offsets."""
    metadata, offset = {}, 0
    for name, array in arrays.items():
        metadata[name] = (array.dtype.str, array.shape, offset)
        offset += array.nbytes + len(_padding(array.nbytes))
    with create(path) as file:
        file.write(_build_header(metadata))
        for array in arrays.values():
            file.write(np.ascontiguousarray(array).reshape(-1).view(np.uint8))
            file.write(_padding(array.nbytes))


def save_vector(
    path: str, name: str, dtype: np.dtype, length: int, parts: Iterable[np.ndarray]
) -> None:
    """Stream a vector's consecutive ``parts`` in the ``save_arrays`` format, so it need not fit in memory."""
    with create(path) as file:
        file.write(_build_header({name: (dtype.str, (length,), 0)}))
        for part in parts:
            file.write(np.ascontiguousarray(part, dtype).view(np.uint8))


def _parse_array_views(content: mmap.mmap | bytes, path: str) -> dict[str, np.ndarray]:
    magic, metadata_size = ARRAYS_HEADER.unpack_from(content)
    if magic != ARRAYS_MAGIC:
        raise ValueError(f"{path} is not an array file")
    header_size = ARRAYS_HEADER.size + metadata_size
    start = header_size + len(_padding(header_size))
    metadata = json.loads(content[ARRAYS_HEADER.size : header_size])
    return {
        name: np.ndarray(shape, dtype, content, start + offset)
        for name, (dtype, shape, offset) in metadata.items()
    }


@lru_cache(maxsize=MAPPED_FILES)
def _mmap_arrays(location: str) -> dict[str, np.ndarray]:
    with open(location, "rb") as file:
        return _parse_array_views(
            mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), location
        )


@lru_cache(maxsize=LOADED_FILES)
def _read_arrays(path: str) -> dict[str, np.ndarray]:
    with open_file(path) as file:
        return _parse_array_views(file.read(), path)


def distribute_files(spark: SparkSession, paths: Iterable[str]) -> None:
    """Distribute files that every task will memory-map. Their names must come from ``make_attempt_filename``.

    Remote files cannot be memory-mapped, so Spark downloads them once per executor, including replacement executors.
    """
    for path in paths:
        if not _is_local_path(path):
            spark.sparkContext.addFile(
                files.get_fs_and_path(spark, path)[1].toUri().toString()
            )


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """Memory-map arrays written by ``save_arrays``. Pages are loaded on demand and shared between processes.

    A remote file that was not passed to ``distribute_files`` is read into memory instead, with a small LRU cache.
    """
    if _is_local_path(path):
        return _mmap_arrays(_resolve(path)[1])
    if TaskContext.get() and os.path.exists(
        local_path := SparkFiles.get(files.base_name(path))
    ):
        return _mmap_arrays(local_path)
    return _read_arrays(path)
