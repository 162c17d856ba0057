"""Helpers for running this package's Python functions over Arrow batches on executors."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmloom.llm.arrays import run_start_mask
from filmloom.llm.texts import TEXT_CHUNK_BYTES, Texts, iter_chunk_slices
from filmloom.operators.reshape import unique_column_name
from filmloom.sources import files
from filmloom.sources.scratch import shared_folder

Columns = dict[str, np.ndarray | pa.Array | list]
T = TypeVar("T")

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()
# Per-worker cache of objects shared between tasks, keyed by stage id. Holds only the most recent stage.
_stage_cache: dict[int, dict] = {}


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application, whether or not it is installed there."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        root = Path(__file__).resolve().parents[1]
        zip_buffer = io.BytesIO()
        # If the library was imported from an archive, ``--py-files`` has already distributed it.
        if root.is_dir():
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for module in root.rglob("*.py"):
                    archive.writestr(
                        module.relative_to(root.parent).as_posix(), module.read_bytes()
                    )
            path = files.join(
                shared_folder(spark), f"{root.name}-{uuid.uuid4().hex}.zip"
            )
            filesystem, location = files.get_fs_and_path(spark, path)
            stream = filesystem.create(location)
            stream.write(zip_buffer.getvalue())
            stream.close()
            filesystem.deleteOnExit(location)
            sc.addPyFile(filesystem.makeQualified(location).toUri().toString())
        _shipped_app_ids.add(sc.applicationId)


def _enter_stage() -> dict:
    """Return the current stage's cache. Workers are reused, so free earlier stages' memory when the stage changes."""
    stage_id = TaskContext.get().stageId()
    if stage_id not in _stage_cache:
        _stage_cache.clear()
        pa.default_memory_pool().release_unused()
    return _stage_cache.setdefault(stage_id, {})


def get_or_create_for_stage(factory: Callable[..., T], *args) -> T:
    """Return ``factory(*args)``, cached across this worker's tasks in the current stage."""
    cache = _enter_stage()
    if (factory, args) not in cache:
        cache[factory, args] = factory(*args)
    return cache[factory, args]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.RecordBatch.from_arrays(
        [to_array(columns[field.name], field.type) for field in schema], schema=schema
    )


def _prepare_arrow_udf(
    spark: SparkSession, schema: str | StructType
) -> tuple[StructType, pa.Schema]:
    ship_library(spark)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of columns."""
    spark_schema, arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)

    def apply(batches):
        _enter_stage()
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(apply, spark_schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns a dict of columns. Group sizes must be bounded."""
    spark_schema, arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)),
        spark_schema,
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, for two DataFrames cogrouped by ``keys``. Keys missing from ``left`` produce no rows."""
    spark_schema, arrow_schema = _prepare_arrow_udf(left.sparkSession, schema)

    def apply(left_group, right_group):
        return (
            pa.table(_to_record_batch(func(left_group, right_group), arrow_schema))
            if len(left_group)
            else arrow_schema.empty_table()
        )

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(apply, spark_schema)
    )


def with_text_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    text_col: str,
    *extra_cols: Column,
    piece_bytes: int = TEXT_CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``func(texts, *extra_cols)`` computes per row, replacing any with the same name.

    ``func`` receives chunks of bounded size. Only its input columns are serialized to Python, and there is no shuffle.
    """
    spark_schema, arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)

    def apply(texts, *extra_arrays):
        _enter_stage()
        batches = [
            _to_record_batch(
                func(
                    Texts.of(texts[row_slice]),
                    *(array[row_slice] for array in extra_arrays),
                ),
                arrow_schema,
            )
            for row_slice in iter_chunk_slices(texts, piece_bytes)
        ]
        return (
            pa.concat_batches(batches).to_struct_array()
            if batches
            else pa.array([], pa.struct(arrow_schema))
        )

    struct_col = unique_column_name(df, "computed")
    computed = df.withColumn(
        struct_col,
        arrow_udf(apply, spark_schema)(col(text_col).cast("string"), *extra_cols),
    )
    return computed.withColumns(
        {name: col(struct_col)[name] for name in spark_schema.names}
    ).drop(struct_col)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into batches of at most ``max_rows`` rows."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int, *keys: str
) -> Iterator[pa.Table]:
    """Coalesce batches into tables of about ``min_rows`` rows. Consecutive rows with equal ``keys`` stay together."""
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch)
        if num_rows < min_rows:
            continue
        table = pa.Table.from_batches(buffered)
        split_idx = (
            np.flatnonzero(run_start_mask(*(table[key].to_numpy() for key in keys)))[-1]
            if keys
            else num_rows
        )
        if split_idx:
            yield table[:split_idx]
            buffered = table[split_idx:].to_batches()
            num_rows = num_rows - split_idx
    if num_rows:
        yield pa.Table.from_batches(buffered)
