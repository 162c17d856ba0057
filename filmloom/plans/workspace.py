"""Manage a job's inputs, outputs and table lineage."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from filmloom.functions.text import ColumnOrName
from filmloom.plans.catalog import MIN_RUNTIME, Catalog
from filmloom.sources import files
from filmloom.sources.caches import LookupCache
from filmloom.sources.layers import DumpLayer, Layer, ParquetLayer, find_layer
from filmloom.sources.results import write_csv
from filmloom.sources.scratch import new_folder
from filmloom.sources.tables import Table

Job = Callable[..., DataFrame]
T = TypeVar("T")
MAX_CONCURRENT_STEPS = 8
SOURCES = "sources"
CLEAN = "clean"
TABLES = "tables"
# Metadata key identifying the latest merge of an input batch into a cleaned table.
LAST_MERGE = "last_merge"


class Workspace:
    """The input directory, output directory and job ``options`` for a run.

    ``data_dir`` holds the inputs as ``NAME.parquet``, or the catalog as dumps. Under ``out_dir``,
    ``raw/`` holds converted dumps, ``clean/`` the cleaned catalog, ``tables/`` unrounded results for
    downstream jobs, ``results/`` CSV reports, ``caches/`` lookup caches and ``streams/`` the streaming runs.
    If ``out_dir`` is omitted, a new scratch directory is allocated on first use.

    Each table is stored with the job's options and the versions of all its upstream inputs and results.
    It is reused only while these are still current.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.options = options
        self.inputs = ParquetLayer("input", self.data_dir, delivered=True)
        self._out_dir = str(out_dir) if out_dir else None
        self._out_dir_lock = Lock()
        self._versions_used: dict[str, str] = {}

    @property
    def out_dir(self) -> str:
        with self._out_dir_lock:
            self._out_dir = self._out_dir or new_folder(self.spark, "run")
        return self._out_dir

    def path(self, *parts: str) -> str:
        """Return a path under the output directory."""
        return files.join(self.out_dir, *parts)

    def layer(self, name: str) -> ParquetLayer:
        """Return the Parquet layer in the output subdirectory ``name``."""
        return ParquetLayer(name, self.path(name))

    def _source_layer(self, name: str) -> Layer | None:
        raw_layers = [self.layer("raw")] if self._out_dir else []
        return find_layer(
            self.spark,
            [self.inputs, *raw_layers, DumpLayer("tsv", self.data_dir)],
            name,
        )

    def has_source(self, table: Table) -> bool:
        """Return whether the table exists in any source layer."""
        return self._source_layer(table.name) is not None

    def source(self, table: Table) -> DataFrame:
        """Read a raw input table from Parquet, falling back to its dump."""
        layer = self._source_layer(table.name)
        if layer is None:
            raise FileNotFoundError(f"no table {table.name} in {self.data_dir}")
        if (key := f"{SOURCES}/{table.name}") not in self._versions_used:
            self._versions_used[key] = layer.version(self.spark, table.name)
        return layer.read(self.spark, table.name, table.schema)

    def _version(self, key: str) -> str | None:
        kind, name = key.split("/")
        if kind == SOURCES:
            layer = self._source_layer(name)
            return layer and layer.version(self.spark, name)
        if kind == LAST_MERGE:
            return (
                self.layer(CLEAN).note(self.spark, name).get(LAST_MERGE, "")
                if self._out_dir
                else ""
            )
        return self.layer(kind).note(self.spark, name).get("version")

    def _current_note(self, kind: str, name: str) -> dict | None:
        """Return a stored table's metadata, or None if the table is missing or an upstream version has changed."""
        if not self._out_dir or not self.layer(kind).holds(self.spark, name):
            return None
        metadata = self.layer(kind).note(self.spark, name)
        unchanged = (
            self._version(key) in (version, None)
            for key, version in metadata.get("derived_from", {}).items()
        )
        return metadata if all(unchanged) else None

    def _record_use(self, kind: str, name: str, metadata: dict) -> None:
        self._versions_used.update(metadata.get("derived_from", {}))
        # Cleaning is idempotent, so a cleaned table is tracked by its input versions rather than its own.
        if kind != CLEAN:
            self._versions_used[f"{kind}/{name}"] = metadata.get("version")

    def is_stored(self, name: str, kind: str = TABLES) -> bool:
        """Return whether the table is stored and up to date."""
        return self._current_note(kind, name) is not None

    def stored(
        self, name: str, kind: str = TABLES, schema: str | None = None, **options
    ) -> DataFrame | None:
        """Read a stored table, or return None if it is missing, stale or was built with conflicting ``options``."""
        metadata = self._current_note(kind, name)
        if metadata is None or any(
            metadata.get("options", {}).get(key, value) != value
            for key, value in options.items()
        ):
            return None
        self._record_use(kind, name, metadata)
        return self.layer(kind).read(self.spark, name, schema)

    def store(self, name: str, df: DataFrame, kind: str = TABLES) -> DataFrame:
        """Overwrite the table ``name`` and return the stored DataFrame."""
        lineage = {
            key: version
            for key, version in self._versions_used.copy().items()
            if key != f"{kind}/{name}"
        }
        if kind == CLEAN:
            lineage = {
                key: version
                for key, version in lineage.items()
                if key.startswith(SOURCES)
            }
        metadata = {
            "version": uuid.uuid4().hex,
            "options": self.options,
            "derived_from": lineage,
        }
        stored_df = self.layer(kind).write(df, name, metadata)
        self._record_use(kind, name, metadata)
        return stored_df

    def stored_clean(self, table: Table) -> DataFrame | None:
        """Read the table from the clean layer, or return None if its current input has not been cleaned yet."""
        key = f"{LAST_MERGE}/{table.name}"
        self._versions_used[key] = self._version(key)
        return self.stored(table.name, CLEAN, table.schema)

    @cached_property
    def catalog(self) -> Catalog:
        """The cleaned catalog views. The ``min_runtime`` option sets the minimum runtime of a feature film."""
        return Catalog(
            self.source,
            self.stored_clean,
            min_runtime=self.options.get("min_runtime", MIN_RUNTIME),
        )

    def run(self, job: Job, **options) -> DataFrame:
        """Run another job with the same input and output directories."""
        return job(self.spark, self.data_dir, self.out_dir, **options)

    def stored_or(
        self, name: str, compute_fn: Callable[[], DataFrame], **options
    ) -> DataFrame:
        """Return the ``stored`` result of an earlier job, falling back to ``compute_fn``."""
        stored_df = self.stored(name, **options)
        return compute_fn() if stored_df is None else stored_df

    def result_of(self, job: Job) -> DataFrame:
        """Return a job's stored result. If it is missing or stale, run the job with its previous options first."""
        name, tables = job.__name__, self.layer(TABLES)

        def rebuild() -> DataFrame:
            result = self.run(job, **tables.note(self.spark, name).get("options", {}))
            self._record_use(TABLES, name, tables.note(self.spark, name))
            return result

        return self.stored_or(name, rebuild)

    def result_folder(self, name: str) -> str:
        """Return the output directory of the CSV result ``name``."""
        return self.path("results", name)

    def publish(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[ColumnOrName] = (),
        decimals: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the CSV result ``name``, sorted by ``order_by`` and rounded according to ``decimals``."""
        write_csv(df, self.result_folder(name), order_by, decimals)

    def deliver(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[ColumnOrName] = (),
        decimals: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Store a result, publish it as CSV without recomputing it, and return the stored table."""
        stored_df = self.store(name, df)
        self.publish(name, stored_df, order_by, decimals)
        return stored_df

    def cache(self, name: str, schema: str, key_columns: Sequence[str]) -> LookupCache:
        """Return the lookup cache ``name``, which persists across runs."""
        return LookupCache(self.spark, self.path("caches", name), schema, key_columns)

    def together(self, *steps: Callable[[], T]) -> list[T]:
        """Run independent steps in a thread pool so that their Spark jobs execute concurrently."""
        with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(step))
                for step in steps
            ]
            return [future.result() for future in futures]
