"""Versioned Parquet tables with atomic micro-batch updates, so readers never see missing or partial data."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filmloom.sources import files

SLOTS = ("a", "b")
VERSION_MARKER_PREFIX = "_version-"


def _list_committed_slots(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    markers = files.glob(spark, files.join(folder, "*", f"{VERSION_MARKER_PREFIX}*"))
    return [
        (
            int(files.base_name(path).removeprefix(VERSION_MARKER_PREFIX)),
            files.parent(path),
        )
        for path in markers
    ]


def _write_slot(df: DataFrame, slot: str, version: int) -> None:
    df.write.mode("overwrite").parquet(slot)
    files.touch(df.sparkSession, files.join(slot, f"{VERSION_MARKER_PREFIX}{version}"))


@dataclass(frozen=True)
class VersionedTable:
    """A double-buffered table. Each version is written to the inactive slot, then committed with a marker file."""

    spark: SparkSession
    folder: str
    schema: str | StructType

    def _current(self) -> tuple[int, str | None]:
        return max(_list_committed_slots(self.spark, self.folder), default=(-1, None))

    def version(self) -> int:
        """Return the current version number, or -1 before the first commit."""
        return self._current()[0]

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame before the first commit."""
        _, slot = self._current()
        if slot is None:
            return files.empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(slot)

    def commit(self, df: DataFrame, version: int) -> None:
        """Commit ``df`` as the new version. It may be derived from the current version."""
        _, active_slot = self._current()
        inactive_slot = next(
            slot for slot in SLOTS if slot != files.base_name(active_slot or "")
        )
        _write_slot(df, files.join(self.folder, inactive_slot), version)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A base table plus one small delta per subsequent batch, combined by ``merge`` at read time.

    ``merge`` reduces rows to one per key and must give the same result applied incrementally or all at once.
    Deltas are compacted into the base only after ``max_deltas`` accumulate; their folders are then reused.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    max_deltas: int = 32

    @property
    def _base(self) -> VersionedTable:
        return VersionedTable(self.spark, files.join(self.folder, "base"), self.schema)

    def _deltas(self) -> dict[int, str]:
        base_version = self._base.version()
        return {
            n: slot
            for n, slot in _list_committed_slots(
                self.spark, files.join(self.folder, "deltas")
            )
            if n > base_version
        }

    def version(self) -> int:
        """Return the last committed batch id, or -1 before the first commit."""
        return max(self._deltas(), default=self._base.version())

    def read(self) -> DataFrame:
        """Read the current snapshot by merging the base with its deltas."""
        base = self._base.read()
        deltas = self._deltas().values()
        return (
            self.merge(base.union(self.spark.read.schema(self.schema).parquet(*deltas)))
            if deltas
            else base
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch idempotently, skipping it if it is already committed. Batch ids must be increasing."""
        if batch_id <= self.version():
            return
        deltas = self._deltas()
        if len(deltas) < self.max_deltas:
            _write_slot(
                self.merge(batch_df),
                files.join(self.folder, "deltas", str(len(deltas))),
                batch_id,
            )
        else:
            self._base.commit(self.merge(self.read().unionByName(batch_df)), batch_id)
