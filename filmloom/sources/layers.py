"""Storage layers: folders of named tables, stored as Parquet or TSV dumps."""

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from filmloom.sources import files
from filmloom.sources.dumps import find_dump, read_dump
from filmloom.sources.tables import CATALOG

METADATA_FILE = "_note.json"


@dataclass(frozen=True)
class ParquetLayer:
    """Tables stored as ``FOLDER/NAME.parquet``.

    A table is visible only after its write commits, so an interrupted run never exposes partial data.
    ``delivered`` layers are populated by external tools, which write no commit marker.

    Overwrites are staged under ``spare/`` and then swapped in, so a failed write leaves the table
    unchanged. During the swap, the previous version is backed up under ``parked/`` and read from there.
    """

    name: str
    folder: str
    delivered: bool = False

    def path(self, table: str, *subfolder: str) -> str:
        return files.join(self.folder, *subfolder, f"{table}.parquet")

    def _location(self, spark: SparkSession, table: str) -> str:
        use_primary_path = self.delivered or files.exists(spark, self.path(table))
        return self.path(table) if use_primary_path else self.path(table, "parked")

    def holds(self, spark: SparkSession, table: str) -> bool:
        is_available = files.exists if self.delivered else files.is_committed
        return is_available(spark, self._location(spark, table))

    def version(self, spark: SparkSession, table: str) -> str:
        return files.version(spark, self._location(spark, table))

    def note(self, spark: SparkSession, table: str) -> dict:
        """Return the metadata stored with the table, or an empty dict if there is none."""
        return files.read_json(
            spark, files.join(self._location(spark, table), METADATA_FILE)
        )

    def read(
        self, spark: SparkSession, table: str, schema: str | None = None
    ) -> DataFrame:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(self._location(spark, table))

    def read_stream(
        self, spark: SparkSession, table: str, schema: str, **options
    ) -> DataFrame:
        """Read the table as a streaming file source."""
        # A glob pattern can match a single file, whereas a plain path must be a folder.
        pattern = files.join(self.folder, f"{{{table}.parquet}}")
        return spark.readStream.schema(schema).options(**options).parquet(pattern)

    def write(
        self, df: DataFrame, table: str, metadata: dict | None = None
    ) -> DataFrame:
        """Overwrite the table and read it back. The previous version stays under ``spare/`` until the next write."""
        spark = df.sparkSession
        current = self.path(table)
        staging = self.path(table, "spare")
        backup = self.path(table, "parked")
        if files.exists(spark, backup):
            files.move(
                spark, backup, staging if files.exists(spark, current) else current
            )
        df.write.mode("overwrite").options(
            **files.COMMIT_MARKER_OPTIONS, **files.COMPRESSION_OPTIONS
        ).parquet(staging)
        if metadata:
            files.write_json(spark, files.join(staging, METADATA_FILE), metadata)
        swap_moves = [(current, backup), (staging, current), (backup, staging)]
        for source, target in (
            swap_moves if files.exists(spark, current) else [(staging, current)]
        ):
            files.move(spark, source, target)
        return spark.read.schema(df.schema).parquet(current)


@dataclass(frozen=True)
class DumpLayer:
    """Catalogue tables stored as tab-separated dumps."""

    name: str
    folder: str

    def holds(self, spark: SparkSession, table: str) -> bool:
        return table in CATALOG and bool(find_dump(spark, self.folder, table))

    def version(self, spark: SparkSession, table: str) -> str:
        versions = " ".join(
            files.version(spark, path) for path in find_dump(spark, self.folder, table)
        )
        return hashlib.sha256(versions.encode()).hexdigest()

    def read(
        self, spark: SparkSession, table: str, schema: str | None = None
    ) -> DataFrame:
        """Read the table. Dumps always use the declared schema, so ``schema`` is ignored."""
        return read_dump(spark, find_dump(spark, self.folder, table), CATALOG[table])


Layer = ParquetLayer | DumpLayer


def find_layer(
    spark: SparkSession, layers: Iterable[Layer], table: str
) -> Layer | None:
    """Return the first layer that contains the table, or None. Data is never combined across layers."""
    return next((layer for layer in layers if layer.holds(spark, table)), None)
