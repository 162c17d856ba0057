"""Replay a stored log in batches to backfill a stream or reproduce a run."""

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, unix_micros

from filmloom.sources import files

DELIVERY_COLUMN = "delivery"
MICROSECONDS_PER_DAY = 86_400_000_000
SOURCE_FILES = "_source_files.json"
# A batch can stay staged indefinitely, and by default the file source skips files a week older than the newest.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


def utc_epoch_day(timestamp_col: str) -> Column:
    """Return the number of UTC days since the epoch, regardless of the session time zone."""
    micros = unix_micros(timestamp_col)
    return (
        (micros - pmod(micros, lit(MICROSECONDS_PER_DAY))) / MICROSECONDS_PER_DAY
    ).cast("long")


class LogReplayer:
    """Partition a growing log by an integer ``delivery`` column and move the partitions to an inbox in order.

    Each run stages the new rows in its own directory, committed by writing a manifest of the log's files.
    Partitions are moved by rename, so an interrupted replay resumes with those still pending.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.stagings = files.join(folder, "stagings")
        self.inbox = files.join(folder, "inbox")

    def _staged(self) -> list[str]:
        return [
            files.parent(path)
            for path in files.glob(
                self.spark, files.join(self.stagings, "*", SOURCE_FILES)
            )
        ]

    def prepare(
        self,
        log: DataFrame,
        position_col: str,
        assign_deliveries: Callable[[DataFrame], DataFrame],
        file_format: str,
    ) -> None:
        """Apply ``assign_deliveries`` to the not yet staged rows of the Parquet table ``log`` and stage the result.

        Only new files are read. If earlier files were rewritten or compacted, an anti join on the unique
        column ``position_col`` excludes rows that are already staged.
        """
        files.make_folder(self.spark, self.inbox)
        staged_dirs = self._staged()
        previous_manifest = (
            files.read_json(self.spark, files.join(staged_dirs[-1], SOURCE_FILES))
            if staged_dirs
            else {}
        )
        current_manifest = {
            path: files.version(self.spark, path)
            for path in files.list_input_files(log)
        }
        if not (
            new_files := [
                path
                for path, version in current_manifest.items()
                if previous_manifest.get(path) != version
            ]
        ):
            return
        new_rows = self.spark.read.schema(log.schema).parquet(
            *map(files.literal, new_files)
        )
        if not previous_manifest.items() <= current_manifest.items():
            staged_positions = self.spark.read.parquet(
                *(files.join(staging_dir, "positions") for staging_dir in staged_dirs)
            )
            new_rows = new_rows.join(staged_positions, position_col, "left_anti")
        staging_dir = files.join(
            self.stagings, f"{len(staged_dirs):06d}-{uuid.uuid4().hex[:8]}"
        )
        new_rows.select(position_col).write.parquet(
            files.join(staging_dir, "positions")
        )
        assign_deliveries(new_rows).write.format(file_format).partitionBy(
            DELIVERY_COLUMN
        ).save(files.join(staging_dir, "waiting"))
        files.write_json(
            self.spark, files.join(staging_dir, SOURCE_FILES), current_manifest
        )

    def __iter__(self) -> Iterator[None]:
        """Yield whenever the inbox may contain unprocessed files: at the start of a rerun and after each delivery."""
        if files.glob(self.spark, files.join(self.inbox, "*")):
            yield
        pending: dict[int, list[tuple[str, str]]] = {}
        for staging_dir in self._staged():
            for partition_path in files.glob(
                self.spark, files.join(staging_dir, "waiting", f"{DELIVERY_COLUMN}=*")
            ):
                pending.setdefault(int(partition_path.rsplit("=", 1)[1]), []).append(
                    (partition_path, files.base_name(staging_dir))
                )
        for delivery_id, partitions in sorted(pending.items()):
            for partition_path, staging_dir in partitions:
                files.move(
                    self.spark,
                    partition_path,
                    files.join(
                        self.inbox, f"{DELIVERY_COLUMN}-{delivery_id}-of-{staging_dir}"
                    ),
                )
            yield
