"""Append-only JSON Lines caches that make lookups resumable."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from filmloom.sources import files
from filmloom.sources.scratch import materialize, materialize_unless_small


def lookup_timestamp() -> Column:
    """Return the current UTC time as an ISO 8601 literal, fixed at plan time so task retries get the same value."""
    return lit(datetime.now(UTC).isoformat(timespec="seconds"))


@dataclass(frozen=True)
class LookupCache:
    """A cache of lookup results keyed by ``key``, stored as UTF-8 JSON Lines with an explicit schema.

    Each append writes its own batch directory, which is visible only once committed. An interrupted run
    therefore leaves no partial data for a later run to read or duplicate.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]

    def _batches(self) -> list[str]:
        return files.list_committed_folders(
            self.spark, files.join(self.folder, "batch-*")
        )

    def read(self) -> DataFrame:
        """Read all committed records, or return an empty DataFrame if the cache does not exist."""
        batches = self._batches()
        if not batches:
            return files.empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema).option("mode", "FAILFAST").json(batches)
        )

    def append(self, records: DataFrame) -> None:
        """Write the records as a new batch."""
        batch_path = files.join(
            self.folder, f"batch-{len(self._batches()):06d}-{uuid.uuid4().hex[:8]}"
        )
        records.write.options(
            ignoreNullFields=False, **files.COMMIT_MARKER_OPTIONS
        ).json(batch_path)

    def fill(
        self, requested_keys: DataFrame, lookup_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Resolve cache misses with ``lookup_fn``, cache the results and return all records for ``requested_keys``."""
        key_columns = list(self.key)
        if not self._batches():
            self.append(lookup_fn(requested_keys))
            return self.read()
        missing_keys = materialize_unless_small(
            requested_keys.join(self.read(), key_columns, "left_anti"), "missing"
        )
        if not missing_keys.isEmpty():
            new_records = materialize(lookup_fn(missing_keys), "answers")
            # Keys that cannot be resolved yet miss the cache on every run, so avoid writing empty batches for them.
            if not new_records.isEmpty():
                self.append(new_records)
        cached_records = self.read()
        return cached_records.join(requested_keys, key_columns, "left_semi").select(
            *cached_records.columns
        )
