"""A string-to-small-integer lookup table, stored as sorted 64-bit digests that executors memory-map.

A probe is a binary search on the digests. Each match is verified against the stored string, so hash
collisions never cause false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64
from xxhash import xxh64_intdigest

from filmloom.llm import storage
from filmloom.llm.arrays import find_sorted, concat_ranges
from filmloom.llm.tasks import Columns, map_groups
from filmloom.llm.texts import Texts, binary_array
from filmloom.sources import files

# Must match the seed of Spark's ``xxhash64``, which computes the stored digests.
SPARK_SEED = 42
ABSENT = -1


@dataclass(frozen=True)
class DigestArray:
    """A file-backed digest array, sharded by digest modulo the shard count. Empty shards have no file."""

    paths: Sequence[str | None]
    digest_bits: int = 64

    def probe(self, strings: list[bytes]) -> np.ndarray:
        """Return the value stored for each string, or ``ABSENT`` if it is not found."""
        digests = np.fromiter(
            map(xxh64_intdigest, strings, repeat(SPARK_SEED)), np.uint64, len(strings)
        )
        digests = digests.view(np.int64) >> (64 - self.digest_bits)
        query_strings = pa.array(strings, pa.large_binary())
        shard_ids = digests % len(self.paths)
        values = np.full(len(strings), ABSENT, np.int8)
        for shard_id in np.unique(shard_ids):
            if self.paths[shard_id] is None:
                continue
            shard = storage.map_arrays(self.paths[shard_id])
            query_idx = np.flatnonzero(shard_ids == shard_id)
            match_starts, match_counts = find_sorted(
                shard["digests"], digests[query_idx]
            )
            query_idx = np.repeat(query_idx, match_counts)
            entry_idx = concat_ranges(match_starts, match_counts)
            stored_strings = binary_array(shard["strings"], shard["bounds"]).take(
                entry_idx
            )
            is_match = pc.equal(stored_strings, query_strings.take(query_idx)).to_numpy(
                zero_copy_only=False
            )
            values[query_idx[is_match]] = shard["values"][entry_idx[is_match]]
        return values


def _write_shard(entries: pa.Table, folder: str) -> Columns:
    entries = entries.sort_by("digest")
    shard_id = entries["shard"][0].as_py()
    strings = Texts.of(entries["string"])
    filename = storage.make_attempt_filename(f"digests-{shard_id:05d}", ".arrays")
    storage.save_arrays(
        files.join(folder, filename),
        digests=entries["digest"].to_numpy(),
        values=entries["value"].to_numpy(),
        bounds=strings.bounds,
        strings=strings.codes,
    )
    return {"shard": [shard_id], "name": [filename]}


def write_digest_array(
    entries: DataFrame, folder: str, num_shards: int, digest_bits: int = 64
) -> list[str | None]:
    """Write each distinct ``string`` with its maximum ``value`` (0 to 127) and return each shard's filename."""
    deduplicated = entries.groupBy("string").agg(
        F.max("value").cast("byte").alias("value")
    )
    hashed = deduplicated.withColumn(
        "digest", shiftright(xxhash64("string"), 64 - digest_bits)
    )
    sharded = hashed.withColumn("shard", pmod("digest", lit(num_shards)))
    shard_files = map_groups(
        sharded,
        "shard",
        partial(_write_shard, folder=folder),
        "shard long, name string",
    )
    filenames = dict(shard_files.collect())
    return [filenames.get(shard_id) for shard_id in range(num_shards)]
