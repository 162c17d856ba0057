"""Store token ids as raw binary shards, with a minimal perfect hash index for lookup by document key.

Folder layout:

- ``shards/*.bin``: raw little-endian token ids, sorted by ascending key. A trainer can memory-map them directly.
- ``index/*.arrays``: one file per key bucket, containing a perfect hash function and, for each slot, the key's
  fingerprint and the shard, offset and length of its token ids.
- ``records``: the record locations as a Parquet table, used for scans.
- ``store.json``: a manifest with the token id dtype and the file names. It is written last.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    floor,
    lit,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from filmloom.llm import storage
from filmloom.llm.arrays import (
    lengths_to_offsets,
    mix64,
    run_start_mask,
    slice_by_budget,
)
from filmloom.llm.digest_array import SPARK_SEED
from filmloom.llm.perfect_hash import NO_SLOT, PerfectHash
from filmloom.llm.tasks import (
    Columns,
    get_or_create_for_stage,
    map_groups,
    map_partitions,
)
from filmloom.llm.texts import binary_array, iter_text_chunks
from filmloom.llm.tokenizing import Encoder
from filmloom.sources import files
from filmloom.sources.sizes import shuffle_partitions

MANIFEST_FILENAME = "store.json"
LOCATION_SCHEMA = "key long, shard int, offset long, length long"
LOCATION_COLUMNS = ("shard", "offset", "length")
FINGERPRINT_SEED = 1 << 32
TOKEN_ID_BATCH_SIZE = 1 << 20


def _hash_bucket(key: Column, num_buckets: int) -> Column:
    return pmod(shiftrightunsigned(xxhash64(key), 1), lit(num_buckets))


def _first_location_per_key(records: DataFrame) -> DataFrame:
    first_locations = (
        records.filter(col("key").isNotNull())
        .groupBy("key")
        .agg(F.min(struct(*LOCATION_COLUMNS)).alias("place"))
    )
    return first_locations.select("key", "place.*")


@dataclass(frozen=True)
class TokenStore:
    """Reader for a store written by ``write_token_store``. ``shard_starts`` holds each shard's global token offset."""

    folder: str
    id_type: str
    shards: Sequence[str | None]
    shard_starts: Sequence[int]
    buckets: Sequence[str | None]

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open the store at an absolute path or URI. Neither this method nor ``get`` requires a Spark session."""
        with storage.open_file(files.join(folder, MANIFEST_FILENAME)) as file:
            return cls(folder, **json.loads(file.read()))

    def _locate(self, bucket: int, keys: np.ndarray) -> Columns:
        """Look up the record locations for keys in one bucket, omitting keys that are not in the store."""
        if self.buckets[bucket] is None:
            return dict.fromkeys(("key", *LOCATION_COLUMNS), keys[:0])
        index = storage.map_arrays(
            files.join(self.folder, "index", self.buckets[bucket])
        )
        slots = PerfectHash(*(index[name] for name in PerfectHash._fields)).slots(keys)
        is_found = (slots != NO_SLOT) & (
            index["fingerprint"][slots] == mix64(keys, FINGERPRINT_SEED)
        )
        return {"key": keys[is_found]} | {
            name: index[name][slots[is_found]] for name in LOCATION_COLUMNS
        }

    def _ids(
        self, shard: np.ndarray, offset: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Read and concatenate the token ids at the given locations, coalescing adjacent records into one read."""
        bounds = lengths_to_offsets(length)
        itemsize = np.dtype(self.id_type).itemsize
        chunks = []
        run_starts = np.flatnonzero(run_start_mask(shard, offset - bounds[:-1]))
        for start, stop in zip(run_starts, [*run_starts[1:], len(length)]):
            with storage.open_file(
                files.join(self.folder, "shards", self.shards[shard[start]])
            ) as file:
                chunks.append(
                    file.read_at(
                        int(bounds[stop] - bounds[start]) * itemsize,
                        int(offset[start]) * itemsize,
                    )
                )
        if sum(map(len, chunks)) != bounds[-1] * itemsize:
            raise ValueError(f"a shard of {self.folder} is shorter than its index says")
        return np.frombuffer(b"".join(chunks), self.id_type)

    def get(self, key: int) -> np.ndarray | None:
        """Return a document's token ids using a constant-time lookup, or None if the key is not found."""
        bucket = (
            xxh64_intdigest(key.to_bytes(8, "little", signed=True), SPARK_SEED) >> 1
        ) % len(self.buckets)
        location = self._locate(bucket, np.array([key], np.int64))
        return (
            self._ids(*(location[name] for name in LOCATION_COLUMNS))
            if len(location["key"])
            else None
        )

    def _locate_batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            buckets = batch["bucket"].to_numpy()
            for bucket in np.unique(buckets):
                yield self._locate(bucket, keys[buckets == bucket])

    def _read_batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard_starts = np.array(self.shard_starts, np.int64)
        for batch in batches:
            for rows in slice_by_budget(
                batch["length"].to_numpy(), TOKEN_ID_BATCH_SIZE
            ):
                shard, offset, length = (
                    batch[name][rows].to_numpy() for name in LOCATION_COLUMNS
                )
                ids = binary_array(
                    self._ids(shard, offset, length).astype("<u4"),
                    4 * lengths_to_offsets(length),
                )
                yield {
                    "key": batch["key"][rows],
                    "start": shard_starts[shard] + offset,
                    "n_tokens": length,
                    "ids": ids,
                }

    def _records(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(LOCATION_SCHEMA).parquet(
            files.join(self.folder, "records")
        )

    def _read(self, locations: DataFrame, key: str) -> DataFrame:
        block_index = floor(col("offset") / TOKEN_ID_BATCH_SIZE)
        # Set the partition count explicitly: location rows are far smaller than the token ids they point to.
        partitioned = locations.repartition(
            shuffle_partitions(locations.sparkSession), "shard", block_index
        )
        schema = "key long, start long, n_tokens long, ids binary"
        records = map_partitions(
            partitioned.sortWithinPartitions("shard", "offset"),
            self._read_batches,
            schema,
        )
        return records.withColumnRenamed("key", key)

    def fetch(self, keys_df: DataFrame, key: str = "doc_id") -> DataFrame:
        """Look up each distinct ``key`` of ``keys_df`` in the index and return one row per key found.

        ``start`` is the document's global token offset, and ``ids`` holds its ``n_tokens`` token ids as
        little-endian unsigned 32-bit integers.
        """
        keys = keys_df.select(col(key).cast("long").alias("key")).dropna().distinct()
        keys = keys.withColumn(
            "bucket", _hash_bucket(col("key"), len(self.buckets))
        ).repartition("bucket")
        return self._read(
            map_partitions(
                keys.sortWithinPartitions("bucket"),
                self._locate_batches,
                LOCATION_SCHEMA,
            ),
            key,
        )

    def scan(self, spark: SparkSession, key: str = "doc_id") -> DataFrame:
        """Return all records, including those with duplicate or null keys, with the same schema as ``fetch``."""
        return self._read(self._records(spark), key)

    def unindexed(self, spark: SparkSession, key: str = "doc_id") -> DataFrame:
        """Return the records ``fetch`` cannot retrieve: those with null keys, and duplicates after a key's first."""
        records = self._records(spark)
        return self._read(
            records.join(
                _first_location_per_key(records), ["shard", "offset"], "left_anti"
            ),
            key,
        )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: Broadcast,
    id_type: str,
    end_id: int,
) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    filename = storage.make_attempt_filename(f"tokens-{shard:06d}", ".bin")
    encoder = get_or_create_for_stage(Encoder, definition.value, id_type)
    with storage.create(files.join(folder, "shards", filename)) as file:
        for batch in chain([first_batch], batches):
            lengths = []
            for texts in iter_text_chunks(batch["text"]):
                ids, token_counts = encoder.encode(texts, end_id)
                file.write(ids)
                lengths.append(token_counts)
            bounds = tokens_written + lengths_to_offsets(np.concatenate(lengths))
            tokens_written, locations = bounds[-1], {
                "offset": bounds[:-1],
                "length": np.diff(bounds),
            }
            yield {
                "key": batch["key"],
                "shard": [shard] * len(batch),
                "file": [filename] * len(batch),
                **locations,
            }


def _write_bucket(entries: pa.Table, folder: str) -> Columns:
    bucket = entries["bucket"][0].as_py()
    keys = entries["key"].to_numpy()
    perfect_hash = PerfectHash.of(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    locations = {
        name: entries[name].to_numpy()[slot_order] for name in LOCATION_COLUMNS
    }
    name = storage.make_attempt_filename(f"bucket-{bucket:06d}", ".arrays")
    fingerprints = mix64(keys[slot_order], FINGERPRINT_SEED)
    storage.save_arrays(
        files.join(folder, "index", name),
        fingerprint=fingerprints,
        **locations,
        **perfect_hash._asdict(),
    )
    return {"bucket": [bucket], "name": [name]}


def _write_index(records: DataFrame, folder: str, num_buckets: int) -> list[str | None]:
    entries = _first_location_per_key(records).withColumn(
        "bucket", _hash_bucket(col("key"), num_buckets)
    )
    bucket_files = map_groups(
        entries,
        "bucket",
        partial(_write_bucket, folder=folder),
        "bucket long, name string",
    )
    filenames = dict(bucket_files.collect())
    return [filenames.get(bucket) for bucket in range(num_buckets)]


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    keys_per_bucket: int = 2_000_000,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id``, and write the ids to a new folder by ascending integer ``key``.

    Token ids use 16 bits if the vocabulary fits, otherwise 32. A null text is treated as empty and yields only
    ``end_id``. Every row is stored: rows with duplicate keys are adjacent, ordered by text hash, and the index
    points to the first. Rows with null keys sort last and are not indexed. Other columns are ignored, and
    an empty DataFrame produces an empty store. Fingerprints are 64 bits wide, like the keys, so lookups
    have no false positives.
    """
    spark = docs.sparkSession
    with storage.open_file(storage.qualify_path(spark, tokenizer_file)) as file:
        definition = file.read().decode()
    id_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else "<u4"
    )
    folder = storage.create_folder(spark, folder)

    df = docs.select(
        col(key).cast("long").alias("key"), col(text).cast("string").alias("text")
    )
    # The source partition id breaks ties even between identical rows, so a hot key cannot cause an oversized shard.
    tiebreakers = {"content": xxhash64("text"), "origin": spark_partition_id()}
    sort_cols = [asc_nulls_last("key"), *tiebreakers]
    df = (
        df.withColumns(tiebreakers)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop(*tiebreakers)
    )
    settings = {
        "definition": spark.sparkContext.broadcast(definition),
        "id_type": id_type,
        "end_id": end_id,
    }
    locations = map_partitions(
        df,
        partial(_write_shard, folder=folder, **settings),
        f"{LOCATION_SCHEMA}, file string",
    )
    locations.write.parquet(files.join(folder, "records"))

    records = spark.read.schema(locations.schema).parquet(files.join(folder, "records"))
    summary = records.groupBy("shard", "file").agg(F.sum("length"), count("*"))
    shard_stats = {shard: stats for shard, *stats in summary.collect()}
    filenames, token_counts, row_counts = zip(
        *(
            shard_stats.get(shard, (None, 0, 0))
            for shard in range(max(shard_stats, default=0) + 1)
        )
    )
    num_buckets = max(
        1,
        math.ceil(sum(row_counts) / keys_per_bucket),
        min(sum(row_counts), shuffle_partitions(spark)),
    )
    manifest = {
        "id_type": id_type,
        "shards": filenames,
        "shard_starts": lengths_to_offsets(np.array(token_counts)).tolist(),
    }
    manifest["buckets"] = _write_index(records, folder, num_buckets)
    with storage.create(files.join(folder, MANIFEST_FILENAME)) as file:
        file.write(json.dumps(manifest).encode())
    return TokenStore.open(folder)
