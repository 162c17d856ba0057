"""Match page edits to titles and people in the entity dictionary."""

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    sha2,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from filmloom.functions.text import build_match_key, contains_any, extract_qualifier
from filmloom.operators.joins import salted_join
from filmloom.sources import files
from filmloom.sources.scratch import new_table_folder
from filmloom.sources.sizes import is_small, is_tiny, shuffle_partitions
from filmloom.streaming import messages
from filmloom.streaming.outputs import ParquetSink
from filmloom.streaming.replay import NO_FILE_AGE_LIMIT

# A batch with more distinct pages than this is large enough to justify shuffling the dictionary.
MAX_FILTER_KEYS = 50_000
# A qualified page title matches an entity only if the qualifier contains a keyword for the entity's kind.
KIND_QUALIFIERS = {
    "title": ("film", "tv", "series", "television", "movie"),
    "person": ("actor", "actress", "director", "filmmaker", "producer", "screenwriter"),
}
MATCH_SCHEMA = (
    "event_time timestamp, wiki string, title string, kind string, entity_id string, entity_name string, "
    "user_name string, bot boolean, url string"
)


def _join_dictionary(keyed_edits: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join edits to the dictionary, broadcasting it if it is small. Otherwise, filter it at the scan to the
    batch's join keys and salt the hot keys to spread their edits across all partitions.
    """
    if is_small(dictionary):
        return keyed_edits.join(broadcast(dictionary), "match_key")
    keyed_edits, dictionary = (
        df.withColumn("key_hash", xxhash64("match_key"))
        for df in (keyed_edits, dictionary)
    )
    key_counts = dict(
        keyed_edits.groupBy("key_hash")
        .count()
        .orderBy(desc("count"))
        .limit(MAX_FILTER_KEYS + 1)
        .collect()
    )
    if len(key_counts) <= MAX_FILTER_KEYS:
        dictionary = dictionary.filter(
            f"key_hash IN ({', '.join(f'{key}L' for key in key_counts)})"
            if key_counts
            else "false"
        )
    skew_threshold = sum(key_counts.values()) / (
        2 * shuffle_partitions(keyed_edits.sparkSession)
    )
    # Sources replay a batch in the same order, so this ID is safe for salting duplicate messages.
    numbered_edits = keyed_edits.withColumn("message_no", monotonically_increasing_id())
    hot_keys = [
        key for key, count in key_counts.items() if count > max(skew_threshold, 1)
    ]
    return salted_join(
        numbered_edits, dictionary, ["key_hash", "match_key"], hot=hot_keys
    )


def with_match_keys(pages: DataFrame) -> DataFrame:
    """Add ``match_key`` and ``qualifier`` columns derived from ``title``."""
    return pages.withColumns(
        {"match_key": build_match_key("title"), "qualifier": extract_qualifier("title")}
    )


def qualifier_matches_kind() -> Column:
    """Return a predicate that checks whether a page's ``qualifier`` is compatible with an entity's ``kind``."""
    is_compatible = col("qualifier") == ""
    for kind, keywords in KIND_QUALIFIERS.items():
        is_compatible |= (col("kind") == kind) & contains_any("qualifier", keywords)
    return is_compatible


def match_edits(edits: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Match a batch of edits to the materialized dictionary by name and compatible kind.

    Return one ``MATCH_SCHEMA`` row per edit-entity pair.
    """
    keyed_edits = with_match_keys(
        edits.select("event_time", "wiki", "title", "user", "bot", "url")
    )
    return (
        _join_dictionary(keyed_edits, dictionary)
        .filter(qualifier_matches_kind())
        .select(
            "event_time",
            "wiki",
            "title",
            "kind",
            "entity_id",
            "entity_name",
            col("user").alias("user_name"),
            coalesce("bot", lit(False)).alias("bot"),
            "url",
        )
    )


def _edits_with_file_id(records: DataFrame) -> DataFrame:
    return messages.decode_edits(
        records.withColumn("file_id", sha2("_metadata.file_name", 256)), ["file_id"]
    )


@dataclass(frozen=True)
class _DictionarySubsets:
    """Subsets of the dictionary, each limited to the match keys in one backlog file.

    Both the batch count and the dictionary grow with the data. On first use, a single join partitions the
    entries by file, so each batch reads only the entries it needs.
    """

    backlog: DataFrame
    dictionary: DataFrame

    @cached_property
    def _folder(self) -> str:
        folder = new_table_folder(self.backlog.sparkSession, "excerpts")
        file_keys = (
            _edits_with_file_id(self.backlog)
            .select("file_id", build_match_key("title").alias("wanted"))
            .distinct()
        )
        # A file's unmatched keys deduplicate to one null row, so a file with no matches still gets a partition.
        entries = file_keys.join(
            self.dictionary, col("wanted") == col("match_key"), "left"
        ).drop("wanted")
        entries.repartition("file_id").distinct().write.partitionBy("file_id").parquet(
            folder
        )
        return folder

    def for_batch(self, edits: DataFrame) -> DataFrame:
        """Return the subset for a single-file batch, or the full dictionary if the file arrived after the backlog."""
        spark = edits.sparkSession
        first_row = edits.select("file_id").first()
        if first_row is None:
            return self.dictionary.limit(0)
        path = files.join(self._folder, f"file_id={first_row.file_id}")
        return (
            spark.read.schema(self.dictionary.schema).parquet(path)
            if files.exists(spark, path)
            else self.dictionary
        )


@dataclass(frozen=True)
class MatchLog:
    """A stream's matches, written once to ``FOLDER/matches`` and shared by all downstream aggregations.

    Each batch is an immutable subdirectory committed by an atomic rename.
    """

    folder: str

    @property
    def _output(self) -> ParquetSink:
        return ParquetSink(self.folder, "matches")

    def writer(
        self,
        records: DataFrame,
        dictionary: DataFrame,
        backlog: DataFrame | None = None,
    ) -> DataStreamWriter:
        """Return an unstarted writer that matches the edits in the ``records`` stream and stores the result.

        If the stream reads one file per batch, pass a scan of the existing files as ``backlog`` to read the
        dictionary once instead of once per file. In that case the dictionary rows must be distinct.
        """
        subsets = (
            None
            if backlog is None or is_tiny(dictionary)
            else _DictionarySubsets(backlog, dictionary)
        )
        edits = (
            _edits_with_file_id(records) if subsets else messages.decode_edits(records)
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_path = files.join(self._output.path, f"batch-{batch_id:08d}")
            if not files.exists(batch_df.sparkSession, batch_path):
                temp_path = files.join(self.folder, "drafts", uuid.uuid4().hex)
                match_edits(
                    batch_df, subsets.for_batch(batch_df) if subsets else dictionary
                ).write.parquet(temp_path)
                files.move(batch_df.sparkSession, temp_path, batch_path)

        return self._output.checkpointed(edits.writeStream.foreachBatch(write_batch))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        files.make_folder(spark, self._output.path)
        return (
            spark.readStream.schema(MATCH_SCHEMA)
            .options(recursiveFileLookup=True, **NO_FILE_AGE_LIMIT)
            .parquet(self._output.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all matches written so far."""
        if not files.exists(spark, self._output.path):
            return files.empty_table(spark, MATCH_SCHEMA)
        return spark.read.schema(MATCH_SCHEMA).parquet(
            self._output.path, recursiveFileLookup=True
        )
