"""Maintain a live list of titles and people whose page was edited after it was fetched.

Duplicate payloads can arrive arbitrarily late, so a watermark cannot bound the deduplication state. Distinct
edits are stored in a narrow table instead, which is also used to recompute the list after pages are refetched.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, unhex

from filmloom.functions.parsing import parse_iso_seconds
from filmloom.operators.joins import materialize_and_join, lookup_join
from filmloom.plans.pages import linked_pages
from filmloom.plans.workspace import TABLES, Workspace
from filmloom.sources import files
from filmloom.sources.scratch import materialized
from filmloom.sources.tables import CHANGE_FEED, PAGES
from filmloom.sources.versions import MergeOnReadTable
from filmloom.streaming.messages import parse_timestamped_edits
from filmloom.streaming.outputs import ParquetSink, run_streams
from filmloom.streaming.replay import NO_FILE_AGE_LIMIT

EDIT_SCHEMA = "digest binary, page_title string, timestamp bigint"
ARTICLE_COLUMNS = ("entity_id", "page_title", "source_url", "retrieved_at")
STALE_ARTICLE_SCHEMA = (
    "entity_id string, page_title string, source_url string, retrieved_at string, "
    "n_edits bigint, first_edit bigint, last_edit bigint"
)
WATCH_LIST_NAME = "watched_articles"


class LedgerSegment(NamedTuple):
    """A ledger directory containing edits with timestamps between ``first`` and ``last``."""

    number: int
    first: int
    last: int
    path: str


@dataclass(frozen=True)
class EditLedger:
    """Deduplicated ``EDIT_SCHEMA`` rows, stored in numbered, immutable segments that are committed atomically."""

    spark: SparkSession
    folder: str

    def entries(self) -> list[LedgerSegment]:
        """List the segments in commit order."""
        paths = files.glob(
            self.spark, files.join(files.literal(self.folder), "edits", "*")
        )
        return sorted(
            LedgerSegment(*map(int, files.base_name(path).split("_")), path)
            for path in paths
        )

    def read(self, segments: Sequence[LedgerSegment]) -> DataFrame:
        if not segments:
            return files.empty_table(self.spark, EDIT_SCHEMA)
        return self.spark.read.schema(EDIT_SCHEMA).parquet(
            *(files.literal(segment.path) for segment in segments)
        )

    def add(self, edits: DataFrame) -> None:
        """Append the materialized ``edits`` that are not yet in the ledger, so replaying a batch adds no rows.

        Duplicate payloads share a timestamp, so only segments that overlap the batch's time range are read.
        """
        min_ts, max_ts = edits.agg(F.min("timestamp"), F.max("timestamp")).first()
        if min_ts is None:
            return
        segments = self.entries()
        existing_edits = self.read(
            [
                segment
                for segment in segments
                if segment.first <= max_ts and min_ts <= segment.last
            ]
        )
        existing_edits = existing_edits.filter(col("timestamp").between(min_ts, max_ts))
        temp_path = files.join(self.folder, "drafts", uuid.uuid4().hex)
        # The anti join uses the same keys as the preceding distinct, so it reuses that shuffle.
        edits.distinct().join(existing_edits, edits.columns, "left_anti").write.parquet(
            temp_path
        )
        files.move(
            self.spark,
            temp_path,
            files.join(self.folder, "edits", f"{len(segments):08d}_{min_ts}_{max_ts}"),
        )


def hash_edits(feed: DataFrame) -> DataFrame:
    """Return one ``EDIT_SCHEMA`` row per edit message, replacing the payload with its SHA-256 digest."""
    digest = unhex(sha2("payload", 256)).alias("digest")
    return parse_timestamped_edits(feed, keep=["payload"]).select(
        digest, col("title").alias("page_title"), "timestamp"
    )


def build_watch_list(ws: Workspace) -> DataFrame:
    """Load or build the table of entities that have a page, with ``ARTICLE_COLUMNS`` and ``fetched`` in epoch seconds."""

    def build() -> DataFrame:
        resolved_links = (
            linked_pages(ws)
            .filter("resolved")
            .select("entity_id", "page_title", "source_url", "fetch_id")
        )
        articles = materialize_and_join(
            resolved_links,
            ws.source(PAGES).select("fetch_id", "retrieved_at"),
            "fetch_id",
        )
        return ws.store(
            WATCH_LIST_NAME,
            articles.select(
                *ARTICLE_COLUMNS, parse_iso_seconds("retrieved_at").alias("fetched")
            ),
        )

    return ws.stored_or(WATCH_LIST_NAME, build)


def outdated_articles(edits: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return a ``STALE_ARTICLE_SCHEMA`` row for each watched entity whose page was edited after it was fetched.

    ``edits`` must be materialized. They are aggregated per page first to avoid join fan-out when many entities
    share a heavily edited page.
    """
    watched_edits = lookup_join(
        edits, watch_list.select("page_title", "fetched").distinct(), "page_title"
    )
    edits_after_fetch = watched_edits.filter(
        col("fetched").isNull() | (col("timestamp") > col("fetched"))
    )
    page_stats = edits_after_fetch.groupBy("page_title").agg(
        count("*").alias("n_edits"),
        F.min("timestamp").alias("first_edit"),
        F.max("timestamp").alias("last_edit"),
    )
    return lookup_join(watch_list, page_stats, "page_title").select(
        *ARTICLE_COLUMNS, "n_edits", "first_edit", "last_edit"
    )


def _aggregate_edit_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*ARTICLE_COLUMNS).agg(
        F.sum("n_edits").alias("n_edits"),
        F.min("first_edit").alias("first_edit"),
        F.max("last_edit").alias("last_edit"),
    )


def _checkpoint_name(ws: Workspace) -> str:
    """Return the checkpoint name. Streams never reread a file, so each version of a single-file feed gets its own."""
    path = ws.inputs.path(CHANGE_FEED.name)
    return (
        f"file-{files.version(ws.spark, path)}"
        if files.is_file(ws.spark, path)
        else "folder"
    )


def stream_stale_articles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    trigger_seconds: float | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Maintain a list of the looked-up titles and people whose page was edited after it was fetched.

    Identical payloads are deduplicated however far apart they arrive, and a fetch with no valid timestamp is treated
    as older than any edit. A rerun processes new messages and drops pages that have since been refetched. The job
    stops at the end of the feed, or with ``trigger_seconds`` tails it for ``timeout`` seconds or indefinitely.
    """
    ws = Workspace(spark, data_dir, out_dir)
    folder = ws.path("streams", "stale")
    watch_list = build_watch_list(ws)
    watch_list_version = ws.layer(TABLES).note(spark, WATCH_LIST_NAME)["version"]
    stale_table = MergeOnReadTable(
        spark,
        files.join(folder, "lists", watch_list_version),
        STALE_ARTICLE_SCHEMA,
        _aggregate_edit_counts,
    )
    ledger = EditLedger(spark, folder)

    def process_pending_segments() -> None:
        if pending_segments := ledger.entries()[stale_table.version() + 1 :]:
            stale_table.add(
                outdated_articles(ledger.read(pending_segments), watch_list),
                pending_segments[-1].number,
            )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(batch_df, "edits") as edits:
            ledger.add(edits)
        process_pending_segments()

    process_pending_segments()
    feed = ws.inputs.read_stream(
        spark, CHANGE_FEED.name, CHANGE_FEED.schema, **NO_FILE_AGE_LIMIT
    )
    writer = ParquetSink(folder, _checkpoint_name(ws)).checkpointed(
        hash_edits(feed).writeStream.foreachBatch(process_batch)
    )
    run_streams([writer], trigger_seconds, timeout)
    return stale_table.read()
