"""Encode raw page changes as keyed JSON messages and decode them. Supports both batch and streaming DataFrames."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json

from filmloom.functions.parsing import parse_json_object, parse_epoch_seconds

CHANGE_SCHEMA = (
    "type string, wiki string, namespace int, title string, user string, bot boolean, comment string, "
    "timestamp bigint, server_name string, notify_url string, meta struct<id: string, dt: string>"
)
MESSAGE_SCHEMA = (
    "event_id string, wiki string, title string, type string, namespace int, user string, bot boolean, "
    "comment string, timestamp bigint, event_time string, server_name string, url string"
)
RECORD_SCHEMA = f"key string, value struct<{MESSAGE_SCHEMA}>"
# Serialized messages always include every field, even when it is null.
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
EDIT_TYPES = ("edit", "new")
# Default to English Wikipedia articles.
WIKIS = ("enwiki",)
NAMESPACES = (0,)


def parse_payloads(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each ``payload`` and pass through the ``keep`` columns. Parsed fields are null unless ``readable``."""
    return feed.select(
        *keep, parse_json_object("payload", CHANGE_SCHEMA, marker="readable")
    )


def publish_conditions(
    wikis: Sequence[str] | None = WIKIS, namespaces: Sequence[int] | None = NAMESPACES
) -> dict[str, Column]:
    """Return the conditions for publishing a change, keyed by drop reason. Passing None disables that filter."""
    return {
        "unreadable": col("readable"),
        "no type": col("type").isNotNull(),
        "not an edit": col("type").isin(*EDIT_TYPES),
        "other wiki": lit(True) if wikis is None else col("wiki").isin(list(wikis)),
        "other namespace": (
            lit(True) if namespaces is None else col("namespace").isin(list(namespaces))
        ),
        "no title": col("title") != "",
    }


def is_publishable(
    wikis: Sequence[str] | None = WIKIS, namespaces: Sequence[int] | None = NAMESPACES
) -> Column:
    """Return a predicate that checks whether a parsed change meets all ``publish_conditions``."""
    return reduce(and_, publish_conditions(wikis, namespaces).values())


def parse_timestamped_edits(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``parse_payloads`` and keep changes that meet the default publish conditions and have a ``timestamp``."""
    return parse_payloads(feed, keep).filter(
        is_publishable() & col("timestamp").isNotNull()
    )


def encode_changes(
    feed: DataFrame,
    wikis: Sequence[str] | None = WIKIS,
    namespaces: Sequence[int] | None = NAMESPACES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode each ``payload`` that meets the ``publish_conditions`` as a ``RECORD_SCHEMA`` row keyed by page title.

    The feed's ``keep`` columns are passed through.
    """
    message = struct(
        col("meta.id").alias("event_id"),
        "wiki",
        "title",
        "type",
        "namespace",
        "user",
        coalesce("bot", lit(False)).alias("bot"),
        coalesce("comment", lit("")).alias("comment"),
        "timestamp",
        col("meta.dt").alias("event_time"),
        "server_name",
        col("notify_url").alias("url"),
    )
    changes = parse_payloads(feed, keep).filter(is_publishable(wikis, namespaces))
    return changes.select(col("title").alias("key"), message.alias("value"), *keep)


def serialize_records(records: DataFrame) -> DataFrame:
    """Serialize each record's ``value`` to a JSON string for the broker."""
    return records.withColumn("value", to_json("value", KEEP_NULLS_OPTIONS))


def deserialize_records(raw_records: DataFrame) -> DataFrame:
    """Deserialize the JSON ``value`` column into records. All fields of a malformed message are null."""
    parsed = raw_records.select(parse_json_object("value", MESSAGE_SCHEMA))
    return parsed.select(col("title").alias("key"), struct("*").alias("value"))


def decode_messages(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten each record into its ``key``, message fields and ``keep`` columns."""
    return records.select("key", "value.*", *keep)


def decode_edits(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode messages that have a title and a valid time, with ``event_time`` as a timestamp and the ``keep`` columns."""
    decoded = decode_messages(records, keep).withColumn(
        "event_time", parse_epoch_seconds("timestamp")
    )
    return decoded.filter(col("title").isNotNull() & col("event_time").isNotNull())
