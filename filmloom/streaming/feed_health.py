"""Batch health checks on the stored change feed, used to tune the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    unix_seconds,
    when,
)

from filmloom.functions.parsing import parse_epoch_seconds
from filmloom.operators.distributions import Bin, histogram
from filmloom.plans.workspace import Workspace
from filmloom.sources.tables import CHANGE_FEED
from filmloom.streaming.messages import (
    is_publishable,
    parse_payloads,
    publish_conditions,
)
from filmloom.streaming.replay import utc_epoch_day

# Delay from event time to arrival time, in minutes.
DELAY_BINS = (
    Bin("under 1 minute", float("-inf"), 1, "()"),
    Bin("1 to 10 minutes", 1, 10, "[]"),
    Bin("10 to 40 minutes", 10, 40, "(]"),
    Bin("40 minutes to 6 hours", 40, 360, "(]"),
    Bin("over 6 hours", 360, float("inf"), "()"),
)


def feed_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count feed messages by UTC arrival date and outcome (published, or the reason for being dropped).

    The publisher drops messages silently, so a change in the feed's format would only show up here.
    Published edits with no timestamp, or one outside the years 1 to 9999, never match and are counted separately.
    """
    changes = parse_payloads(
        Workspace(spark, data_dir, out_dir).source(CHANGE_FEED), keep=["received_at"]
    )
    drop_reasons = [
        when(~condition.eqNullSafe(True), reason)
        for reason, condition in publish_conditions().items()
    ]
    arrival_date = date_from_unix_date(utc_epoch_day("received_at").cast("int"))
    published_outcome = (
        when(col("timestamp").isNull(), "published, no timestamp")
        .when(
            parse_epoch_seconds("timestamp").isNull(),
            "published, timestamp out of range",
        )
        .otherwise("published")
    )
    outcome = coalesce(*drop_reasons, published_outcome)
    return changes.groupBy(
        arrival_date.alias("received_on"), outcome.alias("outcome")
    ).agg(count("*").alias("n_messages"))


def feed_delay_histogram(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a histogram of arrival delays for published edits, to help choose the watermark delay.

    With the default windows, an edit over 10 minutes late can miss some windows, and over 40 minutes all of them.
    """
    changes = parse_payloads(
        Workspace(spark, data_dir, out_dir).source(CHANGE_FEED), keep=["received_at"]
    )
    delay_minutes = (unix_seconds("received_at") - col("timestamp").cast("double")) / 60
    delays = changes.filter(is_publishable()).withColumn("delay", delay_minutes)
    return histogram(delays, "delay", DELAY_BINS, "n_edits", null_label="no timestamp")
