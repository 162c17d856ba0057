"""Batch summaries of a streaming run's output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

from filmloom.operators.ranking import top_rows
from filmloom.operators.reshape import unpivot_row, union_all
from filmloom.plans.workspace import Workspace


def get_top_pages(matches: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` pages by match count.

    Different spellings of a title are counted separately; entities with the same name and kind are combined.
    """
    group_cols = ("title", "kind", "entity_name")
    return top_rows(
        matches.groupBy(*group_cols).agg(count("*").alias("n_matches")),
        [desc("n_matches"), *group_cols],
        n,
    )


def compute_run_metrics(
    topic_metrics: DataFrame, matches: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return nine ``metric``/``metric_value`` rows. ``topic_metrics`` is a single row with ``events_in_topic``."""
    epoch_seconds = unix_seconds("event_time")
    match_metrics = matches.agg(
        count("*").alias("matched_events"),
        count_distinct("title").alias("distinct_matched_pages"),
        *(
            count_if(col("kind") == kind).alias(f"matched_{kind}_pages")
            for kind in ("title", "person")
        ),
        F.min(epoch_seconds).alias("first_matched_event"),
        F.max(epoch_seconds).alias("last_matched_event"),
    )
    window_metrics = windows.agg(
        count("*").alias("windows_written"),
        count_if("flagged").alias("windows_flagged"),
    )
    return union_all(
        unpivot_row(df, "metric", "metric_value", "long")
        for df in (topic_metrics, match_metrics, window_metrics)
    )


def publish_summary(
    ws: Workspace, topic_metrics: DataFrame, matches: DataFrame, windows: DataFrame
) -> DataFrame:
    """Publish a run's metrics, most-matched pages and windows; return the metrics."""
    metrics, *_ = ws.together(
        lambda: ws.deliver(
            "stream_run_summary",
            compute_run_metrics(topic_metrics, matches, windows),
            ["metric"],
        ),
        lambda: ws.publish("stream_top_pages", get_top_pages(matches), ["place"]),
        lambda: ws.publish("stream_windows", windows.drop("pages"), ["window_start"]),
    )
    return metrics


def _utc_hour(timestamp_col: str) -> Column:
    epoch_seconds = unix_seconds(timestamp_col)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(3600))).alias(
        "hour_start"
    )


def aggregate_hourly_activity(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Count matches per UTC hour, along with the windows starting in that hour and their match and flag totals."""
    hourly_dfs = [
        matches.select(_utc_hour("event_time")),
        windows.select(_utc_hour("window_start"), "matches", "flagged"),
    ]
    return (
        union_all(hourly_dfs)
        .groupBy("hour_start")
        .agg(
            count_if(col("matches").isNull()).alias("n_matches"),
            count("matches").alias("n_windows"),
            coalesce(F.sum("matches"), lit(0)).alias("window_matches"),
            count_if("flagged").alias("n_flagged"),
        )
    )
