"""Count matches in event-time windows. State size per window is fixed regardless of event volume."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    call_function,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    pmod,
    when,
    window,
    xxhash64,
)

MAX_LISTED_PAGES = 10
# The frequent-items sketch is exact up to this many distinct pages per window.
MAX_TRACKED_PAGES = 384
WINDOW_SCHEMA = (
    "window_start timestamp, window_end timestamp, matches bigint, distinct_pages bigint, "
    "pages array<string>, flagged boolean"
)
BURST_SCHEMA = (
    "kind string, entity_id string, window_start timestamp, window_end timestamp, "
    "entity_name string, matches bigint"
)


@dataclass(frozen=True)
class Windowing:
    """Sliding window settings: the window ``length``, the ``slide`` interval and the watermark delay ``lateness``.

    Lateness applies per window: a late match is still counted in any of its windows that remain open.
    """

    length: str = "30 minutes"
    slide: str = "5 minutes"
    lateness: str = "10 minutes"
    min_matches: int = 3

    def group(self, matches: DataFrame, *keys: str) -> GroupedData:
        """Apply the watermark and group the matches by ``keys`` and ``window``."""
        watermarked = matches.withWatermark("event_time", self.lateness)
        return watermarked.groupBy(*keys, window("event_time", self.length, self.slide))


def _bounds() -> list[Column]:
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def _approx_top_pages() -> Column:
    """Return a bounded-state aggregate of ten distinct titles (or all, if fewer), most-edited first.

    The sketch returns nothing when there are many equally rare pages, so the list is padded with the minimum
    title from each of ten hash buckets. At that cardinality, the probability of an empty bucket is below 10^-16.
    """
    top_k = call_function(
        "approx_top_k", col("title"), lit(MAX_LISTED_PAGES), lit(MAX_TRACKED_PAGES)
    )
    fallback_titles = array(
        *(
            F.min(when(col("bucket") == bucket, col("title")))
            for bucket in range(MAX_LISTED_PAGES)
        )
    )
    return F.slice(
        array_distinct(array_compact(concat(top_k["item"], fallback_titles))),
        1,
        MAX_LISTED_PAGES,
    )


def edit_windows(matches: DataFrame, windowing: Windowing) -> DataFrame:
    """Return one ``WINDOW_SCHEMA`` row per non-empty window.

    The match count is exact; the distinct page count and the list of top pages are approximate.
    """
    bucketed = matches.withColumn(
        "bucket", pmod(xxhash64("title"), lit(MAX_LISTED_PAGES))
    )
    counts = windowing.group(bucketed).agg(
        count("*").alias("matches"),
        hll_sketch_estimate(hll_sketch_agg("title")).alias("distinct_pages"),
        _approx_top_pages().alias("pages"),
    )
    is_flagged = col("matches") >= windowing.min_matches
    return counts.select(
        *_bounds(), "matches", "distinct_pages", "pages", is_flagged.alias("flagged")
    )


def entity_bursts(matches: DataFrame, windowing: Windowing) -> DataFrame:
    """Return one ``BURST_SCHEMA`` row per entity and window in which that entity has at least ``min_matches`` matches."""
    counts = windowing.group(matches, "kind", "entity_id", "entity_name").agg(
        count("*").alias("matches")
    )
    bursts = counts.filter(col("matches") >= windowing.min_matches)
    return bursts.select("kind", "entity_id", *_bounds(), "entity_name", "matches")
