"""Streaming jobs that consume the stored change feed.

Each job stores its topic, checkpoints and outputs under ``streams/NAME`` and resumes from there on rerun.
Windowed jobs replay the feed in one batch per UTC arrival date and restart for each batch, which makes
late-data handling deterministic. Rows added to the feed after their date was replayed form an additional
batch. ``state_partitions`` sets the number of state store partitions for a new stream.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.plans.selection import entity_dictionary
from filmloom.plans.workspace import Workspace
from filmloom.sources.tables import CHANGE_FEED
from filmloom.streaming.matching import MatchLog
from filmloom.streaming.messages import (
    NAMESPACES,
    WIKIS,
    decode_messages,
    encode_changes,
)
from filmloom.streaming.outputs import (
    ParquetSink,
    pin_settings,
    run_streams,
    create_stateful_session,
)
from filmloom.streaming.replay import (
    NO_FILE_AGE_LIMIT,
    DELIVERY_COLUMN,
    LogReplayer,
    utc_epoch_day,
)
from filmloom.streaming.summary import (
    aggregate_hourly_activity,
    publish_summary,
    get_top_pages,
)
from filmloom.streaming.topics import TOPIC_NAME, FolderTopic, KafkaTopic
from filmloom.streaming.windows import (
    BURST_SCHEMA,
    WINDOW_SCHEMA,
    Windowing,
    edit_windows,
    entity_bursts,
)

DEFAULT_WINDOWING = Windowing()
# Table column names for message fields that clash with SQL keywords.
COLUMN_NAMES = {
    "key": "message_key",
    "type": "change_type",
    "user": "user_name",
    "comment": "comment_text",
    "timestamp": "epoch_seconds",
}


def publish(
    ws: Workspace,
    topic: FolderTopic | KafkaTopic,
    sink: ParquetSink,
    wikis: Sequence[str] | None = WIKIS,
    namespaces: Sequence[int] | None = NAMESPACES,
) -> None:
    """Publish the feed files not yet recorded in the checkpoint of ``sink``."""
    feed = ws.inputs.read_stream(
        ws.spark, CHANGE_FEED.name, CHANGE_FEED.schema, **NO_FILE_AGE_LIMIT
    )
    run_streams(
        [sink.checkpointed(topic.writer(encode_changes(feed, wikis, namespaces)))]
    )


def publish_to_folder(
    ws: Workspace,
    wikis: Sequence[str] | None = WIKIS,
    namespaces: Sequence[int] | None = NAMESPACES,
) -> FolderTopic:
    """Publish new feed records to the workspace's folder topic and return the topic."""
    sink = ParquetSink(ws.path("streams", "changes"), "topic")
    topic = FolderTopic(sink.path)
    publish(ws, topic, sink, wikis, namespaces)
    return topic


def stream_publish_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    wikis: Sequence[str] | None = WIKIS,
    namespaces: Sequence[int] | None = NAMESPACES,
) -> DataFrame:
    """Publish edits from the given wikis and namespaces to a folder topic and return the decoded messages.

    Pass None to include all wikis or namespaces. A rerun publishes only new feed files.
    """
    topic = publish_to_folder(Workspace(spark, data_dir, out_dir), wikis, namespaces)
    return decode_messages(topic.read(spark)).withColumnsRenamed(COLUMN_NAMES)


def stream_broker_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    servers: str = "localhost:9092",
    topic: str = TOPIC_NAME,
    wikis: Sequence[str] | None = WIKIS,
    namespaces: Sequence[int] | None = NAMESPACES,
) -> None:
    """Publish the feed's edits to a Kafka topic. Delivery is at-least-once: retried batches may send duplicates."""
    ws = Workspace(spark, data_dir, out_dir)
    publish(
        ws,
        KafkaTopic(servers, topic),
        ParquetSink(ws.path("streams", "broker"), topic),
        wikis,
        namespaces,
    )


def stream_entity_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match published edits to catalogue titles and people by page, appending one row per edit and entity."""
    ws = Workspace(spark, data_dir, out_dir)
    dictionary, topic = ws.together(
        partial(ws.result_of, entity_dictionary), partial(publish_to_folder, ws)
    )
    match_log = MatchLog(ws.path("streams", "changes"))
    run_streams([match_log.writer(topic.read_stream(spark), dictionary)])
    return match_log.read(spark)


def stream_top_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, n: int = 15
) -> DataFrame:
    """List the ``n`` catalogue pages with the most matched edits."""
    return get_top_pages(stream_entity_matches(spark, data_dir, out_dir), n)


class DailyReplay:
    """A match stream and a window stream, restarted from their checkpoints for each day of the feed."""

    def __init__(
        self,
        ws: Workspace,
        name: str,
        state_partitions: int | None,
        windowing: Windowing = DEFAULT_WINDOWING,
        mode: str = "append",
        count: Callable[[DataFrame, Windowing], DataFrame] = edit_windows,
    ):
        self._spark = ws.spark
        folder = ws.path("streams", name)
        pin_settings(
            ws.spark, folder, {"window": windowing.length, "slide": windowing.slide}
        )
        self._deliveries = LogReplayer(ws.spark, folder)
        self.topic = FolderTopic(self._deliveries.inbox)
        self.matches = MatchLog(folder)
        self.windows = ParquetSink(folder, "windows", mode)

        def encode_daily_batches(feed: DataFrame) -> DataFrame:
            return encode_changes(
                feed.withColumn(DELIVERY_COLUMN, utc_epoch_day("received_at")),
                keep=[DELIVERY_COLUMN],
            )

        dictionary, _ = ws.together(
            partial(ws.result_of, entity_dictionary),
            partial(
                self._deliveries.prepare,
                ws.source(CHANGE_FEED),
                "feed_id",
                encode_daily_batches,
                "json",
            ),
        )
        counts = count(
            self.matches.read_stream(
                create_stateful_session(ws.spark, state_partitions)
            ),
            windowing,
        )
        self._writers = [
            self.matches.writer(self.topic.read_stream(ws.spark), dictionary),
            self.windows.writer(counts),
        ]

    def catch_up(self) -> None:
        """Run both streams until all available input is processed, then stop them."""
        run_streams(self._writers)

    def play(self, schema: str = WINDOW_SCHEMA) -> DataFrame:
        """Replay the remaining batches sequentially and return the window aggregates."""
        for _ in self._deliveries:
            self.catch_up()
        return self.windows.read(self._spark, schema)


def stream_burst_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window: str = DEFAULT_WINDOWING.length,
    slide: str = DEFAULT_WINDOWING.slide,
    lateness: str = DEFAULT_WINDOWING.lateness,
    min_matches: int = DEFAULT_WINDOWING.min_matches,
    state_partitions: int | None = None,
) -> DataFrame:
    """Aggregate matched edits over sliding windows in append mode, flagging windows with at least ``min_matches``.

    Windows that the watermark has not closed by the end of the feed are not emitted.
    """
    windowing = Windowing(window, slide, lateness, min_matches)
    return DailyReplay(
        Workspace(spark, data_dir, out_dir), "sliding", state_partitions, windowing
    ).play()


def stream_windows_tumbling(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window: str = DEFAULT_WINDOWING.length,
    state_partitions: int | None = None,
) -> DataFrame:
    """Aggregate matched edits over tumbling windows in append mode, so that no edit is counted twice."""
    windowing = Windowing(length=window, slide=window)
    return DailyReplay(
        Workspace(spark, data_dir, out_dir), "tumbling", state_partitions, windowing
    ).play()


def stream_windows_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    state_partitions: int | None = None,
) -> DataFrame:
    """Aggregate sliding windows in update mode and return the latest result for each window, open or closed."""
    return DailyReplay(
        Workspace(spark, data_dir, out_dir), "updates", state_partitions, mode="update"
    ).play()


def stream_windows_complete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    state_partitions: int | None = None,
) -> DataFrame:
    """Aggregate sliding windows in complete mode. Late edits are never dropped, but state is never evicted."""
    return DailyReplay(
        Workspace(spark, data_dir, out_dir),
        "complete",
        state_partitions,
        mode="complete",
    ).play()


def stream_entity_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_matches: int = DEFAULT_WINDOWING.min_matches,
    state_partitions: int | None = None,
) -> DataFrame:
    """Append the closed windows in which a single title or person has at least ``min_matches`` edits."""
    ws = Workspace(spark, data_dir, out_dir)
    windowing = Windowing(min_matches=min_matches)
    return DailyReplay(
        ws, "bursts", state_partitions, windowing, count=entity_bursts
    ).play(BURST_SCHEMA)


def stream_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    state_partitions: int | None = None,
) -> DataFrame:
    """Run the match and window streams together, restarting them daily, and aggregate their output by hour.

    A final restart with no new input confirms that both checkpoints are up to date.
    """
    replay = DailyReplay(
        Workspace(spark, data_dir, out_dir), "monitor", state_partitions
    )
    replay.play()
    replay.catch_up()
    return aggregate_hourly_activity(
        replay.matches.read(spark), replay.windows.read(spark, WINDOW_SCHEMA)
    )


def stream_run_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    state_partitions: int | None = None,
) -> DataFrame:
    """Run the match and window streams over the feed and summarise their output.

    Also publishes the most-matched pages and the window aggregates.
    """
    ws = Workspace(spark, data_dir, out_dir)
    replay = DailyReplay(ws, "monitor", state_partitions)
    windows = replay.play()
    event_count_df = replay.topic.read(spark).agg(F.count("*").alias("events_in_topic"))
    return publish_summary(ws, event_count_df, replay.matches.read(spark), windows)
