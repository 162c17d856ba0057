"""Long-running edit monitor for a Kafka topic or directory source, and its run summary."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from filmloom.operators.reshape import union_all
from filmloom.plans.selection import entity_dictionary
from filmloom.plans.workspace import Workspace
from filmloom.sources import files
from filmloom.streaming.jobs import publish
from filmloom.streaming.matching import MATCH_SCHEMA, MatchLog
from filmloom.streaming.outputs import (
    ParquetSink,
    pin_settings,
    run_streams,
    create_stateful_session,
)
from filmloom.streaming.summary import publish_summary
from filmloom.streaming.topics import (
    MAX_MESSAGES_PER_TRIGGER,
    TOPIC_NAME,
    FolderTopic,
    KafkaTopic,
    MessageFileSource,
)
from filmloom.streaming.windows import WINDOW_SCHEMA, Windowing, edit_windows

TRIGGER_SECONDS = 30.0


def _source_name(kind: str, *address_parts: str) -> str:
    """Build a unique directory name for a source, since checkpointed offsets are source-specific."""
    return f"{kind}-{hashlib.sha256(' '.join(address_parts).encode()).hexdigest()[:12]}"


def _window_output(folder: str, mode: str) -> ParquetSink:
    return ParquetSink(folder, f"windows_{mode}", mode)


def stream_broker_consume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    servers: str | None = None,
    topic: str = TOPIC_NAME,
    starting_offsets: str | None = None,
    max_per_trigger: int | None = None,
    input_dir: str | None = None,
    window: str = Windowing.length,
    slide: str = Windowing.slide,
    lateness: str = Windowing.lateness,
    min_matches: int = Windowing.min_matches,
    window_mode: str = "append",
    console: bool = False,
    trigger_seconds: float | None = TRIGGER_SECONDS,
    timeout: float | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Match live edits and flag bursts until a query terminates or ``timeout`` expires; return the stored matches.

    With ``servers``, consume from Kafka at ``starting_offsets`` (default: latest), reading at most
    ``max_per_trigger`` messages (default: 10,000) every ``trigger_seconds``. With ``input_dir``, read each
    JSON Lines file that arrives there in full. With neither, publish the stored feed to a file-backed topic
    and read it with the same batch size limit; if no ``timeout`` is set, process the batches back to back
    and exit. Directory sources are always read from the beginning.

    Matches and windows are written to Parquet, or printed if ``console`` is set. A restart resumes from the checkpoints.
    """
    if servers and input_dir:
        raise ValueError("give either servers or input_dir")
    if not servers and starting_offsets not in (None, "earliest"):
        raise ValueError("a folder has no offsets, so starting_offsets needs servers")
    if input_dir and max_per_trigger:
        raise ValueError(
            "dropped files are read whole, so max_per_trigger cannot be kept with input_dir"
        )
    ws = Workspace(spark, data_dir, out_dir)
    batch_limit = max_per_trigger or MAX_MESSAGES_PER_TRIGGER
    base_dir = ws.path("streams", "console" if console else "live")
    settings = {"window": window, "slide": slide}
    if servers:
        folder = files.join(base_dir, _source_name("kafka", servers, topic))
        source = KafkaTopic(
            servers, topic, starting_offsets or KafkaTopic.starting_offsets, batch_limit
        )
    elif input_dir:
        folder = files.join(base_dir, _source_name("files", input_dir.rstrip("/")))
        source = MessageFileSource(input_dir)
    else:
        folder = files.join(base_dir, "feed")
        settings = settings | {"max_per_trigger": batch_limit}
        source = FolderTopic(files.join(folder, "topic"), batch_limit)
        trigger_seconds = None if timeout is None else trigger_seconds
    pin_settings(spark, folder, settings)
    backlog = None
    if isinstance(source, FolderTopic):
        publish(ws, source, ParquetSink(folder, "topic"))
        backlog = source.read(spark)

    match_log = MatchLog(folder)
    match_writer = match_log.writer(
        source.read_stream(spark), ws.result_of(entity_dictionary), backlog
    )
    matches = match_log.read_stream(create_stateful_session(spark, state_partitions))
    windows = edit_windows(matches, Windowing(window, slide, lateness, min_matches))
    window_sink = _window_output(folder, window_mode)
    if console:
        downstream_writers = [
            ParquetSink(folder, "printed_matches").console_writer(matches),
            window_sink.console_writer(windows),
        ]
    else:
        downstream_writers = [window_sink.writer(windows)]
    if trigger_seconds is None:
        # Backlog files are not in event-time order. Aggregate them in one batch so no edits are dropped as late.
        run_streams([match_writer], timeout=timeout)
        run_streams(downstream_writers, timeout=timeout)
    else:
        run_streams([match_writer, *downstream_writers], trigger_seconds, timeout)
    return match_log.read(spark)


def stream_live_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    produced: int | None = None,
    window_mode: str = "append",
) -> DataFrame:
    """Summarise the live monitor's output across all sources. ``produced`` is their total message count."""
    ws = Workspace(spark, data_dir, out_dir)
    folders = files.glob(spark, ws.path("streams", "live", "*"))
    matches = union_all(
        [
            files.empty_table(spark, MATCH_SCHEMA),
            *(MatchLog(folder).read(spark) for folder in folders),
        ]
    )
    windows = [
        _window_output(folder, window_mode).read(spark, WINDOW_SCHEMA)
        for folder in folders
    ]
    topic_metrics = spark.range(1).select(lit(produced).alias("events_in_topic"))
    return publish_summary(
        ws,
        topic_metrics,
        matches,
        union_all([files.empty_table(spark, WINDOW_SCHEMA), *windows]),
    )
