import json
import time
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    raise_error,
    regexp_extract,
    spark_partition_id,
    timestamp_seconds,
)

from filmloom.session import clone_session
from filmloom.sources.tables import ARTICLE_LINKS
from filmloom.streaming import feed_health, jobs, live, matching, upsert
from filmloom.streaming.matching import match_edits
from filmloom.streaming.messages import (
    MESSAGE_SCHEMA,
    decode_messages,
    decode_edits,
    encode_changes,
    deserialize_records,
    serialize_records,
)
from filmloom.streaming.outputs import ParquetSink, run_streams
from filmloom.streaming.topics import FolderTopic, KafkaTopic
from filmloom.streaming.windows import MAX_TRACKED_PAGES, Windowing, edit_windows
from tests.builders import DAY_ONE, change, make_feed, film
from tests.support import (
    get_physical_plan,
    read_result,
    records,
    rows,
    sample_dir,
    run_concurrently,
    run_reference_sql,
    table,
)

WATCHED_FILM_INPUTS = {
    "title_basics": [film("tt1", title="Drift")],
    "title_ratings": [("tt1", 7.0, 5000)],
}


def make_payloads_df(spark, payloads):
    return table(spark, "payload string", [(payload,) for payload in payloads])


@contextmanager
def scala_console(spark):
    """Capture Scala console output from streams started within this context."""
    console = getattr(spark._jvm.scala, "Console$").__getattr__("MODULE$")
    captured_output = spark._jvm.java.io.ByteArrayOutputStream()
    original_stdout = console.out()
    console.setOutDirect(spark._jvm.java.io.PrintStream(captured_output, True))
    try:
        yield captured_output
    finally:
        console.setOutDirect(original_stdout)


def to_minute_offset(timestamp: datetime) -> float:
    return (timestamp - DAY_ONE.replace(tzinfo=None)) / timedelta(minutes=1)


def test_publishes_only_valid_edits_matching_wiki_and_namespace_filters(spark):
    valid = [
        change("New", type="new"),
        change("Bot", bot=True),
        change(" ", timestamp=None),
    ]
    excluded = [change("Other wiki", wiki="frwiki"), change("Category", namespace=14)]
    # Synthetic, deliberately invalid payloads.
    invalid = [
        change("Log", type="log"),
        change(""),
        change(None),
        change("Cut")[:-1],
        "[]",
        None,
    ]
    source_df = make_payloads_df(spark, valid + excluded + invalid)
    published_df = decode_messages(encode_changes(source_df))
    assert rows(published_df, "key", "bot", "comment") == [
        (" ", False, ""),
        ("Bot", True, ""),
        ("New", False, ""),
    ]
    assert encode_changes(source_df, wikis=None, namespaces=None).count() == 5
    assert encode_changes(source_df, wikis=[]).count() == 0
    fields = [field.split()[0] for field in MESSAGE_SCHEMA.split(", ")]
    assert (
        list(json.loads(serialize_records(encode_changes(source_df)).first().value))
        == fields
    )
    assert rows(
        decode_messages(
            deserialize_records(serialize_records(encode_changes(source_df)))
        )
    ) == rows(published_df)


def test_folder_topic_skips_malformed_lines(spark, tmp_path):
    # The second and third lines are deliberately malformed.
    record = f'{{"key": "Drift", "value": {change("Drift")}}}'
    (tmp_path / "messages.json").write_text(
        "\n".join([record, record[:-1], "not JSON", record])
    )
    assert rows(decode_edits(FolderTopic(str(tmp_path)).read(spark)), "title") == [
        ("Drift",),
        ("Drift",),
    ]


def test_each_feed_message_has_exactly_one_outcome(spark, inputs):
    payloads = [
        change("A"),
        change("A", type="log", wiki="x"),
        change("A", wiki=None),
        change("", namespace=1),
        change(""),
    ]
    outcomes_df = feed_health.feed_outcomes(
        spark, inputs(change_feed=make_feed(payloads, ["{", None]))
    )
    assert [(day.day, outcome, n) for day, outcome, n in rows(outcomes_df)] == [
        *(
            (2, outcome, 1)
            for outcome in (
                "no title",
                "not an edit",
                "other namespace",
                "other wiki",
                "published",
            )
        ),
        (3, "unreadable", 2),
    ]


def test_missing_type_or_timestamp_is_not_classified_as_unreadable(spark, inputs):
    # Synthetic, deliberately incomplete or malformed payloads.
    payloads = [
        "{}",
        change("A", type=None),
        "null",
        "[]",
        "7",
        '"text"',
        change("A", timestamp=None),
        change("A", timestamp=10**15),
    ]
    data_dir = inputs(change_feed=make_feed(payloads))
    expected = {
        "no type": 2,
        "unreadable": 4,
        "published, no timestamp": 1,
        "published, timestamp out of range": 1,
    }
    assert (
        dict(rows(feed_health.feed_outcomes(spark, data_dir), "outcome", "n_messages"))
        == expected
    )
    assert rows(feed_health.feed_delay_histogram(spark, data_dir))[-1] == (
        6,
        "no timestamp",
        1,
    )


def test_sample_delay_histogram_total_matches_published_count(spark):
    outcome_counts = dict(
        rows(
            feed_health.feed_outcomes(spark, sample_dir("sf0.1"))
            .groupBy("outcome")
            .sum("n_messages")
        )
    )
    n_published = sum(
        count
        for outcome, count in outcome_counts.items()
        if outcome.startswith("published")
    )
    assert outcome_counts["unreadable"] > 0 and outcome_counts["no type"] > 0
    assert rows(
        feed_health.feed_delay_histogram(spark, sample_dir("sf0.1"))
        .groupBy()
        .sum("n_edits")
    ) == [(n_published,)]


def test_matching_spreads_hot_key_across_partitions_and_filters_large_dictionary_at_scan(
    large_scale,
):
    session = clone_session(large_scale, {"spark.sql.adaptive.enabled": "false"})
    dictionary_df = session.range(5000).selectExpr(
        "'title' AS kind", "string(id) AS entity_id", "concat('page ', id) AS match_key"
    )
    messages_df = deserialize_records(
        session.range(12_000).select(lit(change("Page 7")).alias("value"))
    )
    matches_df = match_edits(
        decode_edits(messages_df), dictionary_df.withColumn("entity_name", lit("Name"))
    )
    partition_sizes = [
        count
        for _, count in rows(
            matches_df.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == 12_000 and max(partition_sizes) <= 4_600
    *_, scan_filter, scan = get_physical_plan(matches_df).strip().splitlines()
    assert (
        "Filter" in scan_filter
        and "xxhash64" in scan_filter
        and "Range (0, 5000" in scan
    )


def test_matching_requires_timestamp_and_compatible_qualifier(any_scale):
    dictionary_df = table(
        any_scale,
        "kind string, entity_id string, match_key string, entity_name string",
        [
            ("title", "tt1", "drift", "Drift"),
            ("title", "tt2", "drift", "DRIFT"),
            ("person", "nm1", "drift", "Drift"),
        ],
    )
    titles = [
        " drift ",
        "DRIFT (1979 Film)",
        "Drift (actress)",
        "Drift (franchise)",
        "Elsewhere",
    ]
    payloads = [*map(change, titles), change("Drift", timestamp=None), "not JSON"]
    messages_df = deserialize_records(
        table(any_scale, "value string", [(payload,) for payload in payloads])
    )
    matches_df = match_edits(decode_edits(messages_df), dictionary_df)
    assert rows(matches_df, "title", "entity_id") == [
        *[(" drift ", entity_id) for entity_id in ("nm1", "tt1", "tt2")],
        *[("DRIFT (1979 Film)", entity_id) for entity_id in ("tt1", "tt2")],
        ("Drift (actress)", "nm1"),
    ]


@pytest.mark.parametrize(
    "n_pages", [1, 9, 10, 11, MAX_TRACKED_PAGES, MAX_TRACKED_PAGES + 1, 20_000]
)
def test_window_lists_at_most_ten_pages(spark, n_pages):
    matches_df = spark.range(n_pages, numPartitions=3).select(
        concat(lit("page "), "id").alias("title"),
        timestamp_seconds(lit(0)).alias("event_time"),
    )
    (window,) = records(edit_windows(matches_df, Windowing(slide="30 minutes")))
    assert (window["matches"], window["flagged"]) == (n_pages, n_pages >= 3)
    assert window["distinct_pages"] == pytest.approx(n_pages, rel=0.1)
    assert len(set(window["pages"])) == len(window["pages"]) == min(n_pages, 10)


def assert_windows_match(actual, expected):
    windows_by_start = {window["window_start"]: window for window in records(actual)}
    assert len(windows_by_start) == actual.num_rows == len(expected) > 0
    for expected_window in expected:
        window, n_pages = windows_by_start[expected_window["window_start"]], len(
            expected_window["pages"]
        )
        assert (window["window_end"], window["matches"]) == (
            expected_window["window_end"],
            expected_window["matches"],
        )
        assert window["flagged"] == (expected_window["matches"] >= 3)
        assert abs(window["distinct_pages"] - n_pages) <= max(1, n_pages / 10)
        assert (
            len(set(window["pages"]) & set(expected_window["pages"]))
            == len(window["pages"])
            == min(10, n_pages)
        )


# Map each window job to the reference query for its exact windows and the boolean columns to filter that result on.
WINDOW_JOBS = {
    jobs.stream_burst_windows: ("edit_windows", ["is_closed"]),
    jobs.stream_windows_tumbling: ("edit_windows", ["is_closed", "is_tumbling"]),
    jobs.stream_windows_update: ("edit_windows", []),
    jobs.stream_windows_complete: ("lossless_edit_windows", []),
}


@pytest.fixture(scope="module")
def sample_windows(spark):
    return run_concurrently(WINDOW_JOBS, lambda job: job(spark, sample_dir("sf0.01")))


@pytest.mark.parametrize("job", WINDOW_JOBS)
def test_window_streams_match_reference_sql_on_sample(sample_windows, job):
    query_name, filter_columns = WINDOW_JOBS[job]
    reference_rows = records(run_reference_sql(sample_dir("sf0.01"), query_name))
    assert_windows_match(
        sample_windows[job].result(),
        [row for row in reference_rows if all(row[name] for name in filter_columns)],
    )


def test_late_edit_counts_only_in_open_windows(spark, inputs, out):
    minutes_by_day = ([60, 100], [75, 10], [200])
    data_dir = inputs(
        **WATCHED_FILM_INPUTS,
        change_feed=make_feed(
            *(
                [change("Drift", minute) for minute in minutes]
                for minutes in minutes_by_day
            )
        ),
    )
    expected = dict.fromkeys(range(65, 131, 5), 1) | {105: 2}
    for _ in range(2):
        windows = rows(
            jobs.stream_burst_windows(spark, data_dir, out, min_matches=2),
            "window_end",
            "matches",
            "flagged",
        )
        assert [(to_minute_offset(end), *metrics) for end, *metrics in windows] == [
            (end, n, n == 2) for end, n in expected.items()
        ]
    state_df = spark.read.format("statestore").load(
        f"{out}/streams/sliding/checkpoints/windows"
    )
    assert [
        to_minute_offset(end) for (end,) in rows(state_df.select("key.window.end"))
    ] == list(range(205, 231, 5))


def test_update_mode_emits_only_changed_windows(spark, inputs, out):
    data_dir = inputs(
        **WATCHED_FILM_INPUTS,
        change_feed=make_feed([change("Drift", 60)], [change("Drift", 80)]),
    )
    assert jobs.stream_windows_update(spark, data_dir, out).count() == 10
    reports_df = (
        spark.read.parquet(f"{out}/streams/updates/windows")
        .groupBy("report")
        .agg(F.count("*"), F.sum("matches"))
    )
    assert [row[1:] for row in rows(reports_df)] == [(6, 6), (6, 8)]


def test_streams_handle_empty_feed(spark, inputs, out):
    summary = dict(rows(jobs.stream_run_summary(spark, inputs(), out)))
    assert (
        summary.pop("first_matched_event") is summary.pop("last_matched_event") is None
    )
    assert list(summary.values()) == [0] * 7
    assert (
        read_result(out, "stream_windows") == read_result(out, "stream_top_pages") == []
    )
    assert jobs.stream_entity_matches(spark, inputs(), out).count() == 0


def test_publishing_resumes_after_last_processed_file(spark, inputs, out, tmp_path):
    feed_table = pq.read_table(
        Path(inputs(change_feed=make_feed([change("One")]))) / "change_feed.parquet"
    )
    feed_dir = tmp_path / "growing" / "change_feed.parquet"
    feed_dir.mkdir(parents=True)
    for n in (1, 2):
        pq.write_table(feed_table, feed_dir / f"part-{n}.parquet")
        assert (
            jobs.stream_publish_changes(spark, str(feed_dir.parent), out).count() == n
        )


def test_live_monitor_stops_on_timeout_and_resumes(spark, inputs, out, tmp_path):
    data_dir = inputs(**WATCHED_FILM_INPUTS)
    input_dir = tmp_path / "dropped"
    input_dir.mkdir()
    for n, minutes in enumerate(([0, 1, 2], [90])):
        (input_dir / f"{n}.jsonl").write_text(
            "\n".join(
                [*(change("Drift (film)", minute) for minute in minutes), "not JSON"]
            )
        )
        matches_df = live.stream_broker_consume(
            spark, data_dir, out, input_dir=str(input_dir), trigger_seconds=None
        )
        assert matches_df.count() == 3 + n
    start_time = time.monotonic()
    matches_df = live.stream_broker_consume(
        spark, data_dir, out, input_dir=str(input_dir), trigger_seconds=0.2, timeout=1
    )
    assert matches_df.count() == 4
    assert time.monotonic() - start_time < 60 and not spark.streams.active
    summary = dict(rows(live.stream_live_summary(spark, data_dir, out, produced=6)))
    assert (
        summary["events_in_topic"],
        summary["matched_events"],
        summary["windows_flagged"],
    ) == (6, 4, 6)
    assert read_result(out, "stream_windows")[0]["window_start"].startswith(
        "2026-11-01T23:35"
    )


def test_monitor_falls_back_to_published_feed_without_broker(spark, inputs, out):
    data_dir = inputs(
        **WATCHED_FILM_INPUTS,
        change_feed=make_feed(
            [change("Drift", 0), change("Other", 1)], [change("Drift", 90)]
        ),
    )
    for _ in range(2):
        assert live.stream_broker_consume(spark, data_dir, out).count() == 2
    assert (
        dict(rows(live.stream_live_summary(spark, data_dir, out)))["windows_written"]
        == 6
    )


@pytest.mark.parametrize(
    "options, batches",
    [({}, [2_000, 10_000]), ({"max_per_trigger": 5_000}, [2_000, 5_000, 5_000])],
)
def test_folder_topic_is_read_in_bounded_batches(spark, inputs, out, options, batches):
    data_dir = inputs(
        **WATCHED_FILM_INPUTS,
        change_feed=make_feed([change("Drift", n / 100) for n in range(12_000)]),
    )
    matches_df = live.stream_broker_consume(
        spark, data_dir, out, window_mode="update", **options
    )
    batch_col = regexp_extract("_metadata.file_path", r"batch-\d+", 0)
    assert (
        sorted(count for _, count in rows(matches_df.groupBy(batch_col).count()))
        == batches
    )
    live.stream_live_summary(spark, data_dir, out, window_mode="update")
    assert (
        sum(int(window["matches"]) for window in read_result(out, "stream_windows"))
        == 6 * 12_000
    )


def test_backlog_batch_reads_only_matching_dictionary_entries(
    large_scale, inputs, out, monkeypatch
):
    titles = ["Drift", "Drift", "Ember", "Never edited"]
    data_dir = inputs(
        title_basics=[
            {"tconst": f"t{n}", "title_type": "movie", "primary_title": title}
            for n, title in enumerate(titles)
        ],
        title_ratings=[(f"t{n}", 7.0, 9_000) for n in range(len(titles))],
        change_feed=make_feed(
            [
                change(title)
                for title in ("Drift", "DRIFT (film)", "Other", "Another", "Ember")
            ]
        ),
    )
    entity_ids_per_batch = []

    def match_edits_spy(batch_df, dictionary_df):
        entity_ids_per_batch.append(
            sorted(row.entity_id for row in dictionary_df.collect() if row.entity_id)
        )
        return match_edits(batch_df, dictionary_df)

    monkeypatch.setattr(matching, "match_edits", match_edits_spy)
    matches_df = live.stream_broker_consume(
        large_scale, data_dir, out, max_per_trigger=2
    )
    assert sorted(entity_ids_per_batch) == [[], ["t0", "t1"], ["t2"]]
    assert sorted(row.entity_id for row in matches_df.collect()) == [
        "t0",
        "t0",
        "t1",
        "t1",
        "t2",
    ]


def test_monitor_supports_switching_sources(spark, inputs, out, tmp_path):
    data_dir = inputs(
        **WATCHED_FILM_INPUTS, change_feed=make_feed([change("Drift")] * 2)
    )
    input_dir = tmp_path / "dropped"
    input_dir.mkdir()
    (input_dir / "one.jsonl").write_text(change("Drift"))
    for options, expected in (
        ({}, 2),
        ({"input_dir": str(input_dir), "trigger_seconds": None}, 1),
        ({}, 2),
    ):
        assert (
            live.stream_broker_consume(spark, data_dir, out, **options).count()
            == expected
        )
    assert (
        dict(rows(live.stream_live_summary(spark, data_dir, out)))["matched_events"]
        == 3
    )
    with pytest.raises(ValueError, match="was started with"):
        live.stream_broker_consume(spark, data_dir, out, window="1 hour")


@pytest.mark.parametrize(
    "options",
    [{"starting_offsets": "latest"}, {"input_dir": "dropped", "max_per_trigger": 5}],
)
def test_file_source_rejects_unsupported_options(spark, out, options):
    with pytest.raises(ValueError):
        live.stream_broker_consume(spark, "data", out, **options)


def test_console_sink_prints_matches_and_windows(spark, inputs, out):
    data_dir = inputs(
        **WATCHED_FILM_INPUTS, change_feed=make_feed([change("Drift (film)")])
    )
    with scala_console(spark) as captured_output:
        live.stream_broker_consume(
            spark, data_dir, out, console=True, window_mode="update"
        )
    assert (
        "Drift (film)|title" in captured_output.toString()
        and "[Drift (film)]|false" in captured_output.toString()
    )
    assert not Path(out, "streams", "live").exists()


@pytest.mark.parametrize("options, width", [({}, 8), ({"state_partitions": 3}, 3)])
def test_state_partition_count_is_configurable_without_mutating_session(
    spark, inputs, out, monkeypatch, options, width
):
    modified_confs, conf_class = [], type(spark.conf)
    monkeypatch.setattr(
        conf_class,
        "set",
        lambda conf, *args, original_set=conf_class.set: (
            modified_confs.append(conf),
            original_set(conf, *args),
        ),
    )
    jobs.stream_burst_windows(
        spark,
        inputs(**WATCHED_FILM_INPUTS, change_feed=make_feed([change("Drift")])),
        out,
        **options,
    )
    state_df = spark.read.format("state-metadata").load(
        f"{out}/streams/sliding/checkpoints/windows"
    )
    assert state_df.first().numPartitions == width and spark.conf not in modified_confs


def test_stream_failure_stops_other_streams(spark, tmp_path):
    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    failing_df = rate_df.select(raise_error("stopped").cast("int").alias("value"))
    writers = [
        ParquetSink(str(tmp_path), name).writer(df)
        for name, df in (("healthy", rate_df), ("broken", failing_df))
    ]
    with pytest.raises(StreamingQueryException):
        run_streams(writers, trigger_seconds=0.2, timeout=120)
    assert not spark.streams.active


def test_kafka_defaults_to_latest_offset_with_rate_limit():
    topic = KafkaTopic("broker:9092", "changes")
    assert topic.source_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "changes",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "10000",
        "failOnDataLoss": "false",
    }
    assert topic.sink_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "changes",
    }


def test_upsert_handles_out_of_order_records_and_is_idempotent_on_replay(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    table_dir = str(tmp_path / "merged")
    input_dir.mkdir()
    batches = [
        [(5, "a", None), (2, "b", "Old")],
        [(1, "a", "Late"), (3, "b", "New"), (4, "b", "New")],
    ]
    for n, batch_rows in enumerate(batches):
        pq.write_table(
            pa.table(list(zip(*batch_rows)), names=list(ARTICLE_LINKS.columns)),
            input_dir / f"{n}.parquet",
        )
        merged_df = upsert.stream_answer_upserts(spark, str(input_dir), table_dir)
    assert rows(merged_df) == [("a", None, 5, 2), ("b", "New", 4, 3)]

    target_table = upsert.get_answer_table(spark, table_dir)
    upsert.upsert_batch(
        target_table, table(spark, ARTICLE_LINKS.schema, batches[1]), batch=1
    )
    assert rows(target_table.read()) == [("a", None, 5, 2), ("b", "New", 4, 3)]
