"""Test stale page detection and the name match audit against hand-computed results."""

from pathlib import Path

import pytest

from filmloom.functions.parsing import parse_iso_seconds
from filmloom.session import clone_session
from filmloom.streaming import staleness
from filmloom.streaming.match_audit import edit_match_audit
from tests.builders import DAY_ONE, change, make_feed, film, make_page
from tests.support import evaluate_expression, rows, write_inputs

START_EPOCH_SECONDS = int(DAY_ONE.timestamp())
PAGES = [
    make_page(1, "Drift", retrieved_at="2026-11-01T00:00:00Z"),
    make_page(2, "Drift", retrieved_at="2026-11-02T02:10:00+02:00"),
    make_page(3, "Adrift", alias_of="Drift"),
    make_page(4, "Undated", retrieved_at="last week"),
]
LINKS = [
    (1, "tt1", "Drift"),
    (2, "tt2", "Adrift"),
    (3, "nm1", "Undated"),
    (4, "nm2", "Nowhere"),
]
FIRST_BATCH = [
    change("Drift", 10),
    change("Drift", 20),
    change("Drift", 20),
    change("drift", 30),
    change("Nowhere", 30),
]
SECOND_BATCH = [
    change("Drift", 20),
    change("Drift", 20, bot=True),
    change("Drift", 11),
    change("Undated", -(10**8)),
    "{",
]
FEED = make_feed(FIRST_BATCH, SECOND_BATCH)
EXPECTED_AFTER_FIRST_BATCH = [("tt1", 1, 20, 20), ("tt2", 1, 20, 20)]
EXPECTED_AFTER_SECOND_BATCH = [
    ("nm1", 1, -(10**8), -(10**8)),
    ("tt1", 3, 11, 20),
    ("tt2", 3, 11, 20),
]


def collect_stale_articles(spark, data_dir, out_dir):
    stale_rows = rows(
        staleness.stream_stale_articles(spark, data_dir, out_dir),
        "entity_id",
        "n_edits",
        "first_edit",
        "last_edit",
    )
    return [
        (
            entity_id,
            n_edits,
            (first_edit - START_EPOCH_SECONDS) // 60,
            (last_edit - START_EPOCH_SECONDS) // 60,
        )
        for entity_id, n_edits, first_edit, last_edit in stale_rows
    ]


def write_input_file(folder, table_name, table_rows, target_path):
    Path(target_path).write_bytes(
        Path(
            write_inputs(folder / "staged", **{table_name: table_rows}),
            f"{table_name}.parquet",
        ).read_bytes()
    )


def test_new_files_are_processed_once_and_refetch_clears_staleness(
    any_scale, inputs, out, tmp_path
):
    data_dir = inputs(wiki_pages=PAGES, article_links=LINKS)
    feed_path = Path(data_dir, "change_feed.parquet")
    feed_path.unlink()
    feed_path.mkdir()
    write_input_file(
        tmp_path, "change_feed", FEED[: len(FIRST_BATCH)], feed_path / "first.parquet"
    )
    assert (
        collect_stale_articles(any_scale, data_dir, out) == EXPECTED_AFTER_FIRST_BATCH
    )
    write_input_file(
        tmp_path, "change_feed", FEED[len(FIRST_BATCH) :], feed_path / "second.parquet"
    )
    assert (
        collect_stale_articles(any_scale, data_dir, out)
        == collect_stale_articles(any_scale, data_dir, out)
        == EXPECTED_AFTER_SECOND_BATCH
    )
    updated_pages = [*PAGES, make_page(5, "Drift", retrieved_at="2026-11-03")]
    write_input_file(
        tmp_path, "wiki_pages", updated_pages, f"{data_dir}/wiki_pages.parquet"
    )
    assert (
        collect_stale_articles(any_scale, data_dir, out)
        == EXPECTED_AFTER_SECOND_BATCH[:1]
    )


def test_edits_are_counted_exactly_once_after_mid_batch_failure_and_feed_rewrite(
    spark, inputs, out, tmp_path
):
    data_dir = inputs(
        wiki_pages=PAGES, article_links=LINKS, change_feed=make_feed(FIRST_BATCH)
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="outdated_articles"
    ):
        patch.delattr(staleness, "outdated_articles")
        staleness.stream_stale_articles(spark, data_dir, out)
    assert collect_stale_articles(spark, data_dir, out) == EXPECTED_AFTER_FIRST_BATCH
    write_input_file(tmp_path, "change_feed", FEED, f"{data_dir}/change_feed.parquet")
    assert collect_stale_articles(spark, data_dir, out) == EXPECTED_AFTER_SECOND_BATCH


def test_fetch_timestamp_parsing_ignores_session_time_zone(spark):
    session = clone_session(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    valid_timestamps = [
        "2026-11-02",
        "2026-11-02T00:00",
        "2026-11-02 00:00:00.9Z",
        "20261102T013000+0130",
        "2026-11-01T22-02",
    ]
    invalid_timestamps = [
        None,
        "",
        "2026",
        "T10:00",
        "2026-13-02",
        "2026-11-02T00:00:00+99:00",
        "2026-11-02 or so",
    ]
    parsed = evaluate_expression(
        session, parse_iso_seconds("value"), valid_timestamps + invalid_timestamps
    )
    assert parsed == [START_EPOCH_SECONDS] * len(valid_timestamps) + [None] * len(
        invalid_timestamps
    )


def test_match_audit_assigns_each_verdict(any_scale, inputs):
    titles_by_id = {
        "tt1": "Drift",
        "tt2": "Drift",
        "tt3": "Drift",
        "tt4": "Other name",
        "tt5": "Drift",
    }
    data_dir = inputs(
        title_basics=[
            film(tconst, title=title) for tconst, title in titles_by_id.items()
        ],
        title_ratings=[
            (tconst, 7.0, 5 if tconst == "tt5" else 5000) for tconst in titles_by_id
        ],
        wiki_pages=PAGES,
        article_links=[
            (n, f"tt{n}", page_title)
            for n, page_title in enumerate(
                ["Drift", "Undated", "Nowhere", "Adrift", "Drift"], 1
            )
        ],
        change_feed=make_feed(
            [
                *map(change, ["Drift", "Drift", "Drift (river)"]),
                change("Drift", timestamp=None),
            ]
        ),
    )
    assert rows(edit_match_audit(any_scale, data_dir)) == [
        ("Drift", "tt1", 2, "Drift", "confirmed"),
        ("Drift", "tt2", 2, "Undated", "other_page"),
        ("Drift", "tt3", 2, None, "unverified"),
        ("Drift", "tt4", 2, "Drift", "missed"),
        ("Drift", "tt5", 2, "Drift", "not_in_dictionary"),
    ]
