"""Verify that a stream restarted in the same output directory processes all new input and nothing else."""

import os
from pathlib import Path

import pyarrow as pa
import pytest

from filmloom.streaming import jobs, upsert
from tests.builders import change, make_feed, film
from tests.support import rows, run_concurrently, write_inputs

JOBS = [
    jobs.stream_burst_windows,
    jobs.stream_windows_tumbling,
    jobs.stream_windows_update,
    jobs.stream_windows_complete,
    jobs.stream_entity_bursts,
    jobs.stream_restart,
    jobs.stream_run_summary,
    upsert.article_cache_upsert,
]
FEED = make_feed(
    [change("Drift", minute) for minute in (0, 1, 2)],
    [change("Drift", minute) for minute in (100, 101, 102, 103, 300)],
)
# Three files: the first day, part of the second day, and the rest of the second day.
INPUT_INCREMENTS = [
    {"change_feed": FEED[:3], "article_links": [(1, "a", "Old")]},
    {"change_feed": FEED[3:5], "article_links": [(2, "a", "New"), (3, "b", None)]},
    {"change_feed": FEED[5:], "article_links": [(4, "b", "Found")]},
]


def run_incrementally(spark, job, folder: Path) -> pa.Table:
    """Return resumed and fresh-run results after each input increment, plus a final rerun with no new input."""
    data_dir = Path(
        write_inputs(
            folder / "data",
            title_basics=[film("tt1", title="Drift")],
            title_ratings=[("tt1", 7.0, 5000)],
        )
    )
    for log_path in (data_dir / f"{name}.parquet" for name in INPUT_INCREMENTS[0]):
        log_path.unlink()
        log_path.mkdir()

    def run_job(out_name: str) -> str:
        return str(rows(job(spark, str(data_dir), str(folder / out_name))))

    resumed, fresh = [], []
    for index, increment in enumerate(INPUT_INCREMENTS):
        staging_dir = Path(write_inputs(folder / f"file {index}", **increment))
        for name in increment:
            (staging_dir / f"{name}.parquet").rename(
                data_dir / f"{name}.parquet" / f"part [{index}] 100%.parquet"
            )
        resumed.append(run_job("resumed"))
        fresh.append(run_job(f"fresh {index}") if index else resumed[0])
    return pa.table(
        {"resumed": [*resumed, run_job("resumed")], "fresh": [*fresh, fresh[-1]]}
    )


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    session = spark.newSession()
    job_dirs = {job: tmp_path_factory.mktemp(job.__name__) for job in JOBS}
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return run_concurrently(
        JOBS,
        lambda job: spark.createDataFrame(
            run_incrementally(session, job, job_dirs[job])
        ),
    )


@pytest.mark.parametrize("job", JOBS)
def test_resumed_run_matches_fresh_run(runs, job):
    results = runs[job].result().to_pydict()
    assert results["resumed"] == results["fresh"] and len(
        set(results["resumed"])
    ) == len(INPUT_INCREMENTS)


def test_ingests_only_new_rows_from_overwritten_log(spark, inputs, out):
    for log_rows in ([(1, "a", "Old")], [(1, "a", "Old"), (2, "a", "New")]):
        merged_df = upsert.article_cache_upsert(
            spark, inputs(article_links=log_rows), out, deliveries=1
        )
    assert rows(merged_df) == [("a", "New", 2, 2)]


def test_publishes_new_feed_file_with_old_modification_time(spark, out, tmp_path):
    feed_dir = tmp_path / "data" / "change_feed.parquet"
    feed_dir.mkdir(parents=True)
    content = Path(
        write_inputs(tmp_path / "staged", change_feed=FEED), feed_dir.name
    ).read_bytes()
    (feed_dir / "recent.parquet").write_bytes(content)
    jobs.stream_publish_changes(spark, str(feed_dir.parent), out)
    (feed_dir / "restored.parquet").write_bytes(content)
    os.utime(feed_dir / "restored.parquet", (10**9, 10**9))
    assert jobs.stream_publish_changes(
        spark, str(feed_dir.parent), out
    ).count() == 2 * len(FEED)
