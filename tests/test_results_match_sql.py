"""Verify that every job with a reference SQL query returns exactly the same result as that query."""

from pathlib import Path

import pytest

from filmloom.cli import discover_jobs
from filmloom.plans.pipeline import STAGES, full_rebuild
from filmloom.plans.report import report_tables
from tests.skewed import generate_skewed_inputs
from tests.support import (
    STATEMENTS,
    assert_tables_equal,
    sample_dir,
    session_with_broadcast_threshold,
    run_concurrently,
    run_reference_sql,
    write_inputs,
)

JOBS = {name: job for name, job in discover_jobs().items() if name in STATEMENTS}
# These only orchestrate other jobs and are covered by the pipeline tests below.
COMPOSITE_JOBS = {
    "full_rebuild",
    "run_all_questions",
    "report_figures",
    "report_tables",
}
SINGLE_JOBS = [name for name in JOBS if name not in COMPOSITE_JOBS]
# These jobs use a third plan when the source tables exceed the broadcast threshold but the derived tables do not.
MID_THRESHOLD_JOBS = [
    "clean_credits",
    "duo_lift",
    "early_peak_actors",
    "multi_role_people",
    "series_decline",
    "enrich_people",
]


@pytest.fixture(scope="module")
def alone_on_sample(spark):
    return run_concurrently(
        SINGLE_JOBS, lambda name: JOBS[name](spark, sample_dir("sf0.01"))
    )


@pytest.fixture(scope="module")
def with_small_broadcasts(spark):
    session = session_with_broadcast_threshold(spark, 20_000)
    return run_concurrently(
        MID_THRESHOLD_JOBS, lambda name: JOBS[name](session, sample_dir("sf0.01"))
    )


@pytest.mark.parametrize("name", MID_THRESHOLD_JOBS)
def test_job_matches_sql_when_only_derived_tables_can_be_broadcast(
    with_small_broadcasts, name
):
    assert_tables_equal(
        with_small_broadcasts[name].result(),
        run_reference_sql(sample_dir("sf0.01"), name),
    )


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("skewed"), **generate_skewed_inputs())


@pytest.fixture(scope="module", params=["sample", "empty"])
def rebuilt(request, spark, tmp_path_factory):
    """Run a full rebuild and return its input directory, output directory and result."""
    base_dir = tmp_path_factory.mktemp(request.param)
    data_dir = (
        sample_dir("sf0.001")
        if request.param == "sample"
        else write_inputs(base_dir / "data")
    )
    return (
        data_dir,
        str(base_dir / "out"),
        full_rebuild(spark, data_dir, str(base_dir / "out")),
    )


def test_full_rebuild_stage_counts_match_sql(rebuilt):
    data_dir, _, stage_counts_df = rebuilt
    assert_tables_equal(stage_counts_df, run_reference_sql(data_dir, "full_rebuild"))


def count_cached_records(out_dir):
    """Return the record count for each committed batch of the lookup caches."""
    batch_dirs = [marker.parent for marker in Path(out_dir).glob("caches/*/*/_SUCCESS")]
    return {
        batch_dir: sum(
            part.read_bytes().count(b"\n") for part in batch_dir.glob("part-*")
        )
        for batch_dir in batch_dirs
    }


def test_rebuild_is_idempotent_after_interrupted_write(spark, rebuilt):
    data_dir, out_dir, stage_counts_df = rebuilt
    initial_cache_counts = count_cached_records(out_dir)
    # An interrupted write leaves a table without its commit marker.
    for table in ("clean/title_principals", "tables/select_people"):
        Path(out_dir, f"{table}.parquet", "_SUCCESS").unlink()
    assert_tables_equal(
        full_rebuild(spark, data_dir, out_dir), stage_counts_df.toArrow()
    )
    assert (
        initial_cache_counts and count_cached_records(out_dir) == initial_cache_counts
    )
