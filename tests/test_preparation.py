import gzip

import pytest

from filmloom.plans import cleaning, ingestion, validation
from filmloom.plans.genres import top_genres_per_year
from filmloom.plans.workspace import Workspace
from filmloom.sources.tables import CATALOG
from tests.builders import film, person
from tests.support import get_physical_plan, read_result, rows

DIRTY_INPUTS = {
    "title_basics": [
        film("tt1"),
        film("tt1"),
        ("tt2", "tvEpisode", " ", " Kept ", None, 2001, 2000, -5, ""),
        ("tt3", "movie", "Undated", None, False, None, 1999, 1000, None),
        film("tt4", year=2031, runtime=1001),
    ],
    "name_basics": [
        ("nm1", "Ada", 1950, 1940, None, "tt1, ,tt9"),
        ("nm2", "Bo", None, 1990),
    ],
    "title_ratings": [
        ("tt1", 8.0, 10),
        ("tt2", None, 5),
        ("tt3", 10.1, 5),
        ("tt9", 5.0, 5),
    ],
    "title_crew": [("tt1", "nm1,nm404", None)],
    "title_episode": [("tt2", "tt1", 1, 1), ("tt3", "tt9", 1, 1)],
    "title_principals": [("tt1", None, "nm1", " ")] * 2
    + [("tt1", 2, "nm404"), ("tt1", 3, "nm404")],
    "title_akas": [("tt1", 1, "One"), ("tt9", 1, "Nine")],
}


def write_dumps(folder, **lines_by_table):
    folder.mkdir()
    for name, table_spec in CATALOG.items():
        text = (
            "\n".join(["\t".join(table_spec.columns), *lines_by_table.get(name, [])])
            + "\n"
        )
        (folder / f"{name.replace('_', '.')}.tsv.gz").write_bytes(
            gzip.compress(text.encode())
        )
    return str(folder)


def test_jobs_run_on_dumps_before_and_after_ingestion(spark, tmp_path, out):
    dumps_dir = write_dumps(
        tmp_path / "dumps",
        title_basics=[
            "tt1\tmovie\tOne\tOne\t0\t2000\t\\N\t90\tDrama",
            "tt2\tmovie\tTwo\tTwo\t1\t2000\t\\N\t90\tWar",
        ],
        title_ratings=["tt1\t8.0\t10", "tt2\t9.0\t99"],
    )
    assert rows(top_genres_per_year(spark, dumps_dir, out), "genre") == [("Drama",)]
    column_totals = rows(
        ingestion.ingest_dumps(spark, dumps_dir, out),
        "table_name",
        "column_name",
        "n_rows",
        "n_null",
        "total",
    )
    assert len(column_totals) == 39
    assert {
        ("title_basics", "is_adult", 2, 0, 1.0),
        ("title_basics", "end_year", 2, 2, 0.0),
    } <= set(column_totals)
    assert rows(
        top_genres_per_year(spark, str(tmp_path / "dumps are gone"), out), "genre"
    ) == [("Drama",)]


def test_missing_dump_raises_file_not_found(spark, tmp_path, out):
    with pytest.raises(FileNotFoundError, match="title_basics"):
        ingestion.ingest_dumps(spark, str(tmp_path), out)


def test_profile_missing_writes_profile_and_columns_with_most_missing_values(
    spark, inputs, out
):
    profile_df = validation.profile_missing(
        spark, inputs(title_basics=DIRTY_INPUTS["title_basics"]), out
    )
    assert rows(
        profile_df.filter("column_name = 'genres'"),
        "null_count",
        "empty_count",
        "missing_pct",
    ) == [(1, 1, 40.0)]
    assert rows(profile_df.filter("column_name = 'job'"), "n_rows", "missing_pct") == [
        (0, None)
    ]
    assert len(read_result(out, "profile_missing")) == 39
    top_missing_columns = [
        (row["column_name"], row["missing_pct"])
        for row in read_result(out, "emptiest_columns")
    ]
    assert top_missing_columns[:3] == [
        ("end_year", "60.000"),
        ("genres", "40.000"),
        ("is_adult", "20.000"),
    ]
    assert len(top_missing_columns) == 5


def test_quality_report_counts_orphan_ids_duplicates_and_rule_violations(
    spark, inputs, out
):
    report = rows(validation.quality_report(spark, inputs(**DIRTY_INPUTS), out))
    assert len(report) == len(read_result(out, "quality_report")) == 23
    assert {".".join(row[:3]): row[3] for row in report if row[3]} == {
        "name_basics.orphan.known_for_titles": 1,
        "name_basics.rule.death_year": 1,
        "title_akas.orphan.title_id": 1,
        "title_basics.duplicate.key": 1,
        "title_basics.rule.end_year": 1,
        "title_basics.rule.runtime_minutes": 2,
        "title_basics.rule.start_year": 1,
        "title_crew.orphan.directors": 1,
        "title_episode.orphan.parent_tconst": 1,
        "title_principals.duplicate.key": 1,
        "title_principals.orphan.nconst": 1,
        "title_principals.rule.ordering": 2,
        "title_ratings.orphan.tconst": 1,
        "title_ratings.rule.average_rating": 1,
    }


def test_single_check_results_are_upserted_into_report(spark, inputs, out):
    data_dir = inputs(**DIRTY_INPUTS)
    for check in ("title_crew.orphan.directors", "title_basics.rule.end_year"):
        validation.quality_report(spark, data_dir, out, check=check)
    repaired_dir = inputs(
        **DIRTY_INPUTS | {"name_basics": [person("nm1"), person("nm404")]}
    )
    merged_df = validation.quality_report(
        spark, repaired_dir, out, check="title_crew.orphan.directors"
    )
    assert rows(merged_df, "subject", "n_issues") == [("directors", 0), ("end_year", 1)]
    with pytest.raises(ValueError, match="unknown check"):
        validation.quality_report(spark, data_dir, out, check="spelling")


def test_cleaning_repairs_values_drops_invalid_rows_and_is_idempotent(
    any_scale, inputs, out, tmp_path
):
    summary_df = cleaning.clean_catalog(any_scale, inputs(**DIRTY_INPUTS), out)
    expected_removed = {
        "title_basics": 1,
        "title_ratings": 3,
        "title_episode": 1,
        "title_principals": 3,
        "title_akas": 1,
    }
    assert (
        dict(rows(summary_df, "table_name", "rows_removed"))
        == dict.fromkeys(CATALOG, 0) | expected_removed
    )

    def read_clean_table(name):
        return any_scale.read.parquet(f"{out}/clean/{name}.parquet")

    titles_df = read_clean_table("title_basics")
    assert rows(
        titles_df,
        "tconst",
        "original_title",
        "start_year",
        "end_year",
        "runtime_minutes",
    )[1:] == [
        ("tt2", " Kept ", 2001, None, None),
        ("tt3", None, None, 1999, 1000),
        ("tt4", "Title tt4", 2031, None, None),
    ]
    assert rows(read_clean_table("name_basics"), "death_year", "known_for_titles") == [
        (None, "tt1, ,tt9"),
        (1990, None),
    ]
    assert rows(
        read_clean_table("title_principals"), "ordering", "nconst", "category"
    ) == [(None, "nm1", None)]
    rerun_summary_df = cleaning.clean_catalog(
        any_scale, f"{out}/clean", str(tmp_path / "again")
    )
    first_run_counts = rows(summary_df, "table_name", "rows_after", "null_cells")
    assert (
        rows(rerun_summary_df, "table_name", "rows_before", "null_cells")
        == first_run_counts
    )
    assert set(rows(rerun_summary_df, "rows_removed")) == {(0,)}


def test_rated_films_join_avoids_sort_aggregate(any_scale, inputs, out):
    data_dir = inputs(**DIRTY_INPUTS)
    raw_df = Workspace(any_scale, data_dir, out).catalog.rated_films(
        details=["primary_title"]
    )
    assert "SortAggregate" not in get_physical_plan(
        raw_df
    ) and "original_title" not in get_physical_plan(raw_df)
    cleaning.clean_catalog(any_scale, data_dir, out)
    clean_df = Workspace(any_scale, data_dir, out).catalog.rated_films(
        details=["primary_title"]
    )
    assert "Aggregate" not in get_physical_plan(clean_df)
    assert rows(raw_df) == rows(clean_df) == [("tt1", "Title tt1", 8.0, 10, 80)]
