"""Tests for upserting a dump delivery into the cleaned catalog. All delivery lines are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from filmloom.plans import genres, merging
from filmloom.sources.tables import CATALOG
from tests.builders import film, person
from tests.support import rows, write_inputs

STORED_TABLES = {
    "title_basics": [film("tt1"), film("tt2")],
    "name_basics": [person("nm1")],
    "title_ratings": [("tt1", 7.0, 10)],
    "title_principals": [
        ("tt1", None, "nm1", "actor", "voice"),
        ("tt1", 1, "nm1", "actor"),
    ],
}
LINES = [
    ("title_basics", "tt1|movie|Early"),
    ("title_basics", "tt1|movie|Late| |0|2000|1990|95|Western"),
    ("title_basics", "tt3|short|New|New|0|2001||5000"),
    ("title_basics", " |movie"),
    ("title_basics", "  "),
    ("name_basics", "nm2|Newcomer"),
    ("title_ratings", "tt3|8.0|5"),
    ("title_ratings", "tt3|11|5"),
    ("title_ratings", "tt9|8.0|5"),
    ("title_ratings", "tt9|8.0|5"),
    ("title_episode", "tt3|\\N|1|1"),
    ("title_principals", "tt1|\\N|nm2|director"),
    ("title_principals", "tt1|1|nm9|writer"),
]
DELIVERY_ROWS = [
    (n, name, f"{name}.tsv", n + 2, text.replace("|", "\t"))
    for n, (name, text) in enumerate(LINES)
]


def read_store_tables(spark, store_dir):
    return {
        name: rows(spark.read.parquet(f"{store_dir}/{name}.parquet"))
        for name in CATALOG
    }


def test_merge_upserts_valid_rows_and_quarantines_invalid_rows(
    any_scale, inputs, out, tmp_path
):
    data_dir = inputs(**STORED_TABLES, dump_lines=DELIVERY_ROWS)
    assert rows(merging.merge_dump_delivery(any_scale, data_dir, out)) == [
        ("name_basics", 1, 1, 0, 1, 2, 8),
        ("title_akas", 0, 0, 0, 0, 0, 0),
        ("title_basics", 2, 4, 1, 2, 3, 6),
        ("title_crew", 0, 0, 0, 0, 0, 0),
        ("title_episode", 0, 1, 1, 0, 0, 0),
        ("title_principals", 2, 2, 1, 1, 2, 5),
        ("title_ratings", 1, 4, 3, 1, 2, 0),
    ]
    merged_tables = read_store_tables(any_scale, f"{out}/clean")
    assert merged_tables["title_basics"][0] == (
        "tt1",
        "movie",
        "Late",
        None,
        False,
        2000,
        None,
        95,
        "Western",
    )
    assert [row[1:5] for row in merged_tables["title_principals"]] == [
        (None, "nm2", "director", None),
        (1, "nm1", "actor", None),
    ]
    quarantine_df = any_scale.read.schema("line_id long, reason string").parquet(
        f"{out}/quarantine/*/*.parquet"
    )
    assert dict(rows(quarantine_df)) == {
        3: "no tconst",
        7: "invalid average_rating",
        8: "unknown tconst",
        9: "unknown tconst",
        10: "unknown parent_tconst",
        12: "unknown nconst",
    }
    other_dir = str(tmp_path / "elsewhere")
    merging.merge_dump_delivery(
        any_scale, other_dir, other_dir, store_dir=f"{out}/clean", delivery_dir=data_dir
    )
    assert read_store_tables(any_scale, f"{out}/clean") == merged_tables


def test_merge_invalidates_cached_results_and_persists_across_deliveries(
    spark, inputs, out, tmp_path
):
    data_dir = inputs(**STORED_TABLES, dump_lines=DELIVERY_ROWS)
    assert rows(genres.top_genres_per_year(spark, data_dir, out), "genre") == [
        ("Drama",)
    ]
    merging.merge_dump_delivery(spark, data_dir, out)
    assert rows(genres.top_genre_frequency(spark, data_dir, out), "genre") == [
        ("Western",)
    ]
    next_delivery_dir = write_inputs(
        tmp_path / "later", dump_lines=[(1, "title_crew", "crew.tsv", 2, "tt3\tnm2")]
    )
    merging.merge_dump_delivery(spark, data_dir, out, delivery_dir=next_delivery_dir)
    assert read_store_tables(spark, f"{out}/clean")["title_crew"] == [
        ("tt3", "nm2", None)
    ]
    assert len(list(Path(out, "quarantine").iterdir())) == 2


def test_failed_merge_leaves_tables_unchanged(
    spark, inputs, out, tmp_path, monkeypatch
):
    data_dir = inputs(**STORED_TABLES)
    delivery_dir = write_inputs(tmp_path / "delivery", dump_lines=DELIVERY_ROWS)
    merging.merge_dump_delivery(spark, data_dir, out)
    tables_before = read_store_tables(spark, f"{out}/clean")
    monkeypatch.setattr(
        merging,
        "replace_by_key",
        lambda target_df, *_: target_df.filter(raise_error("disk full").isNull()),
    )
    with pytest.raises(Exception, match="disk full"):
        merging.merge_dump_delivery(spark, data_dir, out, delivery_dir=delivery_dir)
    Path(delivery_dir, "dump_lines.parquet").write_text(
        "deliberately corrupted for the test"
    )
    with pytest.raises(Exception, match="dump_lines"):
        merging.merge_dump_delivery(spark, data_dir, out, delivery_dir=delivery_dir)
    assert read_store_tables(spark, f"{out}/clean") == tables_before
