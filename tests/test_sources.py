import gzip
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    desc,
    lit,
    raise_error,
    spark_partition_id,
)

from filmloom.session import clone_session
from filmloom.sources import scratch
from filmloom.sources.caches import LookupCache
from filmloom.sources.dumps import find_dump, land_lines, read_dump
from filmloom.sources.layers import DumpLayer, ParquetLayer
from filmloom.sources.results import (
    count_records,
    read_csv,
    read_csv_numbered,
    write_csv,
)
from filmloom.sources.tables import CREW, DUMP_LINES, RATINGS, TITLES
from filmloom.sources.versions import MergeOnReadTable, VersionedTable
from tests.support import get_physical_plan, rows, table, written_tables

RATINGS_HEADER = "tconst\taverageRating\tnumVotes"


def write_dump(path: Path, *lines: str) -> None:
    path.write_bytes(gzip.compress("\n".join(lines).encode()))


def inject_failure(df):
    return df.withColumn(df.columns[0], raise_error("stopped").cast(df.dtypes[0][1]))


def test_read_dump_preserves_valid_fields_in_malformed_lines(spark, tmp_path):
    # Synthetic, deliberately malformed lines.
    lines = [
        '"tt1\t7.5\t10',
        "",
        "   ",
        "#tt2\t\\N\t\tsurplus",
        "\t\t",
        " \t7,5",
        "tt3",
        "tt3",
        RATINGS_HEADER,
    ]
    write_dump(tmp_path / "title.ratings.tsv.gz", RATINGS_HEADER, *lines)
    dump_df = read_dump(spark, find_dump(spark, str(tmp_path), RATINGS.name), RATINGS)
    ids = [None, " ", "#tt2", "tconst", "tt3", "tt3"]
    assert set(rows(dump_df)) == {(tconst, None, None) for tconst in ids} | {
        ('"tt1', 7.5, 10)
    }
    assert dump_df.count() == dump_df.select("num_votes").count() == 7


def test_parses_line_with_thousands_of_extra_fields(spark, tmp_path):
    write_dump(
        tmp_path / "title.ratings.tsv.gz",
        RATINGS_HEADER,
        "tt1\t7.5\t10" + "\tx" * 21_000,
    )
    assert rows(DumpLayer("tsv", str(tmp_path)).read(spark, RATINGS.name)) == [
        ("tt1", 7.5, 10)
    ]


def test_uncompressed_dumps_split_across_partitions_and_drop_only_headers(
    spark, tmp_path
):
    row_counts = [5_000, 0, 1, 3, 700]
    for file_index, row_count in enumerate(row_counts):
        lines = [RATINGS_HEADER, *(f"tt{n}\t5.0\t1" for n in range(row_count))]
        (tmp_path / f"title_ratings-{file_index}.tsv").write_text("\n".join(lines))
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": 8_000})
    dump_df = (
        DumpLayer("tsv", str(tmp_path))
        .read(session, RATINGS.name)
        .withColumn("task", spark_partition_id())
    )
    n_rows, n_votes, n_partitions = dump_df.agg(
        F.count("*"), F.sum("num_votes"), count_distinct("task")
    ).first()
    assert n_rows == n_votes == sum(row_counts) and n_partitions > 2 * len(row_counts)


def test_single_gzip_file_is_parsed_and_written_in_parallel(spark, tmp_path):
    rng = random.Random(0)
    write_dump(
        tmp_path / "title.ratings.tsv.gz",
        RATINGS_HEADER,
        *(rng.randbytes(50).hex() for _ in range(60_000)),
    )
    dump_df = DumpLayer("tsv", str(tmp_path)).read(spark, RATINGS.name)
    written_df = ParquetLayer("raw", str(tmp_path / "raw")).write(dump_df, RATINGS.name)
    assert written_df.count() == 60_000 and len(written_df.inputFiles()) > 1
    assert get_physical_plan(dump_df).index("split(") < get_physical_plan(
        dump_df
    ).index("Exchange")


def test_failed_or_interrupted_write_leaves_previous_table_readable(spark, tmp_path):
    layer = ParquetLayer("raw", str(tmp_path))
    for count in (1, 2):
        layer.write(spark.range(count), "numbers", {"count": count})
    with pytest.raises(PySparkException):
        layer.write(inject_failure(spark.range(3)), "numbers")
    assert layer.read(spark, "numbers").count() == 2
    # An interrupted directory swap leaves the table at its backup ("parked") path.
    Path(layer.path("numbers")).rename(layer.path("numbers", "parked"))
    assert layer.holds(spark, "numbers") and layer.note(spark, "numbers") == {
        "count": 2
    }
    assert (
        layer.read(spark, "numbers").count() == 2
        and layer.write(spark.range(4), "numbers").count() == 4
    )


def test_landing_splits_large_files_into_parts_with_headers(spark, tmp_path):
    dump_lines = [
        (
            n,
            "title_ratings",
            "one.tsv",
            n,
            f"tt{n}\t5.0\t{n}" if n > 1 else RATINGS_HEADER,
        )
        for n in range(1, 26)
    ]
    land_lines(
        table(spark, DUMP_LINES.schema, dump_lines),
        [RATINGS, TITLES],
        str(tmp_path),
        lines_per_file=10,
    )
    parts = [
        gzip.decompress(path.read_bytes()).decode()
        for path in tmp_path.rglob("part-*.gz")
    ]
    assert len(parts) == 3 and all(
        part.startswith("tconst\taverage_rating\tnum_votes\n") for part in parts
    )
    landing_layer = DumpLayer("tsv", str(tmp_path))
    assert landing_layer.read(spark, RATINGS.name).agg(F.sum("num_votes")).first()[
        0
    ] == sum(range(2, 26))
    assert not landing_layer.holds(spark, TITLES.name)


def test_dump_treats_only_tab_as_special_character(spark, tmp_path):
    # Synthetic field values that exercise parser edge cases.
    values = [
        '"open',
        'a "b" c',
        "back\\",
        "\\N ",
        "#",
        "carriage\rreturn",
        "last\r",
        "\0nul",
        "\ufeffmark",
        "😀" * 9000,
    ]
    dump_lines = [
        (n, CREW.name, "one.tsv", n, f"{value}\t{value}\t{value}")
        for n, value in enumerate(values, start=2)
    ]
    land_lines(table(spark, DUMP_LINES.schema, dump_lines), [CREW], str(tmp_path))
    assert rows(DumpLayer("tsv", str(tmp_path)).read(spark, CREW.name)) == [
        (value,) * 3 for value in sorted(values)
    ]


def test_csv_round_trip_preserves_values_and_order_across_files(any_scale, tmp_path):
    titles = [
        'Say "no", twice',
        "  padded ",
        "NA",
        "null",
        "\\N",
        "back\\",
        "two\nlines",
        "a\r\nb",
        "#1",
        "日本語",
        None,
    ]
    data = [(title, n, n / 7) for n, title in enumerate(titles * 3)]
    df = table(any_scale, "title string, n int, x double", data)
    out_dir = str(tmp_path / "result")
    write_csv(df.limit(5), out_dir)
    write_csv(df, out_dir, [desc("n")], rows_per_file=4)
    numbered_df = read_csv_numbered(any_scale, out_dir, df.schema, "row_no")
    assert sorted(rows(numbered_df)) == [
        (row_number, *row) for row_number, row in enumerate(reversed(data), start=1)
    ]
    assert rows(count_records(any_scale, [out_dir])) == [("result", len(data))]


def test_csv_sorts_before_rounding(spark, tmp_path):
    df = table(spark, "id string, x double", [("a", 1.004), ("b", 1.001), ("c", 2e7)])
    write_csv(df, str(tmp_path), ["x"], {"x": 2})
    assert (
        next(tmp_path.glob("part-*")).read_text()
        == "id,x\nb,1.00\na,1.00\nc,20000000.00\n"
    )


def test_csv_coalesces_only_when_single_file_is_requested(spark, tmp_path):
    numbers_df = scratch.materialize(spark.range(12, numPartitions=4), "numbers")
    with written_tables(spark) as written_dfs:
        write_csv(numbers_df, str(tmp_path / "parts"))
        write_csv(
            numbers_df,
            str(tmp_path / "single"),
            [desc("id")],
            rows_per_file=5,
            single_file=True,
        )
    assert ["Coalesce" in get_physical_plan(df) for df in written_dfs] == [False, True]
    (part_file,) = (tmp_path / "single").glob("part-*")
    assert part_file.read_text().split() == ["id", *map(str, range(11, -1, -1))]


def test_csv_serializes_arrays_as_json(spark, tmp_path):
    write_csv(table(spark, "pages array<string>", [(["a,b", "c"],)]), str(tmp_path))
    assert rows(read_csv(spark, str(tmp_path), "pages string")) == [('["a,b","c"]',)]


def test_empty_csv_result_includes_header(any_scale, tmp_path):
    out_dir = str(tmp_path / "empty")
    write_csv(table(any_scale, "a int, b int", []), out_dir, ["a"])
    assert read_csv(any_scale, out_dir, "a int, b int").count() == 0
    assert rows(count_records(any_scale, [out_dir])) == [("empty", 0)]


def test_cache_looks_up_only_missing_keys_and_ignores_uncommitted_batches(
    spark, tmp_path
):
    cache = LookupCache(
        spark, str(tmp_path / "cache"), "key int, answer string", ["key"]
    )
    requested_keys = []

    def fill_cache(*keys, answer):
        def look_up(missing_df):
            requested_keys.append(sorted(row.key for row in missing_df.collect()))
            return missing_df.withColumn("answer", lit(answer).cast("string"))

        return rows(
            cache.fill(table(spark, "key int", [(key,) for key in keys]), look_up)
        )

    assert cache.read().count() == 0
    assert fill_cache(1, 2, answer=None) == [(1, None), (2, None)]
    uncommitted_dir = tmp_path / "cache" / "batch-000001-stopped"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.json").write_text(
        '{"key": 3, "answer": "half-written"}\n'
    )
    assert (
        fill_cache(2, 3, answer="né")
        == fill_cache(2, 3, answer="again")
        == [(2, None), (3, "né")]
    )
    assert requested_keys == [[1, 2], [3]] and cache.read().count() == 3


def test_versioned_table_preserves_latest_version_after_failed_commit(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), "id long")
    assert (versioned_table.version(), versioned_table.read().count()) == (-1, 0)
    for version in (0, 2, 10):
        versioned_table.commit(
            versioned_table.read().union(spark.range(version, version + 1)), version
        )
    with pytest.raises(PySparkException):
        versioned_table.commit(inject_failure(versioned_table.read()), 11)
    assert versioned_table.version() == 10 and sorted(rows(versioned_table.read())) == [
        (0,),
        (2,),
        (10,),
    ]


def test_merge_on_read_table_compacts_periodically(spark, tmp_path):
    counts_table = MergeOnReadTable(
        spark,
        str(tmp_path),
        "id long, n long",
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        2,
    )
    base_snapshots = []
    for batch_id in range(7):
        for _ in range(2):
            counts_table.add(
                table(spark, counts_table.schema, [(0, 1), (batch_id + 1, 1)]), batch_id
            )
        assert dict(rows(counts_table.read())) == {0: batch_id + 1} | dict.fromkeys(
            range(1, batch_id + 2), 1
        )
        base_snapshots.append(frozenset(tmp_path.glob("base/*/part-*")))
    assert [base_snapshots.index(snapshot) for snapshot in base_snapshots] == [
        0,
        0,
        2,
        2,
        2,
        5,
        5,
    ]


def test_scratch_tables_are_stored_in_checkpoint_dir(spark):
    state = scratch.IterationState(spark.range(3), "numbers")
    initial_file = Path(state.table.inputFiles()[0].removeprefix("file://"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert initial_file.is_relative_to(urlparse(checkpoint_dir).path)
    assert rows(state.update(state.table.filter("id > 1"))) == [(2,)]
    assert not initial_file.parent.exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(
            SimpleNamespace(conf={}, sparkContext=mock_context), "anything"
        )
