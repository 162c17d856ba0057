"""Shared test helpers for locating sample data, building input tables and comparing results."""

import csv
import io
import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmloom import statements
from filmloom.session import build_session
from filmloom.sources.tables import (
    ARTICLE_LINKS,
    CATALOG,
    CHANGE_FEED,
    DUMP_LINES,
    LANGUAGE_CLAIMS,
    PAGES,
)

INPUT_TABLES = CATALOG | {
    log.name: log
    for log in (DUMP_LINES, LANGUAGE_CLAIMS, ARTICLE_LINKS, PAGES, CHANGE_FEED)
}
STATEMENTS = statements.load()


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    spark = build_session(
        "filmloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # No test runs long enough to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def session_with_broadcast_threshold(
    spark: SparkSession, threshold_bytes: int
) -> SparkSession:
    """Create a new session with the given broadcast join threshold; -1 disables automatic broadcasting."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold_bytes)
    return session


def run_concurrently(
    cases: Iterable, run_case: Callable[..., DataFrame]
) -> dict[object, Future]:
    """Return a completed future per case. Cases run concurrently because scheduling overhead dominates small jobs."""
    with ThreadPoolExecutor(6) as pool:
        return {
            case: pool.submit(lambda case=case: run_case(case).toArrow())
            for case in cases
        }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_tables(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written while the context is active."""
    written_dfs = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            type(spark.range(0)),
            "write",
            property(lambda df: written_dfs.append(df) or DataFrameWriter(df)),
        )
        yield written_dfs


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_inputs(folder: Path, **rows_by_table: list) -> str:
    """Write all input tables as Parquet.

    Rows are dicts or tuples in column order. Omitted columns are null and omitted tables are empty.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for name, spec in INPUT_TABLES.items():
        data = [
            row if isinstance(row, dict) else dict(zip(spec.columns, row))
            for row in rows_by_table.pop(name, [])
        ]
        schema = to_arrow_schema(StructType.fromDDL(spec.schema))
        pq.write_table(pa.Table.from_pylist(data, schema), folder / f"{name}.parquet")
    assert not rows_by_table, f"unknown tables {list(rows_by_table)}"
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the library's SQL statement ``name`` in DuckDB against the input tables in ``data_dir``."""
    return run_sql(data_dir, statements.compose_query(name, STATEMENTS))


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dicts, with timestamps converted to naive UTC."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in arrow_table.to_pylist()
    ]


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as tuples of ``columns`` (default: all), sorted by non-float values (nulls first), then floats."""

    def sort_key(row: tuple) -> list:
        non_float_key = [
            (value is not None, str(value))
            for value in row
            if not isinstance(value, float)
        ]
        return [
            non_float_key,
            [round(value, 6) for value in row if isinstance(value, float)],
        ]

    return sorted(
        (tuple(row[name] for name in columns or row) for row in records(result)),
        key=sort_key,
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert all(map(_values_equal, left, right)), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def read_result(out_dir: str, name: str) -> list[dict]:
    """Read a published CSV result as dicts of strings, preserving row order."""
    parts = sorted((Path(out_dir) / "results" / name).glob("part-*.csv"))
    assert parts, f"{name} was not published"
    return [
        row
        for part in parts
        for row in csv.DictReader(io.StringIO(part.read_bytes().decode(), newline=""))
    ]


def evaluate_expression(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate ``expression`` over a ``value`` column holding ``values`` and return the results in input order."""
    df = table(spark, f"n int, value {data_type}", list(enumerate(values)))
    return [
        row[1]
        for row in sorted(df.select("n", expression).collect(), key=lambda row: row[0])
    ]


def table(spark: SparkSession, schema: str, data: list[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
        ),
        schema,
    )
