"""Ingest TSV dumps into typed Parquet tables and audit the values that fail to parse."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    when,
)

from filmloom.functions.parsing import parse_cell
from filmloom.operators.reshape import aggregate_rows, union_all
from filmloom.plans.workspace import Workspace
from filmloom.sources.dumps import find_dump, land_lines, read_cells, read_dump
from filmloom.sources.layers import Layer, find_layer
from filmloom.sources.tables import CATALOG, DUMP_LINES, TITLES, Table


def _column_total(name: str, data_type: str) -> Column:
    numeric_value = {"string": length(name), "boolean": col(name).cast("int")}.get(
        data_type, col(name)
    )
    return coalesce(F.sum(numeric_value), lit(0)).cast("double")


def compute_control_totals(df: DataFrame, table: Table) -> DataFrame:
    """Compute each column's row count, null count and total (sum, true count or string length) for reconciliation."""
    return aggregate_rows(
        df,
        (
            {
                "table_name": lit(table.name),
                "column_name": lit(name),
                "n_rows": count("*"),
                "n_null": count("*") - count(name),
                "total": _column_total(name, data_type),
            }
            for name, data_type in table.columns.items()
        ),
    )


def _dump_paths(ws: Workspace, tables: Sequence[Table]) -> dict[str, list[str]]:
    """Return each table's dump paths. Input delivered as a log of lines is written to dump files first."""
    needs_landing = ws.has_source(DUMP_LINES)
    dump_dir = ws.path("dumps") if needs_landing else ws.data_dir
    if needs_landing:
        land_lines(ws.source(DUMP_LINES), tables, dump_dir)
    paths = {table.name: find_dump(ws.spark, dump_dir, table.name) for table in tables}
    missing = [name for name, table_paths in paths.items() if not table_paths]
    if missing and not needs_landing:
        raise FileNotFoundError(f"no dump of {', '.join(missing)} in {dump_dir}")
    return paths


def ingest_dumps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the seven dumps to the raw Parquet layer and return its control totals.

    Gzip cannot be split or pruned, so converting once gives every downstream job parallel, columnar reads.
    """
    ws = Workspace(spark, data_dir, out_dir)
    paths = _dump_paths(ws, list(CATALOG.values()))

    def ingest_table(table: Table) -> DataFrame:
        raw_df = ws.layer("raw").write(
            read_dump(spark, paths[table.name], table), table.name
        )
        return compute_control_totals(raw_df, table)

    return union_all(
        ws.together(*(partial(ingest_table, table) for table in CATALOG.values()))
    )


def scan_title_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the title dump as typed rows for inspection before ingestion. Malformed cells become null."""
    paths = _dump_paths(Workspace(spark, data_dir, out_dir), [TITLES])
    return read_dump(spark, paths[TITLES.name], TITLES)


def profile_malformed_cells(cells: DataFrame, table: Table) -> DataFrame:
    """Count non-null and malformed raw cells per typed column, with the smallest malformed value as an example."""

    def profile_column(name: str, data_type: str) -> dict[str, Column]:
        malformed = when(parse_cell(name, data_type).isNull(), col(name))
        return {
            "table_name": lit(table.name),
            "column_name": lit(name),
            "n_filled": count(name),
            "n_malformed": count(malformed),
            "example": F.min(malformed),
        }

    return aggregate_rows(
        cells,
        (
            profile_column(name, data_type)
            for name, data_type in table.typed_columns.items()
        ),
    )


def audit_dump_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the cells that ingestion sets to null in each numeric and boolean column, with an example.

    Once converted, a malformed cell looks like a missing value, so a shifted column would go unnoticed.
    """
    tables = [table for table in CATALOG.values() if table.typed_columns]
    paths = _dump_paths(Workspace(spark, data_dir, out_dir), tables)
    return union_all(
        profile_malformed_cells(read_cells(spark, paths[table.name], table), table)
        for table in tables
    )


def layer_inventory(
    spark: SparkSession, layers: Sequence[Layer], tables: Sequence[str], id_column: str
) -> DataFrame:
    """Return the first layer that contains each table, with the table's row count and distinct id count there.

    A table missing from every layer is reported as ``absent``, with null counts.
    """

    def describe_table(name: str) -> DataFrame:
        layer = find_layer(spark, layers, name)
        label_cols = [
            lit(name).alias("table_name"),
            lit(layer.name if layer else "absent").alias("layer"),
        ]
        if layer is None:
            return spark.range(1).select(
                *label_cols,
                *(lit(None).cast("long").alias(n) for n in ("n_rows", "n_ids")),
            )
        df = layer.read(spark, name, CATALOG[name].schema if name in CATALOG else None)
        return df.agg(
            *label_cols,
            count("*").alias("n_rows"),
            count_distinct(id_column).alias("n_ids"),
        )

    return union_all(map(describe_table, tables))
