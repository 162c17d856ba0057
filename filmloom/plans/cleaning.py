"""Jobs that write the cleaned catalogue and audit what cleaning removed and retained."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, when

from filmloom.operators.cleaning import clean_table, apply_cleaning_rules
from filmloom.operators.reshape import aggregate_rows, union_all
from filmloom.plans.workspace import CLEAN, Workspace
from filmloom.sources.tables import (
    CATALOG,
    CREDITS,
    LAST_RELEASED_YEAR,
    TITLES,
    ViolationAction,
    Rule,
    Table,
)

# Overrides the default end_year rule, which only compares the two years, when ``clear_undated_ends`` is set.
END_YEAR_RULE = Rule(
    "end_year", "end_year < start_year OR start_year IS NULL", ViolationAction.CLEAR
)


def write_clean(ws: Workspace, table: Table) -> DataFrame:
    """Clean a table, write it to the clean layer and return the stored result."""

    def get_parent_ids(name: str) -> DataFrame:
        return apply_cleaning_rules(ws.source(CATALOG[name]), CATALOG[name]).select(
            *CATALOG[name].key
        )

    if table is TITLES and ws.options.get("clear_undated_ends"):
        table = replace(table, rules=(*table.rules, END_YEAR_RULE))
    return ws.store(
        table.name, clean_table(ws.source(table), table, get_parent_ids), CLEAN
    )


def ensure_clean_tables(ws: Workspace) -> None:
    """Clean and write any tables that are missing from the clean layer."""
    missing_tables = [
        table for table in CATALOG.values() if not ws.is_stored(table.name, CLEAN)
    ]
    ws.together(*(partial(write_clean, ws, table) for table in missing_tables))


def clean_titles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clear_undated_ends: bool = False
) -> DataFrame:
    """Write the deduplicated titles, with blank and invalid values set to null.

    With ``clear_undated_ends``, an end year without a start year is treated as invalid.
    """
    return write_clean(
        Workspace(spark, data_dir, out_dir, clear_undated_ends=clear_undated_ends),
        TITLES,
    )


def clean_credits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated credits, dropping those that reference a missing title or person."""
    return write_clean(Workspace(spark, data_dir, out_dir), CREDITS)


def null_cells(table: Table) -> Column:
    """Return an aggregate expression that counts nulls across all columns of a table."""
    return F.count("*") * len(table.columns) - sum(map(F.count, table.columns))


def summarise_cleaning(ws: Workspace) -> DataFrame:
    """Report each table's row counts before and after cleaning, and its null count in the clean layer."""
    counts = []
    for table in CATALOG.values():
        name = lit(table.name).alias("table_name")
        n_nulls = null_cells(table)
        counts.append(ws.source(table).agg(name, F.count("*").alias("rows_before")))
        counts.append(
            ws.stored_clean(table).agg(
                name, F.count("*").alias("rows_after"), n_nulls.alias("null_cells")
            )
        )
    rows_before = F.max("rows_before")
    rows_after = F.max("rows_after")
    return (
        union_all(counts)
        .groupBy("table_name")
        .agg(
            rows_before.alias("rows_before"),
            rows_after.alias("rows_after"),
            (rows_before - rows_after).alias("rows_removed"),
            F.max("null_cells").alias("null_cells"),
        )
    )


def clean_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clear_undated_ends: bool = False
) -> DataFrame:
    """Write all seven cleaned tables for downstream jobs and report how many rows were removed.

    With ``clear_undated_ends``, the end year is set to null for titles without a start year.
    """
    ws = Workspace(spark, data_dir, out_dir, clear_undated_ends=clear_undated_ends)
    ws.together(*(partial(write_clean, ws, table) for table in CATALOG.values()))
    return summarise_cleaning(ws)


def audit_rows_removed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile row counts between the raw and clean layers, cleaning only tables that are not stored yet."""
    ws = Workspace(spark, data_dir, out_dir)
    ensure_clean_tables(ws)
    return summarise_cleaning(ws).drop("null_cells")


def _value_counts(
    df: DataFrame, table: Table, columns: list[str], count: str
) -> DataFrame:
    rows = [
        {"table_name": lit(table.name), "column_name": lit(name), count: F.count(name)}
        for name in columns
    ]
    return aggregate_rows(df, rows)


def audit_values_nulled(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the runtimes, end years and death years removed by cleaning, including those in duplicate rows."""
    ws = Workspace(spark, data_dir, out_dir)
    counts = []
    for table in CATALOG.values():
        nulled_cols = [
            rule.column for rule in table.rules if rule.remedy is ViolationAction.CLEAR
        ]
        if nulled_cols:
            counts.append(_value_counts(ws.source(table), table, nulled_cols, "before"))
            counts.append(
                _value_counts(ws.catalog.unique(table), table, nulled_cols, "after")
            )
    return (
        union_all(counts)
        .groupBy("table_name", "column_name")
        .agg(
            F.max("before").alias("values_before"), F.max("after").alias("values_after")
        )
        .withColumn("values_set_to_null", col("values_before") - col("values_after"))
    )


def audit_future_titles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the future-dated titles retained by cleaning, and report the latest start year of any title."""
    titles = Workspace(spark, data_dir, out_dir).catalog.rows(TITLES)
    future_id = when(col("start_year") > LAST_RELEASED_YEAR, struct("tconst"))
    return titles.agg(
        count_distinct(future_id).alias("n_future"),
        F.max("start_year").alias("latest_year"),
    )
