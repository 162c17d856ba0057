"""Data profiling and integrity checks. Each input is pre-aggregated before any shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    shiftright,
)

from filmloom.functions.numbers import percent
from filmloom.functions.text import entries, is_blank
from filmloom.operators.joins import find_missing_ids
from filmloom.operators.reshape import aggregate_rows, union_all
from filmloom.sources.tables import ForeignKey, Table


class Check(NamedTuple):
    """Identifier of a data quality check. ``check_kind`` is ``orphan``, ``duplicate`` or ``rule``."""

    table_name: str
    check_kind: str
    subject: str

    def __str__(self) -> str:
        return ".".join(self)

    def row(self, n_issues: Column) -> dict[str, Column]:
        """Build this check's report row for ``aggregate_rows``."""
        return {name: lit(value) for name, value in self._asdict().items()} | {
            "n_issues": n_issues
        }


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's data type and its null and blank counts and percentages, in a single pass."""
    rows = [
        {
            "column_name": lit(name),
            "data_type": lit(data_type),
            "n_rows": count("*"),
            "null_count": count("*") - count(name),
            "empty_count": (
                count_if(is_blank(name))
                if data_type == "string"
                else lit(0).cast("long")
            ),
        }
        for name, data_type in df.dtypes
    ]
    return aggregate_rows(df, rows).withColumns(
        {
            "null_pct": percent("null_count", "n_rows"),
            "empty_pct": percent("empty_count", "n_rows"),
            "missing_pct": percent(col("null_count") + col("empty_count"), "n_rows"),
        }
    )


def build_checks(tables: Iterable[Table]) -> list[Check]:
    """Build all checks implied by the tables' foreign keys, primary keys and validation rules."""
    checks = []
    for table in tables:
        checks += [Check(table.name, "orphan", fk.column) for fk in table.links]
        checks.append(Check(table.name, "duplicate", "key"))
        checks += [Check(table.name, "rule", rule.column) for rule in table.rules]
    return checks


def select_referenced_ids(df: DataFrame, fk: ForeignKey) -> DataFrame:
    """Select the non-null foreign key values as column ``id``, skipping blank list entries."""
    if fk.is_list:
        return df.select(explode(entries(fk.column)).alias("id")).filter(
            ~is_blank("id")
        )
    return df.select(col(fk.column).alias("id")).filter(col("id").isNotNull())


def _orphan_counts(
    parent_ids: DataFrame, references: Mapping[Check, DataFrame]
) -> DataFrame:
    orphans = find_missing_ids(parent_ids, list(references.values()))
    return aggregate_rows(
        orphans,
        (
            check.row(count_if(bit_get("used_by", lit(bit)) == 1))
            for bit, check in enumerate(references)
        ),
    )


def aggregate_key_groups(df: DataFrame, table: Table, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` and the duplicate count ``surplus`` (rows minus distinct keys) per key group.

    For (id, sequence number) keys, the sequence numbers are packed into 64-bit bitmaps. Rows with the same id
    are usually co-located, so this shuffles about one row per id instead of one per key.
    """
    if not table.is_numbered:
        return df.groupBy(*table.key).agg(
            (count("*") - 1).alias("surplus"), *aggregates
        )
    id_col, seq_col = table.key
    # A null sequence number gives a null bitmap_no, so it forms a separate group.
    bitmap = bit_or(expr(f"shiftleft(1L, coalesce({seq_col} & 63, 0))"))
    n_duplicates = count("*") - bit_count(bitmap)
    return df.groupBy(id_col, shiftright(seq_col, 6).alias("bitmap_no")).agg(
        n_duplicates.alias("surplus"), *aggregates
    )


def _count_row_issues(
    df: DataFrame, table: Table, checks: Sequence[Check]
) -> DataFrame:
    """Run a table's duplicate and rule checks in one scan. Only the duplicate check requires a shuffle."""
    violations = [
        count_if(expr(rule.violation)).alias(f"invalid_{rule.column}")
        for rule in table.rules
    ]
    columns = {
        check: f"invalid_{check.subject}" if check.check_kind == "rule" else "surplus"
        for check in checks
    }
    counts = (
        aggregate_key_groups(df, table, *violations)
        if "surplus" in columns.values()
        else df.agg(*violations)
    )
    return aggregate_rows(
        counts,
        (check.row(coalesce(F.sum(name), lit(0))) for check, name in columns.items()),
    )


def run_checks(
    dfs: Mapping[str, DataFrame], tables: Mapping[str, Table], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its ``n_issues``, including checks that found none.

    Orphan checks count distinct unmatched ids, duplicate checks count redundant rows, and rule checks
    count invalid rows.
    """
    results = []
    for table in tables.values():
        row_checks = [
            check
            for check in checks
            if check.table_name == table.name and check.check_kind != "orphan"
        ]
        if row_checks:
            results.append(_count_row_issues(dfs[table.name], table, row_checks))
        references = {
            check: select_referenced_ids(dfs[child.name], fk)
            for child in tables.values()
            for fk in child.links
            if fk.parent == table.name
            and (check := Check(child.name, "orphan", fk.column)) in checks
        }
        if references:
            results.append(
                _orphan_counts(dfs[table.name].select(*table.key), references)
            )
    return union_all(results)
