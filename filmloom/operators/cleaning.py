"""Data cleaning driven by table definitions: fix invalid values, deduplicate by key and drop orphan rows.

Cleaning removes few rows, so large tables are scanned for them on their key columns only. The full rows
are shuffled only if the affected keys are too large to broadcast.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from filmloom.operators.joins import drop_orphans
from filmloom.operators.quality import aggregate_key_groups
from filmloom.operators.ranking import deduplicate_by_key
from filmloom.sources.scratch import materialize
from filmloom.sources.sizes import is_small
from filmloom.sources.tables import ViolationAction, Table


def apply_cleaning_rules(df: DataFrame, table: Table) -> DataFrame:
    """Set blank strings and invalid values to null, and drop rows that violate a ``DROP`` rule. Does not shuffle.

    Foreign keys are left unchanged: a blank one matches no cleaned parent, so its row is later dropped as an orphan.
    """
    foreign_keys = {fk.column for fk in table.parents}
    string_cols = [
        name
        for name, data_type in table.columns.items()
        if data_type == "string" and name not in foreign_keys
    ]
    violations = {name: f"trim({name}) = ''" for name in string_cols}
    for rule in table.rules:
        if rule.remedy is ViolationAction.CLEAR:
            violations[rule.column] = rule.violation
        elif rule.remedy is ViolationAction.DROP:
            df = df.filter(f"NOT ({rule.violation})")
    return df.selectExpr(
        *(
            (
                f"IF({violations[name]}, NULL, {name}) AS {name}"
                if name in violations
                else name
            )
            for name in table.columns
        )
    )


def deduplicate_table(df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate a materialized table by its key.

    Duplicates are detected on the key columns. If few IDs are affected, only their rows are shuffled, and
    the other rows pass through in their stored order.
    """
    if is_small(df):
        return deduplicate_by_key(df, table.key)
    leading_key = col(table.key[0])
    affected_ids = materialize(
        aggregate_key_groups(df, table)
        .filter(col("surplus") > 0)
        .select(leading_key.alias("_id")),
        "repeats",
    )
    if not is_small(affected_ids):
        return deduplicate_by_key(df, table.key)
    affected_ids = broadcast(affected_ids)
    is_affected = leading_key.eqNullSafe(col("_id"))
    unaffected_df = df.join(affected_ids, is_affected, "left_anti")
    return unaffected_df.unionByName(
        deduplicate_by_key(df.join(affected_ids, is_affected, "left_semi"), table.key)
    )


def clean_table(
    df: DataFrame, table: Table, get_parent_ids: Callable[[str], DataFrame]
) -> DataFrame:
    """Apply the cleaning rules, deduplicate by key and drop rows with a missing parent.

    ``get_parent_ids`` returns the cleaned IDs of a parent table by name. Unknown IDs inside lists are kept.
    """
    cleaned_df = apply_cleaning_rules(df, table)
    result = deduplicate_table(cleaned_df, table)
    for fk in table.parents:
        result = drop_orphans(
            result, fk.column, get_parent_ids(fk.parent), source=cleaned_df
        )
    return result
