"""Data quality checks for the raw catalog: missing values, orphaned foreign keys, duplicate keys and invalid values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    concat_ws,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    struct,
)

from filmloom.operators.joins import find_missing_ids
from filmloom.operators.quality import (
    Check,
    build_checks,
    select_referenced_ids,
    profile_missing_values,
    run_checks,
)
from filmloom.operators.reshape import union_all
from filmloom.plans.workspace import Workspace
from filmloom.sources import files
from filmloom.sources.tables import CATALOG, PEOPLE, TITLES, Table

CHECKS = {str(check): check for check in build_checks(CATALOG.values())}
CHECK_RESULT_SCHEMA = (
    "table_name string, check_kind string, subject string, n_issues bigint"
)


def profile_missing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count nulls and blanks in every raw column and flag the five columns with the highest missing rate."""
    ws = Workspace(spark, data_dir, out_dir)
    column_stats = union_all(
        profile_missing_values(ws.source(table)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in CATALOG.values()
    )
    missing_pct_order = [desc_nulls_last("missing_pct"), "table_name", "column_name"]
    # An unpartitioned window is safe here: there is only one row per catalog column.
    in_top_five = row_number().over(Window.orderBy(*missing_pct_order)) <= 5
    decimals = dict.fromkeys(("null_pct", "empty_pct", "missing_pct"), 3)
    profile = ws.store(
        "profile_missing", column_stats.withColumn("in_top_five", in_top_five)
    )
    ws.together(
        lambda: ws.publish(
            "profile_missing", profile, ["table_name", "column_name"], decimals
        ),
        lambda: ws.publish(
            "emptiest_columns",
            profile.filter("in_top_five"),
            missing_pct_order,
            decimals,
        ),
    )
    return profile


def quality_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    check: str | None = None,
) -> DataFrame:
    """Count orphaned foreign keys, duplicate keys and invalid values in the raw catalog.

    Pass ``check`` to run a single check, such as ``title_crew.orphan.writers``. Each check's result is
    stored in its own partition, and the report merges the latest result of every check that has run.
    """
    if check is not None and check not in CHECKS:
        raise ValueError(f"unknown check {check}; choose from {', '.join(CHECKS)}")
    ws = Workspace(spark, data_dir, out_dir)
    selected_checks = list(CHECKS.values()) if check is None else [CHECKS[check]]
    issue_counts = run_checks(
        {name: ws.source(table) for name, table in CATALOG.items()},
        CATALOG,
        selected_checks,
    )
    (
        issue_counts.withColumn("check", concat_ws(".", *Check._fields))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("check")
        .json(ws.path("checks"))
    )
    return ws.run(merge_quality_checks)


def merge_quality_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the stored quality check results into one report and publish it."""
    ws = Workspace(spark, data_dir, out_dir)
    if not files.exists(spark, ws.path("checks")):
        raise FileNotFoundError(f"no check has stored a result in {ws.out_dir}")
    report = (
        spark.read.schema(CHECK_RESULT_SCHEMA).json(ws.path("checks")).drop("check")
    )
    ws.publish("quality_report", report, Check._fields)
    return report


def _find_orphans(ws: Workspace, parent: Table) -> DataFrame:
    foreign_keys = [
        (child, fk)
        for child in CATALOG.values()
        for fk in child.links
        if fk.parent == parent.name
    ]
    referenced_ids = [
        select_referenced_ids(ws.source(child), fk) for child, fk in foreign_keys
    ]
    fk_columns = [
        struct(lit(child.name).alias("table_name"), lit(fk.column).alias("column_name"))
        for child, fk in foreign_keys
    ]
    referencing_columns = F.filter(
        array(*fk_columns), lambda _, index: bit_get("used_by", index) == 1
    )
    return find_missing_ids(
        ws.source(parent).select(*parent.key), referenced_ids
    ).select(
        inline(referencing_columns),
        lit(parent.name).alias("parent_table"),
        col("id").alias("orphan_id"),
    )


def orphan_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List orphaned ids with the table and column that reference them, for tracing the orphan counts."""
    ws = Workspace(spark, data_dir, out_dir)
    return union_all(_find_orphans(ws, parent) for parent in (TITLES, PEOPLE))
