"""Upsert an incremental delivery of dumps into an existing cleaned catalog.

The whole delivery is parsed and staged before any target table is modified. Each table is then written alongside its
previous version and swapped in, parents before children. A load that fails midway therefore leaves every table
readable with no orphaned rows, and a rerun completes it.
"""

import uuid
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from filmloom.functions.text import is_blank
from filmloom.operators.cleaning import apply_cleaning_rules
from filmloom.operators.joins import lookup_join
from filmloom.operators.ranking import latest_per_key
from filmloom.operators.reshape import union_all
from filmloom.plans.cleaning import ensure_clean_tables, null_cells
from filmloom.plans.workspace import CLEAN, LAST_MERGE, Workspace
from filmloom.sources.dumps import parse_logged_lines
from filmloom.sources.layers import ParquetLayer
from filmloom.sources.scratch import materialize
from filmloom.sources.sizes import with_join_hint
from filmloom.sources.tables import CATALOG, DUMP_LINES, ViolationAction, Table

COUNT_COLUMNS = (
    "rows_before",
    "n_delivered",
    "n_rejected",
    "n_merged",
    "rows_after",
    "null_cells",
)


def with_rejection_reason(
    staged: DataFrame, table: Table, store: ParquetLayer
) -> DataFrame:
    """Add each staged row's first rejection ``reason``, or null if valid. Checks foreign keys against ``store``."""
    df, id_column = staged, table.key[0]
    reasons = [when(col(id_column).isNull() | is_blank(id_column), f"no {id_column}")]
    for rule in table.rules:
        if rule.remedy is ViolationAction.DROP:
            reasons.append(
                when(
                    coalesce(expr(rule.violation), lit(True)), f"invalid {rule.column}"
                )
            )
    for foreign_key in table.parents:
        parent = CATALOG[foreign_key.parent]
        found_col = f"{foreign_key.column}_found"
        parent_keys = store.read(
            staged.sparkSession, parent.name, parent.schema
        ).select(*parent.key, lit(True))
        df = lookup_join(
            df,
            parent_keys.toDF(foreign_key.column, found_col),
            foreign_key.column,
            "left",
            source=staged,
        )
        reasons.append(when(col(found_col).isNull(), f"unknown {foreign_key.column}"))
    return df.select(*staged.columns, coalesce(*reasons).alias("reason"))


def replace_by_key(target: DataFrame, updates: DataFrame, table: Table) -> DataFrame:
    """Upsert ``updates`` into ``target`` by key. Avoids a shuffle if the updated keys are small enough to broadcast."""
    updated_keys = updates.select(
        *(col(name).alias(f"changed_{name}") for name in table.key)
    )
    join_condition = reduce(
        and_, (col(name).eqNullSafe(col(f"changed_{name}")) for name in table.key)
    )
    return target.join(
        with_join_hint(updated_keys), join_condition, "left_anti"
    ).unionByName(updates)


def merge_table(
    staged: DataFrame, table: Table, store: ParquetLayer, quarantine: ParquetLayer
) -> DataFrame:
    """Upsert staged rows and return ``COUNT_COLUMNS`` across several rows. Skips the rewrite if no row is valid."""
    spark = staged.sparkSession
    validated = materialize(with_rejection_reason(staged, table, store), "judged")
    rejected = quarantine.write(validated.filter(col("reason").isNotNull()), table.name)
    accepted = validated.filter(col("reason").isNull()).drop("reason")
    updates = materialize(
        apply_cleaning_rules(latest_per_key(accepted, table.key, "line_id"), table),
        "winners",
    )
    target = store.read(spark, table.name, table.schema)
    rows_before = target.count()
    if not updates.isEmpty():
        metadata = store.note(spark, table.name) | {LAST_MERGE: uuid.uuid4().hex}
        target = store.write(
            replace_by_key(target, updates, table), table.name, metadata
        )
    counts = [
        staged.agg(
            lit(rows_before).alias("rows_before"), count("*").alias("n_delivered")
        ),
        rejected.agg(count("*").alias("n_rejected")),
        updates.agg(count("*").alias("n_merged")),
        target.agg(
            count("*").alias("rows_after"), null_cells(table).alias("null_cells")
        ),
    ]
    return union_all(counts).withColumn("table_name", lit(table.name))


def merge_dump_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    store_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Merge a delivery of dump lines into the cleaned catalog, quarantine invalid rows and return counts per table.

    Reads the ``dump_lines`` table from ``delivery_dir`` (default: ``data_dir``) and merges it into the seven tables
    in ``store_dir`` (default: the clean layer, built first if needed). Rows without an id, a valid rating or an
    existing or delivered parent are written to ``quarantine/`` with their rejection reason. The rest are deduplicated
    to the last line per key and upserted, so merging the same delivery again leaves the rows unchanged.
    """
    ws = Workspace(spark, data_dir, out_dir)
    delivery = ParquetLayer("delivery", delivery_dir or data_dir, delivered=True)
    lines = delivery.read(spark, DUMP_LINES.name).select(*DUMP_LINES.columns)
    staging = ws.layer("staging")
    staging_tasks = (
        partial(staging.write, parse_logged_lines(lines, table), name)
        for name, table in CATALOG.items()
    )
    staged = dict(zip(CATALOG, ws.together(*staging_tasks)))

    if not store_dir:
        ensure_clean_tables(ws)
    store = ParquetLayer("store", store_dir) if store_dir else ws.layer(CLEAN)
    quarantine = ws.layer(
        f"quarantine/delivery-{delivery.version(spark, DUMP_LINES.name)}"
    )
    counts = []
    for has_parents in (False, True):
        tables = [
            table for table in CATALOG.values() if bool(table.parents) == has_parents
        ]
        counts += ws.together(
            *(
                partial(merge_table, staged[table.name], table, store, quarantine)
                for table in tables
            )
        )
    summary = (
        union_all(counts)
        .groupBy("table_name")
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    )
    return ws.deliver("merge_dump_delivery", summary, ["table_name"])
