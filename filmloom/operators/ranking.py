"""Top-N queries, global and per group. Each task prunes its rows locally before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, struct

from filmloom.functions.text import ColumnOrName
from filmloom.operators.reshape import as_list

# Spark only pushes a rank filter below the shuffle for limits up to this threshold.
RANK_PUSHDOWN_LIMIT = 1_000
SALTS_PER_GROUP = 256


def top_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1 in ``rank_col``. ``order_by`` should break all ties."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
    )


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group according to ``order_by``, ranked from 1 in ``rank_col``."""

    def take_top_n(
        input_df: DataFrame, partition_by: Sequence[ColumnOrName]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > RANK_PUSHDOWN_LIMIT:
        df = take_top_n(
            df, [*group_by, pmod(F.hash(*df.columns), lit(SALTS_PER_GROUP))]
        )
    return take_top_n(df, group_by)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate deterministically, keeping the row that sorts first for each key. Null keys compare equal."""
    return top_per_group(
        df, keys, [name for name in df.columns if name not in keys], 1, "_rank"
    ).drop("_rank")


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the row with the highest ``sequence_col`` for each key. Sequence values must be unique."""
    keys = as_list(key)
    row = struct(
        sequence_col,
        *(name for name in df.columns if name not in (*keys, sequence_col)),
    )
    return (
        df.groupBy(*keys)
        .agg(F.max(row).alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )


def with_rank_and_group_total(
    df: DataFrame, group_by: str | Sequence[str], measure: str, tie_break: str
) -> DataFrame:
    """Add the per-group ``rank`` (by descending ``measure``) and ``group_total`` to pre-aggregated rows."""
    rank_window = Window.partitionBy(*as_list(group_by)).orderBy(
        desc(measure), tie_break
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "rank": F.row_number().over(rank_window),
            "group_total": F.sum(measure).over(group_window),
        }
    )
