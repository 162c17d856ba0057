"""DataFrame helpers shared by several operators. None of them runs Python on executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from filmloom.operators.reshape import unique_column_name


def first_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Return the first row per key. Each task applies the limit before the shuffle, so hot keys cause no skew."""
    row_number_col = unique_column_name(df, "place")
    ranked = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key).orderBy(*order))
    )
    return ranked.filter(col(row_number_col) == 1).drop(row_number_col)


def with_exclusive_prefix_sum(
    df: DataFrame,
    value_col: str,
    output_col: str,
    *,
    order: Sequence[str],
    chunk: Column,
    within: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over the preceding rows in the same ``within`` group.

    ``chunk`` must be non-decreasing along ``order`` and split each group into chunks that fit in one task.
    Chunks are summed in parallel, and only their totals are combined. ``df`` is read twice.
    """

    def cumulative_window(partition_by: Sequence, order_by: Sequence) -> Window:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    chunk_col = unique_column_name(df, "chunk")
    offset_col = unique_column_name(df, "base")
    chunked = df.withColumn(chunk_col, chunk)
    chunk_keys = [*within, chunk_col]
    totals = chunked.groupBy(chunk_keys).agg(F.sum(value_col).alias(offset_col))
    offsets = totals.withColumn(
        offset_col,
        F.sum(offset_col).over(cumulative_window(within, [chunk_col]))
        - col(offset_col),
    )
    local_sums = chunked.withColumn(
        output_col,
        F.sum(value_col).over(cumulative_window(chunk_keys, order)) - col(value_col),
    )
    return (
        local_sums.join(offsets, chunk_keys)
        .withColumn(output_col, col(output_col) + col(offset_col))
        .drop(chunk_col, offset_col)
    )
