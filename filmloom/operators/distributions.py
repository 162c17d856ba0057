"""Histograms and exact quantiles that never collect all of a group's values in one task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    floor,
    lit,
    log1p,
    signum,
    when,
)

from filmloom.operators.reshape import aggregate_rows

BUCKETS_PER_LOG_UNIT = 4_096


class Bin(NamedTuple):
    """A histogram bin. ``ends`` marks each bound as inclusive or exclusive, such as ``"(]"`` or ``"[)"``."""

    label: str
    low: float
    high: float
    ends: str

    def holds(self, value: Column) -> Column:
        above_low = value >= self.low if self.ends[0] == "[" else value > self.low
        below_high = value <= self.high if self.ends[1] == "]" else value < self.high
        return above_low & below_high


def histogram(
    df: DataFrame,
    value_col: str,
    bins: Sequence[Bin],
    count_col: str,
    null_label: str | None = None,
) -> DataFrame:
    """Return ``bin_no``, ``bin_label`` and the row count for each bin, including empty bins.

    If ``null_label`` is set, a final bin counts the null values.
    """
    conditions = {interval.label: interval.holds(col(value_col)) for interval in bins}
    if null_label:
        conditions[null_label] = col(value_col).isNull()
    return aggregate_rows(
        df,
        (
            {
                "bin_no": lit(bin_no),
                "bin_label": lit(label),
                count_col: count_if(condition),
            }
            for bin_no, (label, condition) in enumerate(conditions.items(), start=1)
        ),
    )


def with_cumulative_counts(
    counts: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``before`` and ``total`` to a frequency table with a count ``n`` per group and value.

    ``before`` is the cumulative count of smaller values. Each group is processed in one task, so use this for
    values from a bounded domain, such as minutes or ratings; ``rank_distinct_values`` handles arbitrary numbers.
    """
    window = Window.partitionBy(*by).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_total = F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counts.withColumns(
        {"before": running_total - col("n"), "total": F.sum("n").over(full_window)}
    )


def lower_quantile(value_col: str, q: float) -> Column:
    """Return an aggregate for the smallest value with at least a fraction ``q`` of the rows at or below it.

    Applies to the output of ``with_cumulative_counts``.
    """
    return F.min(when(col("before") + col("n") >= col("total") * q, col(value_col)))


def rank_distinct_values(
    df: DataFrame, value_col: str, by: Sequence[str] = (), carry: Sequence[Column] = ()
) -> DataFrame:
    """Return ``n``, ``before``, ``total`` and the ``carry`` aggregates per group and distinct non-null value.

    Values are ranked within narrow buckets in parallel. Only the bucket counts, a few thousand rows per
    order of magnitude, are summed in one task. ``df`` is scanned twice, so it should be materialized.
    """
    value = col(value_col)
    bucket = floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    bucketed_df = df.filter(value.isNotNull()).withColumn("_bucket", bucket)
    bucket_counts = bucketed_df.groupBy(*by, "_bucket").agg(count("*").alias("n"))
    offsets = with_cumulative_counts(bucket_counts, by, "_bucket").select(
        *by, "_bucket", col("before").alias("_offset"), "total"
    )
    value_counts = bucketed_df.groupBy(*by, "_bucket", value_col).agg(
        count("*").alias("n"), *carry
    )
    return (
        with_cumulative_counts(value_counts, [*by, "_bucket"], value_col)
        .drop("total")
        .join(offsets, [*by, "_bucket"])
        .withColumn("before", col("before") + col("_offset"))
        .drop("_bucket", "_offset")
    )


def interpolated_quantile(
    value_col: str, q: float, condition: Column | None = None
) -> Column:
    """Return an aggregate for the linearly interpolated quantile at 0-based position ``q * (total - 1)``.

    Applies to the output of ``rank_distinct_values``. ``condition`` selects one group's rows when several
    groups are aggregated together.
    """
    condition = lit(True) if condition is None else condition
    position = (col("total") - 1) * q

    def value_at(index: Column) -> Column:
        return F.max(when(condition & (col("before") <= index), col(value_col)))

    low = value_at(floor(position))
    high = value_at(ceil(position))
    return low + (high - low) * F.max(when(condition, position - floor(position)))


def quantile_bin(num_bins: int) -> Column:
    """Return the 1-based, right-closed quantile bin for each row of ``rank_distinct_values`` output.

    A value is above an interpolated edge if and only if the count of smaller values exceeds the edge's
    position, so the edges need not be computed. Equal values always fall in the same bin.
    """
    above_edge = [
        (col("before") * num_bins > (col("total") - 1) * edge).cast("int")
        for edge in range(1, num_bins)
    ]
    return sum(above_edge, lit(1))
