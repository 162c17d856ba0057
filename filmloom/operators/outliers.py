"""Per-group outlier detection using z-scores and interquartile range (IQR) fences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, sqrt

from filmloom.functions.numbers import WIDE_INTEGER_TYPE, safe_divide
from filmloom.operators.distributions import lower_quantile, with_cumulative_counts
from filmloom.operators.joins import salted_join
from filmloom.sources.sizes import is_small

IQR_MULTIPLIER = 1.5
MAX_SALTED_GROUPS = 1_000


def group_statistics(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, exact ``q1``, ``median`` and ``q3``, and the IQR fences per group.

    ``value_col`` must contain integers from a bounded range. Rows are pre-aggregated to a count per value before
    the shuffle, so large groups do not cause skew. ``sum`` and ``scatter`` (n times the sum of
    squared deviations) are computed exactly for ``flag_outliers``.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(group_col, value_col)
        .agg(count("*").alias("n"))
    )
    value = col(value_col).cast(WIDE_INTEGER_TYPE)
    n = F.sum("n")
    total = F.sum(value * col("n"))
    sum_squares = F.sum(value * value * col("n"))
    fence_margin = (col("q3") - col("q1")) * IQR_MULTIPLIER
    return (
        with_cumulative_counts(counts, [group_col], value_col)
        .groupBy(group_col)
        .agg(
            n.alias("n"),
            total.cast("double").alias("sum"),
            (n * sum_squares - total * total).cast("double").alias("scatter"),
            lower_quantile(value_col, 0.25).alias("q1"),
            lower_quantile(value_col, 0.5).alias("median"),
            lower_quantile(value_col, 0.75).alias("q3"),
        )
        .withColumns(
            {
                "mean": safe_divide("sum", "n"),
                "std": sqrt(
                    safe_divide("scatter", col("n").cast("double") * (col("n") - 1))
                ),
                "fence_low": col("q1") - fence_margin,
                "fence_high": col("q3") + fence_margin,
            }
        )
    )


def flag_outliers(
    df: DataFrame,
    stats_df: DataFrame,
    group_col: str,
    value_col: str,
    z_threshold: float,
) -> DataFrame:
    """Return the rows whose absolute z-score exceeds ``z_threshold`` or whose value is outside the IQR fences.

    ``stats_df`` is the materialized output of ``group_statistics``. Adds its columns, ``z_score``, ``z_outlier``,
    ``iqr_outlier`` and ``above_median``.
    """
    largest_groups = (
        []
        if is_small(stats_df)
        else stats_df.orderBy(desc("n")).limit(MAX_SALTED_GROUPS).collect()
    )
    joined = salted_join(
        df, stats_df, group_col, hot=[row[group_col] for row in largest_groups]
    )
    value = col(value_col)
    n = col("n").cast("double")
    scaled_deviation = n * value - col("sum")
    return joined.withColumns(
        {
            "z_score": safe_divide(value - col("mean"), "std"),
            # Test |z_score| > z_threshold on integer values, so rounding cannot flag a score exactly at the threshold.
            "z_outlier": scaled_deviation * scaled_deviation * (n - 1)
            > col("scatter") * n * z_threshold**2,
            "iqr_outlier": ~value.between(col("fence_low"), col("fence_high")),
            "above_median": value > col("median"),
        }
    ).filter(col("z_outlier") | col("iqr_outlier"))
