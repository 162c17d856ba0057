"""Significance tests, distributions and rankings for the output of ``duo_lift``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
    lit,
    sqrt,
    stddev_samp,
)

from filmloom.functions.numbers import safe_corr, decade, percent_where, safe_divide
from filmloom.operators.distributions import (
    Bin,
    histogram,
    quantile_bin,
    rank_distinct_values,
)
from filmloom.operators.ranking import top_rows
from filmloom.operators.reshape import union_all
from filmloom.plans.duos import load_or_compute_duos, with_duo_names
from filmloom.plans.workspace import Workspace

Z_95 = 1.96
MIN_COHORT = 30
LONG_STANDING_MIN_FILMS = 5
LIFT_BINS = (
    Bin("below -1", -10, -1, "[)"),
    Bin("-1 to -0.5", -1, -0.5, "[)"),
    Bin("-0.5 to 0", -0.5, 0, "[)"),
    Bin("0 to 0.5", 0, 0.5, "[)"),
    Bin("0.5 to 1", 0.5, 1, "[)"),
    Bin("1 or more", 1, 10, "[)"),
)


def duo_lift_significance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a 95% confidence interval for the mean lift and a sign test for its direction."""
    lift = col("lift")
    margin = Z_95 * safe_divide(stddev_samp(lift), sqrt(count("*")))
    n_better = count_if(lift > 0)
    n_worse = count_if(lift < 0)
    return load_or_compute_duos(Workspace(spark, data_dir, out_dir)).agg(
        count("*").alias("n_duos"),
        count_distinct("director").alias("n_directors"),
        count_distinct("actor").alias("n_actors"),
        avg(lift).alias("mean_lift"),
        (avg(lift) - margin).alias("ci_low"),
        (avg(lift) + margin).alias("ci_high"),
        n_better.alias("n_better"),
        n_worse.alias("n_worse"),
        count_if(lift == 0).alias("n_zero"),
        safe_divide(n_better - n_worse, sqrt(n_better + n_worse)).alias("sign_z"),
    )


def duo_lift_clustered(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute 95% confidence intervals for the mean lift, clustered separately by director and by actor.

    Duos with the same director share films, which violates the independence assumption of
    ``duo_lift_significance``. The cluster-robust standard error (Liang and Zeger, 1986)
    treats each person as one cluster.
    """
    duos = load_or_compute_duos(Workspace(spark, data_dir, out_dir))
    clusters = (
        duos.unpivot("lift", ["director", "actor"], "clustered_by", "person")
        .groupBy("clustered_by", "person")
        .agg(count("*").cast("double").alias("size"), F.sum("lift").alias("total"))
    )
    size, total = col("size"), col("total")
    n_clusters = count("*")
    mean = F.sum(total) / F.sum(size)
    # Sum of (total - size * mean)^2 over clusters, expanded so it can be computed in a single pass.
    sum_squares = (
        F.sum(total * total)
        - 2 * mean * F.sum(total * size)
        + mean * mean * F.sum(size * size)
    )
    std_error = sqrt(
        safe_divide(n_clusters, n_clusters - 1) * greatest(sum_squares, lit(0.0))
    ) / F.sum(size)
    margin = Z_95 * col("std_error")
    return (
        clusters.groupBy("clustered_by")
        .agg(
            n_clusters.alias("n_clusters"),
            mean.alias("mean_lift"),
            std_error.alias("std_error"),
        )
        .withColumns(
            {"ci_low": col("mean_lift") - margin, "ci_high": col("mean_lift") + margin}
        )
    )


def duo_lift_robustness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run robustness checks on the lift and correlate it with the film count and the baseline."""
    other_avg_cols = ("director_other_avg", "actor_other_avg")
    return load_or_compute_duos(Workspace(spark, data_dir, out_dir)).agg(
        percent_where(col("duo_avg") > greatest(*other_avg_cols)).alias(
            "pct_above_both"
        ),
        percent_where(col("duo_avg") < least(*other_avg_cols)).alias("pct_below_both"),
        percent_where(col("lift") >= 1).alias("pct_lift_1_or_more"),
        safe_corr("lift", "n_films").alias("corr_lift_films"),
        safe_corr("lift", "baseline").alias("corr_lift_baseline"),
    )


def duo_lift_by_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the mean lift per baseline quartile. A downward trend suggests regression to the mean."""
    duos = load_or_compute_duos(Workspace(spark, data_dir, out_dir), reread=True)
    baselines = rank_distinct_values(
        duos, "baseline", carry=[F.sum("lift").alias("lift")]
    )
    return baselines.groupBy(
        concat(lit("Q"), quantile_bin(4)).alias("baseline_quartile")
    ).agg(
        F.sum("n").alias("n_duos"),
        safe_divide(F.sum("lift"), F.sum("n")).alias("mean_lift"),
    )


def duo_lift_histogram(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a histogram of the lift using six left-closed bins."""
    return histogram(
        load_or_compute_duos(Workspace(spark, data_dir, out_dir)),
        "lift",
        LIFT_BINS,
        "n_duos",
    )


def duo_cohorts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_duos: int = MIN_COHORT
) -> DataFrame:
    """Compare duos by the decade of their first joint film, for decades with at least ``min_duos`` duos."""
    return (
        load_or_compute_duos(Workspace(spark, data_dir, out_dir))
        .groupBy(decade("first_year").alias("decade"))
        .agg(
            count("*").alias("n_duos"),
            avg("lift").alias("avg_lift"),
            percent_where(col("lift") > 0).alias("pct_better"),
        )
        .filter(col("n_duos") >= min_duos)
    )


def duo_extremes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, n: int = 10
) -> DataFrame:
    """List the top and bottom ``n`` duos by lift among those with at least five joint films."""
    ws = Workspace(spark, data_dir, out_dir)
    long_standing_duos = load_or_compute_duos(ws, reread=True).filter(
        col("n_films") >= LONG_STANDING_MIN_FILMS
    )
    extremes = union_all(
        top_rows(long_standing_duos, [order, "director", "actor"], n).withColumn(
            "side", lit(side)
        )
        for side, order in (("highest", desc("lift")), ("lowest", asc("lift")))
    )
    return with_duo_names(ws.catalog, extremes).select(
        "side",
        "place",
        "director",
        "actor",
        "director_name",
        "actor_name",
        "n_films",
        "lift",
    )


def directors_with_most_duos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, n: int = 5
) -> DataFrame:
    """Find the ``n`` directors with the most recurring actors. Directors who share a name are counted separately."""
    ws = Workspace(spark, data_dir, out_dir)
    counts = (
        load_or_compute_duos(ws).groupBy("director").agg(count("*").alias("n_duos"))
    )
    top_n = ws.catalog.with_names(
        top_rows(counts, [desc("n_duos"), "director"], n), "director", "director_name"
    )
    return top_n.select("place", "director", "director_name", "n_duos")
