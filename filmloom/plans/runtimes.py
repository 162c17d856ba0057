"""Detect feature films whose runtime is an outlier for their genre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, when

from filmloom.functions.text import entries
from filmloom.operators.outliers import flag_outliers, group_statistics
from filmloom.operators.ranking import top_rows
from filmloom.operators.reshape import aggregate_rows
from filmloom.plans.catalog import MIN_RUNTIME, is_feature_film
from filmloom.plans.workspace import Workspace
from filmloom.sources.sizes import is_small
from filmloom.sources.tables import TITLES

Z_THRESHOLD = 3.0
STATISTICS_TABLE = "runtime_statistics"


def _explode_genres(films: DataFrame) -> DataFrame:
    return films.withColumn("genre", explode(entries("genres")))


def _compute_statistics(ws: Workspace) -> DataFrame:
    films = ws.catalog.unique(TITLES, is_feature_film(ws.catalog.min_runtime))
    return group_statistics(_explode_genres(films), "genre", "runtime_minutes")


def _get_statistics(ws: Workspace) -> DataFrame:
    return ws.stored_or(STATISTICS_TABLE, lambda: _compute_statistics(ws))


def _compute_outliers(ws: Workspace, z: float = Z_THRESHOLD) -> DataFrame:
    statistics = ws.store(STATISTICS_TABLE, _compute_statistics(ws))
    # When the statistics are broadcast, films are flagged without a shuffle and only the outliers are deduplicated.
    read_table = ws.catalog.rows if is_small(statistics) else ws.catalog.unique
    films = _explode_genres(read_table(TITLES, is_feature_film(ws.catalog.min_runtime)))
    outliers = flag_outliers(
        films, statistics, "genre", "runtime_minutes", z
    ).dropDuplicates(["genre", "tconst"])
    return outliers.select(
        "genre",
        "tconst",
        "primary_title",
        "start_year",
        "runtime_minutes",
        col("mean").alias("genre_mean"),
        col("std").alias("genre_std"),
        col("median").alias("genre_median"),
        "z_score",
        when(col("above_median"), "longer").otherwise("shorter").alias("direction"),
        "z_outlier",
        "iqr_outlier",
    )


def _get_outliers(ws: Workspace) -> DataFrame:
    return ws.stored_or("runtime_outliers", lambda: _compute_outliers(ws))


def _format_statistics(statistics: DataFrame) -> DataFrame:
    renames = {
        "n": "n_movies",
        "mean": "mean_runtime",
        "std": "std_runtime",
        "median": "median_runtime",
    }
    columns = (
        "genre",
        "n",
        "mean",
        "std",
        "q1",
        "median",
        "q3",
        "fence_low",
        "fence_high",
    )
    return statistics.select(*columns).withColumnsRenamed(renames)


def runtime_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    z: float = Z_THRESHOLD,
    min_runtime: int = MIN_RUNTIME,
) -> DataFrame:
    """List films more than ``z`` standard deviations from their genre's mean runtime or outside its IQR fences.

    Runtimes are skewed, so the two rules can disagree; each row records which rules flagged it. Also
    publishes the genre statistics and the outlier counts per genre and direction.
    """
    ws = Workspace(spark, data_dir, out_dir, z=z, min_runtime=min_runtime)
    outliers = ws.store("runtime_outliers", _compute_outliers(ws, z))
    order_by = [F.abs("z_score").desc(), "genre", "tconst"]
    ws.together(
        lambda: ws.publish(
            "runtime_outliers",
            outliers,
            order_by,
            {"z_score": 2, "genre_mean": 1, "genre_std": 1},
        ),
        lambda: ws.publish(
            "genre_runtime_stats",
            ws.run(genre_runtime_stats),
            ["genre"],
            {"mean_runtime": 2, "std_runtime": 2},
        ),
        lambda: ws.publish(
            "runtime_outlier_counts",
            ws.run(runtime_outlier_counts),
            ["genre", "direction"],
        ),
    )
    return outliers


def genre_runtime_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the mean, sample standard deviation and quartiles of runtime per genre."""
    return _format_statistics(
        _get_statistics(Workspace(spark, data_dir, out_dir))
    ).drop("fence_low", "fence_high")


def runtime_outlier_bounds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the z-score and IQR outlier bounds per genre. Bounds are not clipped."""
    margin = col("std_runtime") * Z_THRESHOLD
    bounds = {
        "z_low": col("mean_runtime") - margin,
        "z_high": col("mean_runtime") + margin,
        "iqr_low": col("fence_low"),
        "iqr_high": col("fence_high"),
    }
    statistics = _format_statistics(
        _get_statistics(Workspace(spark, data_dir, out_dir))
    )
    return statistics.withColumns(bounds).drop("fence_low", "fence_high")


def runtime_outlier_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the outliers flagged by each rule and by both, per genre and direction."""
    return (
        _get_outliers(Workspace(spark, data_dir, out_dir))
        .groupBy("genre", "direction")
        .agg(
            count_if("z_outlier").alias("z_outliers"),
            count_if("iqr_outlier").alias("iqr_outliers"),
            count_if(col("z_outlier") & col("iqr_outlier")).alias("both_rules"),
        )
    )


def runtime_outlier_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the film-genre rows and distinct films flagged by each rule, overall and per direction."""
    rules = {
        "z-score": col("z_outlier"),
        "IQR": col("iqr_outlier"),
        "either": lit(True),
    }
    counts_per_film = (
        _get_outliers(Workspace(spark, data_dir, out_dir))
        .groupBy("tconst")
        .agg(
            *(
                count_if(is_outlier & (col("direction") == direction)).alias(
                    f"{direction} {rule}"
                )
                for rule, is_outlier in rules.items()
                for direction in ("longer", "shorter")
            )
        )
    )

    def build_aggregates(rule: str) -> dict:
        longer = col(f"longer {rule}")
        shorter = col(f"shorter {rule}")
        return {
            "rule_name": lit(rule),
            "movie_genre_rows": coalesce(F.sum(longer + shorter), lit(0)),
            "distinct_movies": count_if(longer + shorter > 0),
            "longer": coalesce(F.sum(longer), lit(0)),
            "shorter": coalesce(F.sum(shorter), lit(0)),
            "distinct_longer": count_if(longer > 0),
            "distinct_shorter": count_if(shorter > 0),
        }

    return aggregate_rows(counts_per_film, map(build_aggregates, rules))


def shortest_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, n: int = 10
) -> DataFrame:
    """List the ``n`` short outliers with the lowest z-scores."""
    short_outliers = _get_outliers(Workspace(spark, data_dir, out_dir)).filter(
        col("direction") == "shorter"
    )
    projected = short_outliers.select(
        "genre", "tconst", "primary_title", "runtime_minutes", "z_score"
    )
    return top_rows(projected, ["z_score", "genre", "tconst"], n)
