"""Find directors with exactly one highly rated film and a low average rating for their other films."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    struct,
    when,
)

from filmloom.functions.numbers import MeanRating
from filmloom.operators.distributions import Bin, histogram
from filmloom.plans.catalog import MIN_RUNTIME, Catalog
from filmloom.plans.workspace import Workspace
from filmloom.sources.scratch import materialize_unless_small
from filmloom.sources.tables import LAST_RELEASED_YEAR

MIN_VOTES = 100
STRICT_MIN_VOTES = 1_000
HIT_RATING = 8.0
WEAK_RATING = 6.0
MIN_OTHER_FILMS = 2
OTHER_FILM_BINS = (
    Bin("2", 1, 2, "(]"),
    Bin("3-4", 2, 4, "(]"),
    Bin("5-9", 4, 9, "(]"),
    Bin("10+", 9, 1_000_000, "(]"),
)


def get_directed_films(
    catalog: Catalog, min_votes: int = MIN_VOTES, hit_rating: float = HIT_RATING
) -> DataFrame:
    """Return one row per director and rated feature film. ``hit`` holds the film's details, or null for non-hits."""
    hit_details = struct(
        col("primary_title").alias("hit_title"),
        col("start_year").alias("hit_year"),
        col("average_rating").alias("hit_rating"),
        col("num_votes").alias("hit_votes"),
    )
    hit = when(col("average_rating") >= hit_rating, hit_details)
    films = catalog.rated_films(min_votes, details=["primary_title", "start_year"])
    films = films.select("tconst", "score", "num_votes", hit.alias("hit"))
    return (
        catalog.crew(materialize_unless_small(films, "films"), ["director"])
        .drop("category")
        .distinct()
    )


def find_one_hit_directors(
    directed_films: DataFrame,
    *group_cols: str,
    weak_rating: float = WEAK_RATING,
    min_others: int = MIN_OTHER_FILMS,
) -> DataFrame:
    """Return the one-hit directors in the output of ``get_directed_films``, separately per ``group_cols`` group."""
    is_non_hit = col("hit").isNull()
    return (
        directed_films.groupBy("nconst", *group_cols)
        .agg(
            count("hit").alias("n_hits"),
            F.max("hit").alias("hit"),
            count_if(is_non_hit).alias("n_others"),
            F.sum(when(is_non_hit, col("score"))).alias("others_total"),
        )
        .filter((col("n_hits") == 1) & (col("n_others") >= min_others))
        .withColumn(
            "others_avg_rating", MeanRating.of("others_total", "n_others").value()
        )
        .filter(col("others_avg_rating") <= weak_rating)
        .select("nconst", *group_cols, "hit.*", "n_others", "others_avg_rating")
    )


def one_hit_directors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_votes: int = MIN_VOTES,
    hit_rating: float = HIT_RATING,
    weak_rating: float = WEAK_RATING,
    min_others: int = MIN_OTHER_FILMS,
    min_runtime: int = MIN_RUNTIME,
) -> DataFrame:
    """Find directors with exactly one hit and a low average rating for their other films.

    A hit is rated ``hit_rating`` or higher. A director needs at least ``min_others`` other films, averaging at most
    ``weak_rating``. Only feature films with at least ``min_votes`` votes are included.
    """
    ws = Workspace(
        spark,
        data_dir,
        out_dir,
        min_votes=min_votes,
        hit_rating=hit_rating,
        weak_rating=weak_rating,
        min_others=min_others,
        min_runtime=min_runtime,
    )
    films = get_directed_films(ws.catalog, min_votes, hit_rating)
    directors = ws.catalog.with_names(
        find_one_hit_directors(films, weak_rating=weak_rating, min_others=min_others)
    )
    return ws.deliver(
        "one_hit_directors",
        directors,
        [desc("hit_votes"), "nconst"],
        {"others_avg_rating": 2},
    )


def one_hit_histogram(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a histogram of one-hit directors by their number of other films."""
    ws = Workspace(spark, data_dir, out_dir)
    directors = ws.stored_or(
        "one_hit_directors",
        lambda: find_one_hit_directors(get_directed_films(ws.catalog)),
    )
    return histogram(directors, "n_others", OTHER_FILM_BINS, "n_directors")


def one_hit_sensitivity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure how the list of one-hit directors changes when the vote threshold rises from 100 to 1,000.

    Also counts hits with few votes or from the latest year, because their ratings may be unstable.
    """
    films = get_directed_films(Workspace(spark, data_dir, out_dir).catalog)
    films = films.withColumn("threshold", explode(lit([MIN_VOTES, STRICT_MIN_VOTES])))
    directors = find_one_hit_directors(
        films.filter(col("num_votes") >= col("threshold")), "threshold"
    )
    is_strict = col("threshold") == STRICT_MIN_VOTES
    is_recent = col("hit_year") == LAST_RELEASED_YEAR
    return directors.agg(
        count_if(is_strict).alias("n_strict"),
        (count("*") - count_distinct("nconst")).alias("n_kept"),
        count_if(~is_strict & (col("hit_votes") < STRICT_MIN_VOTES)).alias(
            f"base_hits_under_{STRICT_MIN_VOTES}"
        ),
        count_if(~is_strict & is_recent).alias(f"base_hits_{LAST_RELEASED_YEAR}"),
        count_if(is_strict & is_recent).alias(f"strict_hits_{LAST_RELEASED_YEAR}"),
    )
