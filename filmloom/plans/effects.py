"""Estimate additive director, actor and decade effects on film ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    explode,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from filmloom.functions.numbers import decade
from filmloom.operators.regression import fit_additive_effects
from filmloom.plans.catalog import ACTING_OR_DIRECTING_CATEGORIES
from filmloom.plans.duos import MIN_VOTES
from filmloom.plans.workspace import Workspace
from filmloom.sources.scratch import materialize, materialize_unless_small

FACTORS = ("director", "actor", "decade")


def _factor_level(factor: str, level: str, condition: Column) -> Column:
    return when(
        condition,
        struct(lit(factor).alias("factor"), col(level).cast("string").alias("level")),
    )


def build_rating_blocks(credits: DataFrame) -> DataFrame:
    """Encode each movie as a block representing the Cartesian product of its directors, actors and decade.

    To exclude self-pairs, a person who both directs and acts adds a negative block that cancels that
    observation. The ``block`` key identifies the movie and, for a negative block, that person.
    """
    is_director = col("category") == "director"
    directs = col("directs")
    acts = col("acts")
    people = credits.groupBy("tconst", "nconst", "score", "decade").agg(
        bool_or(is_director).alias("directs"), bool_or(~is_director).alias("acts")
    )
    signs = when(directs & acts, lit([1, -1])).otherwise(lit([1]))
    members = materialize(people, "people").withColumn("sign", explode(signs))
    block_key = struct("tconst", when(col("sign") < 0, col("nconst")).alias("without"))

    def explode_levels(*level_exprs: Column) -> DataFrame:
        levels = inline(array_compact(array(*level_exprs)))
        return members.select(
            to_json(block_key).alias("block"),
            levels,
            (col("score") / 10).alias("response"),
            "sign",
        )

    # Each director emits a decade row, so deduplicate to one per block.
    decades = explode_levels(_factor_level("decade", "decade", directs)).distinct()
    return explode_levels(
        _factor_level("director", "nconst", directs),
        _factor_level("actor", "nconst", acts),
    ).unionByName(decades)


def person_rating_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_votes: int = MIN_VOTES,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit one rating effect per director, actor and decade to control for collaborators and release period.

    Uses ridge regression with one observation per (film, director, actor), excluding self-pairs.
    The final loss is within ``tolerance`` of the minimum.
    """
    catalog = Workspace(spark, data_dir, out_dir).catalog
    movies = catalog.rated_movies(min_votes, details=["start_year"])
    movies = movies.select("tconst", "score", decade("start_year").alias("decade"))
    credits = catalog.known_credits(
        materialize_unless_small(movies, "films"),
        ACTING_OR_DIRECTING_CATEGORIES,
        "category",
    )
    blocks = materialize(build_rating_blocks(credits), "blocks")
    return fit_additive_effects(blocks, FACTORS, tolerance=tolerance).withColumnRenamed(
        "level", "factor_level"
    )
