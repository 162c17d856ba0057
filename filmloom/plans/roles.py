"""Compare film ratings when a person holds multiple roles (acting, directing, writing) versus a single role.

Role sets are encoded as bitmasks, so merging credits uses a fixed-size buffer and partial aggregation before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    when,
)

from filmloom.functions.numbers import MeanRating, decade, percent_where
from filmloom.functions.text import recode
from filmloom.operators.joins import lookup_join
from filmloom.plans.catalog import CREW_LIST_COLUMNS, MIN_RUNTIME, Catalog
from filmloom.plans.workspace import Workspace
from filmloom.sources.scratch import materialize, materialize_unless_small

MIN_VOTES = 100
MIN_FILMS_PER_ROLE = 3
ROLE_BITS = {"act": 1, "direct": 2, "write": 4}
# Maps each credit category to its role.
CATEGORY_ROLES = {
    "actor": "act",
    "actress": "act",
    "self": "act",
    "director": "direct",
    "writer": "write",
}
FILM_COLUMNS = ("tconst", "score", "num_votes")
GAIN_DECIMALS = {"avg_rating_multi": 2, "avg_rating_single": 2, "rating_gain": 2}
PROFILE_DECIMALS = {
    "mean_rating_multi": 2,
    "mean_rating_single": 2,
    "mean_rating_gain": 3,
    "pct_better_when_multi": 1,
}


def _has_role(role: str) -> Column:
    return col("mask").bitwiseAND(ROLE_BITS[role]) != 0


def _label(role_flags: dict[str, Column]) -> Column:
    return concat_ws(
        "+", *(when(condition, role) for role, condition in role_flags.items())
    )


def _mask_label() -> Column:
    return _label({role: _has_role(role) for role in ROLE_BITS})


def _films_per_role() -> list[Column]:
    return [count_if(_has_role(role)).alias(f"n_{role}") for role in ROLE_BITS]


def _role_threshold_flags(min_per_role: int) -> dict[str, Column]:
    return {role: col(f"n_{role}") >= min_per_role for role in ROLE_BITS}


def _has_multiple_roles(min_per_role: int) -> Column:
    return (
        sum(flag.cast("int") for flag in _role_threshold_flags(min_per_role).values())
        >= 2
    )


def _get_rated_films(catalog: Catalog, min_votes: int) -> DataFrame:
    return materialize_unless_small(
        catalog.rated_films(min_votes, details=[]).select(*FILM_COLUMNS), "films"
    )


def _union_role_credits(credits: DataFrame, crew: DataFrame) -> DataFrame:
    """Union credits with crew list entries and add each row's role bit as ``mask``."""
    role_bit = recode(
        "category",
        {category: ROLE_BITS[role] for category, role in CATEGORY_ROLES.items()},
        lit(0),
    )
    role_credits = credits.withColumn("from_crew", lit(False)).unionByName(
        crew.withColumn("from_crew", lit(True))
    )
    return role_credits.withColumn("mask", role_bit)


def _merge_role_masks(role_credits: DataFrame) -> DataFrame:
    return role_credits.groupBy("nconst", *FILM_COLUMNS).agg(
        bit_or("mask").alias("mask")
    )


def build_role_sets(catalog: Catalog, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return one row per person and rated feature film, with their roles encoded in ``mask``."""
    films = _get_rated_films(catalog, min_votes)
    credits = catalog.known_credits(films, list(CATEGORY_ROLES), "category")
    return _merge_role_masks(
        _union_role_credits(credits, catalog.crew(films, list(CREW_LIST_COLUMNS)))
    )


def build_candidate_role_sets(
    catalog: Catalog, min_votes: int = MIN_VOTES, min_per_role: int = MIN_FILMS_PER_ROLE
) -> DataFrame:
    """Return the ``build_role_sets`` rows for the few people who may reach ``min_per_role`` in multiple roles.

    Credit counts before deduplication and validation are an upper bound, so everyone else can be filtered out early.
    """
    films = _get_rated_films(catalog, min_votes)
    credits = catalog.credits(films, list(CATEGORY_ROLES), "category")
    role_credits = materialize(
        _union_role_credits(credits, catalog.crew(films, list(CREW_LIST_COLUMNS))).drop(
            "category"
        ),
        "roles",
    )
    counts = role_credits.groupBy("nconst").agg(*_films_per_role())
    candidates = materialize(
        counts.filter(_has_multiple_roles(min_per_role)).select("nconst"), "people"
    )
    # For ids missing from the people table, drop the credits but keep the crew list entries.
    valid_sources = candidates.withColumn("from_crew", lit(True)).unionByName(
        catalog.of_known_people(candidates).withColumn("from_crew", lit(False))
    )
    return _merge_role_masks(
        lookup_join(role_credits, valid_sources, ["nconst", "from_crew"], "left_semi")
    )


def talented_people(
    role_sets: DataFrame, min_per_role: int = MIN_FILMS_PER_ROLE
) -> DataFrame:
    """Compare multi-role and single-role film ratings for people who reach ``min_per_role`` in at least two roles."""
    is_multi_role = bit_count("mask") > 1
    person_stats = role_sets.groupBy("nconst").agg(
        *_films_per_role(),
        count_if(is_multi_role).alias("n_multi_role_movies"),
        count_if(~is_multi_role).alias("n_single_role_movies"),
        F.sum(when(is_multi_role, col("score"))).alias("multi_total"),
        F.sum(when(~is_multi_role, col("score"))).alias("single_total"),
    )
    role_flags = _role_threshold_flags(min_per_role)
    multi_role_mean = MeanRating.of("multi_total", "n_multi_role_movies")
    single_role_mean = MeanRating.of("single_total", "n_single_role_movies")
    return person_stats.filter(_has_multiple_roles(min_per_role)).select(
        "nconst",
        _label(role_flags).alias("talents"),
        *(
            when(flag, col(f"n_{role}")).alias(f"n_{role}")
            for role, flag in role_flags.items()
        ),
        "n_multi_role_movies",
        "n_single_role_movies",
        multi_role_mean.value().alias("avg_rating_multi"),
        single_role_mean.value().alias("avg_rating_single"),
        multi_role_mean.minus(single_role_mean).value().alias("rating_gain"),
    )


def combination_ratings(role_sets: DataFrame, people: DataFrame) -> DataFrame:
    """Aggregate film ratings for ``people`` by exact role combination. Both inputs should be materialized."""
    by_roles = lookup_join(
        role_sets, people.select("nconst"), "nconst", "left_semi"
    ).groupBy("mask")
    # The exact lower median is cheap: it keeps one counter per distinct score, and there are only 91.
    median_score = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY score)")
    rating_stats = by_roles.agg(
        count("*").alias("n_credits"),
        MeanRating.of(F.sum("score"), count("*")).value().alias("avg_rating"),
        (median_score / 10).alias("median_rating"),
        avg("num_votes").alias("avg_votes"),
    )
    people_counts = by_roles.agg(count_distinct("nconst").alias("n_people"))
    return rating_stats.join(people_counts, "mask").select(
        _mask_label().alias("roles_on_movie"),
        "n_credits",
        "n_people",
        "avg_rating",
        "median_rating",
        "avg_votes",
    )


def _get_multi_role_people(ws: Workspace) -> DataFrame:
    return ws.stored_or(
        "talented_people",
        lambda: talented_people(build_candidate_role_sets(ws.catalog)),
    )


def multi_role_people(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_votes: int = MIN_VOTES,
    min_per_role: int = MIN_FILMS_PER_ROLE,
    min_runtime: int = MIN_RUNTIME,
) -> DataFrame:
    """Compare multi-role and single-role film ratings for each person with multiple qualifying roles.

    A role qualifies if held on at least ``min_per_role`` feature films with at least ``min_votes`` votes.
    Also publishes the ratings per role combination and the summary per talent profile (set of qualifying roles).
    """
    ws = Workspace(
        spark,
        data_dir,
        out_dir,
        min_votes=min_votes,
        min_per_role=min_per_role,
        min_runtime=min_runtime,
    )
    role_sets = materialize(
        build_candidate_role_sets(ws.catalog, min_votes, min_per_role).drop("tconst"),
        "roles",
    )
    people = ws.store("talented_people", talented_people(role_sets, min_per_role))

    def publish_people() -> DataFrame:
        multi_role_df = people.filter(col("n_multi_role_movies") > 0).drop(
            *(f"n_{role}" for role in ROLE_BITS)
        )
        order_by = [desc("n_multi_role_movies"), "nconst"]
        return ws.deliver(
            "multi_role_people",
            ws.catalog.with_names(multi_role_df),
            order_by,
            GAIN_DECIMALS,
        )

    def publish_combination_ratings() -> None:
        order_by = [desc("avg_rating"), "roles_on_movie"]
        decimals = {"avg_rating": 2, "avg_votes": 0}
        ws.deliver(
            "role_combination_ratings",
            combination_ratings(role_sets, people),
            order_by,
            decimals,
        )

    def publish_profile_summary() -> None:
        ws.publish(
            "talent_profile_summary",
            ws.run(talent_profile_summary),
            ["talents"],
            PROFILE_DECIMALS,
        )

    result, _, _ = ws.together(
        publish_people, publish_combination_ratings, publish_profile_summary
    )
    return result


def film_role_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Return each person's roles per film by merging credits and crew lists, which only partially overlap."""
    return build_role_sets(
        Workspace(spark, data_dir, out_dir).catalog, min_votes
    ).select(
        "nconst",
        "tconst",
        _mask_label().alias("roles"),
        (col("score") / 10).alias("average_rating"),
        "num_votes",
    )


def talent_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find people who held at least two roles (act, direct, write) on at least three films each."""
    people = _get_multi_role_people(Workspace(spark, data_dir, out_dir))
    return people.select("nconst", "talents", *(f"n_{role}" for role in ROLE_BITS))


def role_combination_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate film ratings by exact role combination for people with multiple qualifying roles."""
    ws = Workspace(spark, data_dir, out_dir)

    def compute_ratings() -> DataFrame:
        role_sets = materialize(
            build_candidate_role_sets(ws.catalog).drop("tconst"), "roles"
        )
        return combination_ratings(
            role_sets,
            materialize_unless_small(
                talented_people(role_sets).select("nconst"), "people"
            ),
        )

    return ws.stored_or("role_combination_ratings", compute_ratings)


def talent_profile_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize the rating difference between multi-role and single-role films per talent profile."""
    return (
        _get_multi_role_people(Workspace(spark, data_dir, out_dir))
        .groupBy("talents")
        .agg(
            count("*").alias("n_people"),
            count("rating_gain").alias("people_with_both"),
            avg("avg_rating_multi").alias("mean_rating_multi"),
            avg("avg_rating_single").alias("mean_rating_single"),
            avg("rating_gain").alias("mean_rating_gain"),
            percent_where(col("rating_gain") > 0).alias("pct_better_when_multi"),
        )
    )


def crew_credit_agreement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Count the directors and writers found in the crew lists only, the credits only or both, per decade.

    The duo lift reads directors from the crew lists and the duo effect reads them from the credits, so this shows
    how much the source alone can make them differ. Covers feature films with at least ``min_votes`` votes.
    """
    catalog = Workspace(spark, data_dir, out_dir).catalog
    films = catalog.rated_films(min_votes, details=["start_year"])
    films = materialize_unless_small(
        films.select("tconst", decade("start_year").alias("decade")), "films"
    )
    credits = catalog.known_credits(films, list(CREW_LIST_COLUMNS), "category")
    in_crew = col("in_crew")
    in_credits = col("in_credits")
    return (
        _union_role_credits(credits, catalog.crew(films, list(CREW_LIST_COLUMNS)))
        .groupBy("decade", "category", "tconst", "nconst")
        .agg(
            bool_or("from_crew").alias("in_crew"),
            bool_or(~col("from_crew")).alias("in_credits"),
        )
        .groupBy("decade", "category")
        .agg(
            count_if(in_crew & in_credits).alias("in_both"),
            count_if(~in_credits).alias("crew_only"),
            count_if(~in_crew).alias("credits_only"),
            percent_where(in_crew & in_credits).alias("pct_in_both"),
        )
    )
