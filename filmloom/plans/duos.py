"""Compare the ratings of recurring director-actor duos' joint films with those of each partner's other films.

There are two metrics. The *lift* covers entire careers and weights both partners' averages for other films equally.
The *effect* is computed within a decade or genre and pools the partners' other films.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, lit, when

from filmloom.functions.numbers import MeanRating, decade, approx_median, percent_where
from filmloom.functions.text import entries
from filmloom.operators.graphs import connected_components, to_undirected_edges
from filmloom.operators.joins import semi_join, find_hot_keys, lookup_join
from filmloom.operators.pairs import find_recurring_pairs
from filmloom.plans.catalog import (
    ACTING_CATEGORIES,
    ACTING_OR_DIRECTING_CATEGORIES,
    MIN_RUNTIME,
    Catalog,
)
from filmloom.plans.workspace import Workspace
from filmloom.sources.scratch import materialize, materialize_unless_small
from filmloom.sources.tables import CREDITS, CREW, PEOPLE

MIN_VOTES = 1_000
MIN_FILMS = 3
MIN_JOINT = 2
MIN_APART = 2
DUO_DECIMALS = dict.fromkeys(
    ("duo_avg", "director_other_avg", "actor_other_avg", "baseline", "lift"), 2
)
SIZE_DECIMALS = {
    "avg_duo_rating": 2,
    "avg_baseline": 2,
    "avg_lift": 3,
    "median_lift": 3,
    "pct_duos_better": 1,
}
EFFECT_DECIMALS = {
    "mean_effect": 3,
    "median_effect": 3,
    "share_positive": 3,
    "avg_joint_films": 2,
}


def _mean_ratings() -> tuple[MeanRating, MeanRating, MeanRating]:
    """Return the joint, director-only and actor-only mean ratings for the output of ``find_recurring_pairs``."""
    return (
        MeanRating.of("joint_total", "n_joint"),
        MeanRating.of("left_total_apart", "left_n_apart"),
        MeanRating.of("right_total_apart", "right_n_apart"),
    )


def _duo_columns() -> list[Column]:
    return [
        col("left").alias("director"),
        col("right").alias("actor"),
        col("n_joint").alias("n_films"),
    ]


def _to_pair_members(credits: DataFrame, *sources: DataFrame) -> DataFrame:
    """Deduplicate and materialize credits as input for ``find_recurring_pairs``, with directors on the left side.

    Rows are partitioned and sorted by film so that repeated values compress well in shuffles and files. To avoid
    skew, this is skipped if ``tconst`` has hot keys in ``sources``, the stored tables the credits derive from.
    """
    roles = credits.withColumn("is_left", col("category") == "director").drop(
        "category"
    )
    if any(find_hot_keys(source, "tconst") for source in sources):
        roles = roles.distinct()
    else:
        roles = roles.repartition("tconst").distinct().sortWithinPartitions("tconst")
    members = roles.withColumnsRenamed(
        {"tconst": "item", "nconst": "member", "start_year": "period"}
    )
    return materialize(members, "members")


def _filter_known_members(catalog: Catalog, totals: DataFrame) -> DataFrame:
    """Filter ``totals`` to members that exist in the people table."""
    return (
        totals
        if catalog.is_clean(CREDITS)
        else semi_join(totals, "member", catalog.rows(PEOPLE).select("nconst"))
    )


def _career_members(catalog: Catalog, min_votes: int) -> DataFrame:
    """Return the directors (from the crew table) and actors of feature films with at least ``min_votes`` votes."""
    films = catalog.rated_films(min_votes, details=["start_year"])
    films = materialize_unless_small(
        films.select("tconst", "score", "start_year"), "films"
    )
    credits = catalog.crew(films, ["director"]).unionByName(
        catalog.credits(films, ACTING_CATEGORIES, "category")
    )
    return _to_pair_members(credits, catalog.rows(CREDITS), catalog.rows(CREW))


def _career_pairs(
    catalog: Catalog, members: DataFrame, min_films: int, with_debut: bool = False
) -> DataFrame:
    def drop_unknown_actors(totals: DataFrame) -> DataFrame:
        """Filter only actors, because cleaning removes unknown people from the credits but not from the crew table."""
        return totals.filter("is_left").unionByName(
            _filter_known_members(catalog, totals.filter("NOT is_left"))
        )

    return find_recurring_pairs(
        members,
        min_films,
        min_apart=MIN_APART,
        admit=drop_unknown_actors,
        with_debut=with_debut,
    )


def compute_career_duos(
    catalog: Catalog,
    min_films: int = MIN_FILMS,
    min_votes: int = MIN_VOTES,
    named: bool = False,
) -> DataFrame:
    """Compute the lift for each director-actor duo with at least ``min_films`` joint feature films.

    Directors come from the crew table, and self-pairs are excluded.
    """
    members = _career_members(catalog, min_votes)
    joint_mean, director_mean, actor_mean = _mean_ratings()
    baseline = director_mean.midpoint(actor_mean)
    duos = _career_pairs(catalog, members, min_films).select(
        *_duo_columns(),
        col("first_period").alias("first_year"),
        col("last_period").alias("last_year"),
        joint_mean.value().alias("duo_avg"),
        director_mean.value().alias("director_other_avg"),
        actor_mean.value().alias("actor_other_avg"),
        baseline.value().alias("baseline"),
        joint_mean.minus(baseline).value().alias("lift"),
    )
    return with_duo_names(catalog, duos, members.select("member")) if named else duos


def load_or_compute_duos(ws: Workspace, reread: bool = False) -> DataFrame:
    """Load the duos stored by ``duo_lift``, or compute them. ``reread`` materializes computed duos for reuse."""

    def compute_duos() -> DataFrame:
        duos = compute_career_duos(ws.catalog)
        return materialize(duos, "duos") if reread else duos

    return ws.stored_or("duo_lift", compute_duos).drop("director_name", "actor_name")


def with_duo_names(
    catalog: Catalog, duos: DataFrame, person_ids: DataFrame | None = None
) -> DataFrame:
    """Add director and actor names, placing the ID and name columns first. Unknown people get a null name.

    ``person_ids`` is a materialized single-column DataFrame of the IDs the duos were built from. Passing it avoids
    materializing ``duos``.
    """
    result = duos
    for role in ("director", "actor"):
        result = catalog.with_names(
            result,
            role,
            f"{role}_name",
            source=None if person_ids is None else person_ids.toDF(role),
        )
    return result.select(
        "director",
        "actor",
        "director_name",
        "actor_name",
        *duos.drop("director", "actor").columns,
    )


def duo_lift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_films: int = MIN_FILMS,
    min_votes: int = MIN_VOTES,
    min_runtime: int = MIN_RUNTIME,
) -> DataFrame:
    """Measure the rating lift of recurring director-actor duos over each partner's other films.

    A duo needs at least ``min_films`` joint films and two other films per partner, counting only feature films
    with at least ``min_votes`` votes. Also publishes the lift by number of joint films.
    """
    ws = Workspace(
        spark,
        data_dir,
        out_dir,
        min_films=min_films,
        min_votes=min_votes,
        min_runtime=min_runtime,
    )
    duos = ws.store(
        "duo_lift", compute_career_duos(ws.catalog, min_films, min_votes, named=True)
    )
    ws.together(
        lambda: ws.publish(
            "duo_lift",
            duos,
            [desc("n_films"), desc("lift"), "director", "actor"],
            DUO_DECIMALS,
        ),
        lambda: ws.publish(
            "duo_lift_by_size",
            ws.run(duo_lift_by_size),
            ["films_together"],
            SIZE_DECIMALS,
        ),
    )
    return duos


def duo_lift_by_size(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the lift by number of joint films. The median is approximate."""
    n_films = col("n_films")
    size_bin = (
        when(n_films >= 6, "6+")
        .when(n_films >= 4, "4-5")
        .otherwise(n_films.cast("string"))
    )
    duos = load_or_compute_duos(Workspace(spark, data_dir, out_dir))
    return duos.groupBy(size_bin.alias("films_together")).agg(
        count("*").alias("n_duos"),
        avg("duo_avg").alias("avg_duo_rating"),
        avg("baseline").alias("avg_baseline"),
        avg("lift").alias("avg_lift"),
        approx_median("lift").alias("median_lift"),
        percent_where(col("lift") > 0).alias("pct_duos_better"),
    )


def _cumulative_career_totals(members: DataFrame) -> DataFrame:
    """For each member, role and active year, compute the film count and score total before and after that year."""
    yearly = members.groupBy("member", "is_left", "period").agg(
        count("*").alias("n"), F.sum("score").alias("total")
    )
    running_window = Window.partitionBy("member", "is_left").orderBy("period")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    before_cols = {
        f"{c}_before": F.sum(c).over(running_window) - col(c) for c in ("n", "total")
    }
    later_cols = {
        f"{c}_later": F.sum(c).over(full_window) - F.sum(c).over(running_window)
        for c in ("n", "total")
    }
    return yearly.withColumns(before_cols | later_cols).drop("n", "total")


def duo_before_after(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_films: int = MIN_FILMS,
    min_votes: int = MIN_VOTES,
    min_runtime: int = MIN_RUNTIME,
) -> DataFrame:
    """Compare each partner's ratings before and after a duo's first film to check for an underlying career trend.

    Returns one director row and one actor row per duo in ``duo_lift``. Both periods exclude the year of the first
    joint film, and the later period also excludes the duo's joint films.
    """
    catalog = Workspace(spark, data_dir, out_dir, min_runtime=min_runtime).catalog
    members = _career_members(catalog, min_votes)
    is_left = col("is_left")
    partners = (
        _career_pairs(catalog, members, min_films, with_debut=True)
        .withColumn("is_left", explode(lit([True, False])))
        .withColumn("member", when(is_left, col("left")).otherwise(col("right")))
        .withColumnRenamed("first_period", "period")
    )
    joined = lookup_join(
        materialize(partners, "partners"),
        _cumulative_career_totals(members),
        ["member", "is_left", "period"],
    )
    n_after = col("n_later") - (col("n_joint") - col("n_debut"))
    after_mean = MeanRating.of(
        col("total_later") - (col("joint_total") - col("debut_total")), n_after
    )
    joint_mean = MeanRating.of("joint_total", "n_joint")
    before_mean = MeanRating.of("total_before", "n_before")
    return joined.select(
        col("left").alias("director"),
        col("right").alias("actor"),
        when(is_left, "director").otherwise("actor").alias("side"),
        col("period").alias("first_year"),
        joint_mean.value().alias("duo_avg"),
        "n_before",
        before_mean.value().alias("avg_before"),
        n_after.alias("n_after"),
        after_mean.value().alias("avg_after"),
        joint_mean.minus(before_mean).value().alias("change_together"),
        after_mean.minus(before_mean).value().alias("change_apart"),
    )


def compute_stratum_duos(
    catalog: Catalog,
    stratum: str,
    min_joint: int = MIN_JOINT,
    min_apart: int = MIN_APART,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Compute each duo's effect per ``decade`` or ``genre``.

    The effect is the mean rating of the joint movies minus the pooled mean of the partners' other movies.
    Within a stratum, a duo needs at least ``min_joint`` joint movies and ``min_apart`` other movies combined. All
    movies with a release year and at least ``min_votes`` votes count. Self-pairs (self-directed actors) are included.
    """
    stratum_exprs = {"decade": decade("period"), "genre": explode(entries("genres"))}
    extra_cols = ["genres"] if stratum == "genre" else []
    movies = catalog.rated_movies(min_votes, details=["start_year", *extra_cols])
    movies = materialize_unless_small(
        movies.select("tconst", "score", "start_year", *extra_cols), "films"
    )
    members = _to_pair_members(
        catalog.credits(movies, ACTING_OR_DIRECTING_CATEGORIES, "category"),
        catalog.rows(CREDITS),
    )
    pairs = (
        find_recurring_pairs(
            members,
            min_joint,
            {stratum: stratum_exprs[stratum]},
            allow_self=True,
            admit=partial(_filter_known_members, catalog),
        )
        .withColumn("n_apart", col("left_n_apart") + col("right_n_apart"))
        .filter(col("n_apart") >= max(min_apart, 1))
    )
    joint_mean, director_mean, actor_mean = _mean_ratings()
    pooled_mean = director_mean.pooled_with(actor_mean)
    return pairs.select(
        stratum,
        *_duo_columns(),
        "n_apart",
        joint_mean.value().alias("duo_avg"),
        pooled_mean.value().alias("apart_avg"),
        joint_mean.minus(pooled_mean).value().alias("effect"),
    )


def summarise_effects(duos: DataFrame, stratum: str) -> DataFrame:
    """Aggregate the output of ``compute_stratum_duos`` by stratum. The median is approximate."""
    return duos.groupBy(stratum).agg(
        count("*").alias("n_duos"),
        avg("effect").alias("mean_effect"),
        approx_median("effect").alias("median_effect"),
        avg((col("effect") > 0).cast("int")).alias("share_positive"),
        avg("n_films").alias("avg_joint_films"),
    )


def duos_per_decade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the per-duo effects that ``duo_effect_by_decade`` aggregates."""
    return compute_stratum_duos(Workspace(spark, data_dir, out_dir).catalog, "decade")


def duos_per_genre(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the per-duo effects that ``duo_effect_by_genre`` aggregates."""
    return compute_stratum_duos(Workspace(spark, data_dir, out_dir).catalog, "genre")


def duo_effect_by_decade(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_joint: int = MIN_JOINT,
    min_apart: int = MIN_APART,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Aggregate the duo effect by decade, comparing only movies from the same decade.

    A duo needs at least ``min_joint`` joint movies and ``min_apart`` other movies combined, counting only movies
    with at least ``min_votes`` votes.
    """
    ws = Workspace(spark, data_dir, out_dir)
    effects = summarise_effects(
        compute_stratum_duos(ws.catalog, "decade", min_joint, min_apart, min_votes),
        "decade",
    )
    return ws.deliver("duo_effect_by_decade", effects, ["decade"], EFFECT_DECIMALS)


def duo_effect_by_genre(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_joint: int = MIN_JOINT,
    min_apart: int = MIN_APART,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Aggregate the duo effect by genre. A movie counts in each of its genres.

    A duo needs at least ``min_joint`` joint movies and ``min_apart`` other movies combined, counting only movies
    with at least ``min_votes`` votes.
    """
    ws = Workspace(spark, data_dir, out_dir)
    effects = summarise_effects(
        compute_stratum_duos(ws.catalog, "genre", min_joint, min_apart, min_votes),
        "genre",
    )
    return ws.deliver(
        "duo_effect_by_genre", effects, [desc("n_duos"), "genre"], EFFECT_DECIMALS
    )


def duo_circles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group people into circles, defined as the connected components of the graph of recurring duos."""
    duos = load_or_compute_duos(Workspace(spark, data_dir, out_dir))
    return connected_components(to_undirected_edges(duos, "director", "actor")).select(
        col("node").alias("nconst"),
        col("component").alias("circle_id"),
        col("size").alias("circle_size"),
        col("degree").alias("n_partners"),
    )
