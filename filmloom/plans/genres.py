"""Rank genres by votes per year and compare the top genres with the rest.

A film counts fully in each of its genres, so its votes are added to the yearly total once per genre.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    when,
)

from filmloom.functions.numbers import MeanRating, decade, percent, safe_divide
from filmloom.functions.text import entries
from filmloom.operators.ranking import with_rank_and_group_total
from filmloom.operators.reshape import union_all
from filmloom.plans.catalog import MIN_RUNTIME
from filmloom.plans.workspace import Workspace

FIRST_YEAR, LAST_YEAR = 1980, 2025
TOP_N_GENRES = 3
TOP, REST = f"top{TOP_N_GENRES}", "rest"
# Exclusive lower bound on the runtime of a feature film.
DEFAULT_RUNTIME_LIMIT = MIN_RUNTIME - 1


def genre_popularity(films: DataFrame) -> DataFrame:
    """Aggregate rated films by year and genre: film count, votes, vote-weighted score, rank and yearly vote total."""
    totals = (
        films.withColumn("genre", explode(entries("genres")))
        .groupBy("start_year", "genre")
        .agg(
            count("*").alias("n_movies"),
            F.sum("num_votes").alias("total_votes"),
            F.sum(col("num_votes").cast("long") * col("score")).alias("weighted_score"),
        )
    )
    return with_rank_and_group_total(
        totals, "start_year", "total_votes", tie_break="genre"
    )


def _vote_measures() -> dict[str, Column]:
    return {
        "vote_share_pct": percent("total_votes", "group_total"),
        "avg_rating": safe_divide("weighted_score", col("total_votes") * 10),
    }


def rank_genres(popularity: DataFrame) -> DataFrame:
    """Return the ``genre_popularity`` ranking with each genre's vote-weighted rating and yearly vote share."""
    ranked = popularity.withColumns(_vote_measures()).withColumnRenamed(
        "rank", "genre_rank"
    )
    return ranked.select(
        "start_year",
        "genre_rank",
        "genre",
        "total_votes",
        "n_movies",
        "avg_rating",
        "vote_share_pct",
    )


def select_top_genres(popularity: DataFrame, leaders: int = TOP_N_GENRES) -> DataFrame:
    """Filter the output of ``rank_genres`` to the top ``leaders`` genres per year."""
    return rank_genres(popularity).filter(col("genre_rank") <= leaders)


def aggregate_top_vs_rest(
    popularity: DataFrame, leaders: int = TOP_N_GENRES
) -> DataFrame:
    """Aggregate each year's genres into two groups: the top ``leaders`` and the rest."""
    genre_group = (
        when(col("rank") <= leaders, f"top{leaders}")
        .otherwise(REST)
        .alias("genre_group")
    )
    return (
        popularity.groupBy("start_year", genre_group, "group_total")
        .agg(
            count("*").alias("n_genres"),
            *(
                F.sum(name).alias(name)
                for name in ("n_movies", "total_votes", "weighted_score")
            ),
        )
        .withColumns(
            _vote_measures()
            | {"votes_per_movie": safe_divide("total_votes", "n_movies")}
        )
        .drop("group_total", "weighted_score")
    )


def _top_genre_frequency(
    top_genres: DataFrame, leaders: int = TOP_N_GENRES
) -> DataFrame:
    return top_genres.groupBy("genre").agg(
        count("*").alias(f"years_in_top{leaders}"),
        count_if(col("genre_rank") == 1).alias("years_ranked_1"),
    )


def _means_over_years(comparison: DataFrame) -> DataFrame:
    means = [
        avg(name).alias(f"mean_{name}")
        for name in ("vote_share_pct", "avg_rating", "votes_per_movie")
    ]
    return comparison.groupBy("genre_group").agg(
        *means, avg("n_movies").alias("mean_movies_per_year")
    )


def _compute_popularity(
    ws: Workspace, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    return genre_popularity(
        ws.catalog.rated_films(
            years=(first_year, last_year), details=["start_year", "genres"]
        )
    )


def _get_top_genres(ws: Workspace) -> DataFrame:
    return ws.stored_or(
        "top_genres_per_year",
        lambda: select_top_genres(_compute_popularity(ws)),
        leaders=TOP_N_GENRES,
    )


def _get_top_vs_rest(ws: Workspace) -> DataFrame:
    return ws.stored_or(
        "top_genres_vs_rest",
        lambda: aggregate_top_vs_rest(_compute_popularity(ws)),
        leaders=TOP_N_GENRES,
    )


def _measure_for_group(group: str, measure: str) -> Column:
    return when(col("genre_group") == group, col(measure))


def genre_rankings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    min_runtime: int = MIN_RUNTIME,
) -> DataFrame:
    """Rank all genres by votes per year, to track trends outside the top three."""
    ws = Workspace(spark, data_dir, out_dir, min_runtime=min_runtime)
    return rank_genres(_compute_popularity(ws, first_year, last_year))


def top_genres_per_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    leaders: int = TOP_N_GENRES,
    min_runtime: int = MIN_RUNTIME,
) -> DataFrame:
    """Return each year's top ``leaders`` genres by votes (default 3), with vote share and vote-weighted rating."""
    ws = Workspace(
        spark,
        data_dir,
        out_dir,
        first_year=first_year,
        last_year=last_year,
        leaders=leaders,
        min_runtime=min_runtime,
    )
    top_genres = select_top_genres(
        _compute_popularity(ws, first_year, last_year), leaders
    )
    return ws.deliver(
        "top_genres_per_year",
        top_genres,
        ["start_year", "genre_rank"],
        {"avg_rating": 2, "vote_share_pct": 1},
    )


def top_genres_vs_rest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    leaders: int = TOP_N_GENRES,
    min_runtime: int = MIN_RUNTIME,
) -> DataFrame:
    """Compare each year's top ``leaders`` genres (default 3) with the rest, to see if popular genres rate higher.

    Also publishes how often each genre was a top genre, and the comparison averaged across years.
    """
    ws = Workspace(
        spark,
        data_dir,
        out_dir,
        first_year=first_year,
        last_year=last_year,
        leaders=leaders,
        min_runtime=min_runtime,
    )
    popularity = ws.store(
        "genre_popularity", _compute_popularity(ws, first_year, last_year)
    )
    comparison = ws.store(
        "top_genres_vs_rest", aggregate_top_vs_rest(popularity, leaders)
    )
    top_first = col("genre_group") == REST
    frequency = _top_genre_frequency(select_top_genres(popularity, leaders), leaders)
    decimals = {"avg_rating": 2, "vote_share_pct": 1, "votes_per_movie": 0}
    mean_decimals = {f"mean_{name}": n for name, n in decimals.items()} | {
        "mean_movies_per_year": 0
    }
    ws.together(
        lambda: ws.publish(
            "top_genres_vs_rest", comparison, ["start_year", top_first], decimals
        ),
        lambda: ws.publish(
            "top_genre_frequency", frequency, [desc(f"years_in_top{leaders}"), "genre"]
        ),
        lambda: ws.publish(
            "top_vs_rest_summary",
            _means_over_years(comparison),
            [top_first],
            mean_decimals,
        ),
    )
    return comparison


def top_genre_frequency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the years each genre ranked in the top three and the years it ranked first."""
    return _top_genre_frequency(_get_top_genres(Workspace(spark, data_dir, out_dir)))


def genre_rank_shares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot the vote shares of each year's top three genres into one column per rank, plus their sum."""
    shares = [
        F.max(when(col("genre_rank") == rank, col("vote_share_pct"))).alias(
            f"share_rank_{rank}"
        )
        for rank in range(1, TOP_N_GENRES + 1)
    ]
    top_genres = _get_top_genres(Workspace(spark, data_dir, out_dir))
    return top_genres.groupBy("start_year").agg(
        *shares, F.sum("vote_share_pct").alias(f"{TOP}_share")
    )


def top_vs_rest_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average the top-vs-rest comparison across years, weighting each year equally."""
    return _means_over_years(_get_top_vs_rest(Workspace(spark, data_dir, out_dir)))


def top_vs_rest_by_decade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average the yearly comparison by decade, pivoting the two groups into adjacent columns."""
    means = [
        avg(_measure_for_group(group, measure)).alias(f"{measure}_{group}")
        for measure in ("avg_rating", "vote_share_pct", "votes_per_movie")
        for group in (TOP, REST)
    ]
    return (
        _get_top_vs_rest(Workspace(spark, data_dir, out_dir))
        .groupBy(decade("start_year").alias("decade"))
        .agg(*means)
    )


def top_vs_rest_wins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the years in which the top genres outperform the rest on rating and on votes per film."""

    def top_exceeds_rest(measure: str) -> Column:
        return F.max(_measure_for_group(TOP, measure)) > F.max(
            _measure_for_group(REST, measure)
        )

    yearly_metrics = (
        _get_top_vs_rest(Workspace(spark, data_dir, out_dir))
        .groupBy("start_year")
        .agg(
            top_exceeds_rest("avg_rating").alias("rating_higher"),
            top_exceeds_rest("votes_per_movie").alias("votes_higher"),
            F.sum("n_genres").alias("n_genres"),
            F.max(_measure_for_group(TOP, "n_movies")).alias("top_movies"),
            F.max(_measure_for_group(REST, "n_movies")).alias("rest_movies"),
            F.max(_measure_for_group(REST, "n_genres")).alias("rest_genres"),
        )
    )
    return yearly_metrics.agg(
        count_if("rating_higher").alias("years_rating_higher"),
        count_if("votes_higher").alias("years_votes_higher"),
        F.min("n_genres").alias("min_genres"),
        F.max("n_genres").alias("max_genres"),
        (avg("top_movies") / TOP_N_GENRES).alias("movies_per_top_genre"),
        safe_divide(F.sum("rest_movies"), F.sum("rest_genres")).alias(
            "movies_per_other_genre"
        ),
    )


def _popularity_by_limit(films: DataFrame, runtime_limits: list[int]) -> DataFrame:
    """Compute genre totals and ranks for films longer than each ``min_runtime``, in a single pass.

    ``n_films`` counts a film only under its first genre, so summing it gives the distinct film count.
    """
    exceeded_limits = F.filter(
        lit(runtime_limits), lambda limit: col("runtime_minutes") > limit
    )
    totals = (
        films.select("*", posexplode(entries("genres")).alias("place", "genre"))
        .withColumn("min_runtime", explode(exceeded_limits))
        .groupBy("min_runtime", "start_year", "genre")
        .agg(
            count_if(col("place") == 0).alias("n_films"),
            F.sum("num_votes").alias("total_votes"),
            F.sum(col("num_votes").cast("long") * col("score")).alias("weighted_score"),
        )
    )
    return with_rank_and_group_total(
        totals, ["min_runtime", "start_year"], "total_votes", tie_break="genre"
    )


def _yearly_top_genre_metrics(popularity: DataFrame, leaders: list[int]) -> DataFrame:
    """Return the top N genres, their vote share and whether they outrate the rest, per runtime limit, N and year."""
    is_top_genre = col("rank") <= col("n_leaders")

    def mean_rating(condition: Column) -> MeanRating:
        return MeanRating.of(
            *(
                F.sum(when(condition, col(name)))
                for name in ("weighted_score", "total_votes")
            )
        )

    return (
        popularity.withColumn("n_leaders", explode(lit(leaders)))
        .groupBy("min_runtime", "n_leaders", "start_year")
        .agg(
            F.sum("n_films").alias("n_films"),
            sort_array(collect_list(when(is_top_genre, col("genre")))).alias("leaders"),
            percent(
                F.sum(when(is_top_genre, col("total_votes"))), F.sum("total_votes")
            ).alias("vote_share_pct"),
            (
                mean_rating(is_top_genre).minus(mean_rating(~is_top_genre)).value() > 0
            ).alias("rating_higher"),
        )
    )


def genre_leader_sensitivity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_runtimes: Sequence[int] = (0, DEFAULT_RUNTIME_LIMIT, 80),
    leaders: Sequence[int] = (1, TOP_N_GENRES, 5),
) -> DataFrame:
    """Measure how sensitive the top-genre results are to the runtime limit and the number of top genres.

    Returns one row per combination of ``min_runtimes`` (exclusive lower bounds) and ``leaders``, even if no film
    qualifies. ``years_same_leaders`` uses the same number of top genres among films over 40 minutes as its baseline.
    """
    if not min_runtimes or not leaders or min(leaders) < 1:
        raise ValueError(
            "give at least one runtime and one number of leaders, which must be positive"
        )
    requested_limits = sorted(set(min_runtimes))
    top_n_values = sorted(set(leaders))
    all_limits = sorted({*min_runtimes, DEFAULT_RUNTIME_LIMIT})
    catalog = Workspace(spark, data_dir, out_dir, min_runtime=all_limits[0] + 1).catalog
    films = catalog.rated_films(
        years=(FIRST_YEAR, LAST_YEAR),
        details=["start_year", "runtime_minutes", "genres"],
    )
    baseline = F.max(when(col("min_runtime") == DEFAULT_RUNTIME_LIMIT, col("leaders")))
    yearly_metrics = (
        _yearly_top_genre_metrics(_popularity_by_limit(films, all_limits), top_n_values)
        .withColumn(
            "same_leaders",
            col("leaders")
            == baseline.over(Window.partitionBy("n_leaders", "start_year")),
        )
        .filter(col("min_runtime").isin(requested_limits))
    )
    runtime_grid = spark.range(1, numPartitions=1).select(
        explode(lit(requested_limits)).alias("min_runtime")
    )
    return (
        union_all(
            [
                yearly_metrics,
                runtime_grid.withColumn("n_leaders", explode(lit(top_n_values))),
            ]
        )
        .groupBy("min_runtime", "n_leaders")
        .agg(
            coalesce(F.sum("n_films"), lit(0)).alias("n_films"),
            count("start_year").alias("n_years"),
            count_if("same_leaders").alias("years_same_leaders"),
            avg("vote_share_pct").alias("mean_vote_share_pct"),
            count_if("rating_higher").alias("years_rating_higher"),
        )
    )
