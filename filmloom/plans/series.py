"""Find long-running series whose best episode aired early and whose worst aired in the last season."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    median,
    regr_slope,
    struct,
    when,
)

from filmloom.functions.numbers import MeanRating, to_tenths
from filmloom.operators.joins import semi_join, materialize_and_join
from filmloom.plans.catalog import Catalog
from filmloom.plans.workspace import Workspace
from filmloom.sources.scratch import materialize_unless_small
from filmloom.sources.sizes import with_join_hint
from filmloom.sources.tables import EPISODES, RATINGS, TITLES

SERIES_TYPES = ("tvSeries", "tvMiniSeries")
MIN_VOTES = 20
MIN_SEASONS = 3
MIN_EPISODES = 10
LAST_EARLY_SEASON = 2
# Output fields for the best and worst episodes, mapped to their source columns.
EPISODE_COLUMNS = {
    "episode": "tconst",
    "season": "season_number",
    "number": "episode_number",
    "rating": "average_rating",
}


def get_numbered_episodes(catalog: Catalog, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return one row per episode that has a title record and a season number.

    The rating and ``score`` are null for episodes with fewer than ``min_votes`` votes.
    """
    episodes = catalog.rows(EPISODES, col("season_number").isNotNull())
    if not catalog.is_clean(EPISODES):
        episodes = semi_join(
            episodes.distinct(), "tconst", catalog.rows(TITLES).select("tconst")
        )
    ratings = materialize_unless_small(
        catalog.unique(RATINGS, col("num_votes") >= min_votes), "ratings"
    )
    return episodes.join(with_join_hint(ratings), "tconst", "left").withColumn(
        "score", to_tenths("average_rating")
    )


def _first_rated_episode(score_order: Column) -> Column:
    """Aggregate to the first rated episode by ``score_order``, breaking ties by most votes, then lowest id."""
    episode = struct(
        score_order.alias("score_order"),
        (-col("num_votes")).alias("vote_order"),
        *(col(column).alias(field) for field, column in EPISODE_COLUMNS.items()),
    )
    return F.min(when(col("score").isNotNull(), episode))


def find_declining_series(
    episodes: DataFrame,
    min_seasons: int = MIN_SEASONS,
    min_episodes: int = MIN_EPISODES,
) -> DataFrame:
    """Find long-running series with their best episode in an early season and their worst in the last.

    Expects the output of ``get_numbered_episodes``. Episodes are aggregated per season and then per series,
    so this scales to any number of episodes in a series.
    """
    seasons = episodes.groupBy("parent_tconst", "season_number").agg(
        count("*").alias("n_episodes"),
        _first_rated_episode(-col("score")).alias("best"),
        _first_rated_episode(col("score")).alias("worst"),
    )
    best_worst_columns = [
        col(f"{prefix}.{field}").alias(f"{prefix}_{field}")
        for prefix in ("best", "worst")
        for field in EPISODE_COLUMNS
    ]
    return (
        seasons.groupBy("parent_tconst")
        .agg(
            F.max("season_number").alias("last_season"),
            count_if(col("n_episodes") >= min_episodes).alias("n_big_seasons"),
            F.min("best").alias("best"),
            F.min("worst").alias("worst"),
        )
        .select("parent_tconst", "last_season", "n_big_seasons", *best_worst_columns)
        .filter(col("n_big_seasons") >= min_seasons)
        .filter(
            (col("best_season") <= LAST_EARLY_SEASON)
            & (col("worst_season") == col("last_season"))
        )
    )


def _with_series_details(catalog: Catalog, series_stats: DataFrame) -> DataFrame:
    """Keep rows whose parent title is a series and add its title and years after the id column."""
    series = catalog.unique(TITLES, col("title_type").isin(*SERIES_TYPES)).select(
        col("tconst").alias("parent_tconst"), "primary_title", "start_year", "end_year"
    )
    return materialize_and_join(series_stats, series, "parent_tconst").select(
        *series.columns, *series_stats.columns[1:]
    )


def _with_series_details_and_ratings(
    catalog: Catalog, series_stats: DataFrame
) -> DataFrame:
    ratings = catalog.unique(RATINGS).select(
        col("tconst").alias("parent_tconst"),
        col("average_rating").alias("series_rating"),
        col("num_votes").alias("series_votes"),
    )
    return materialize_and_join(
        _with_series_details(catalog, series_stats), ratings, "parent_tconst", "left"
    )


def series_decline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_votes: int = MIN_VOTES,
    min_seasons: int = MIN_SEASONS,
    min_episodes: int = MIN_EPISODES,
) -> DataFrame:
    """Find long-running series whose best episode aired by season 2 and whose worst aired in the last season.

    A series needs at least ``min_seasons`` seasons with ``min_episodes`` or more episodes each. Only episodes
    with at least ``min_votes`` votes can be best or worst, but all episodes count towards the seasons, so a
    series whose last season is unrated is excluded.
    """
    ws = Workspace(
        spark,
        data_dir,
        out_dir,
        min_votes=min_votes,
        min_seasons=min_seasons,
        min_episodes=min_episodes,
    )
    declining_series = find_declining_series(
        get_numbered_episodes(ws.catalog, min_votes), min_seasons, min_episodes
    )
    order_by = [desc_nulls_last("series_votes"), "parent_tconst"]
    return ws.deliver(
        "series_decline",
        _with_series_details_and_ratings(ws.catalog, declining_series),
        order_by,
    )


def series_decline_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize the declining series: counts by peak season, median ratings and drop, and count with no end year."""
    ws = Workspace(spark, data_dir, out_dir)
    declining_series = ws.stored_or(
        "series_decline",
        lambda: _with_series_details(
            ws.catalog, find_declining_series(get_numbered_episodes(ws.catalog))
        ),
    )
    best_score = to_tenths("best_rating")
    worst_score = to_tenths("worst_rating")
    # The exact median is cheap: it keeps one counter per distinct value, and there are only 91 possible ratings.
    return declining_series.agg(
        count("*").alias("n_series"),
        count_if(col("best_season") == 1).alias("best_in_season_1"),
        count_if(col("best_season") == 2).alias("best_in_season_2"),
        (median(best_score) / 10).alias("median_best"),
        (median(worst_score) / 10).alias("median_worst"),
        (median(best_score - worst_score) / 10).alias("median_gap"),
        count_if(col("end_year").isNull()).alias("no_end_year"),
    )


def series_trends(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_votes: int = MIN_VOTES,
    min_seasons: int = MIN_SEASONS,
) -> DataFrame:
    """Fit the rating change per season for each series whose rated episodes span at least ``min_seasons`` seasons.

    A single low-rated finale can put a series in ``series_decline``. The least-squares slope over all
    episodes with at least ``min_votes`` votes shows whether the series declined overall.
    """
    catalog = Workspace(spark, data_dir, out_dir).catalog
    trends = (
        get_numbered_episodes(catalog, min_votes)
        .filter(col("score").isNotNull())
        .groupBy("parent_tconst")
        .agg(
            F.min("season_number").alias("first_season"),
            F.max("season_number").alias("last_season"),
            count("*").alias("n_rated"),
            MeanRating.of(F.sum("score"), count("*")).value().alias("avg_rating"),
            regr_slope("average_rating", "season_number").alias("change_per_season"),
        )
        .filter(
            col("last_season").cast("long") - col("first_season") + 1 >= min_seasons
        )
    )
    return _with_series_details(catalog, trends)
