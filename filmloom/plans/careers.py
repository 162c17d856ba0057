"""Jobs that analyse actors who peaked in the first half of a long career."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from filmloom.functions.numbers import MeanRating
from filmloom.operators.distributions import (
    Bin,
    histogram,
    interpolated_quantile,
    rank_distinct_values,
)
from filmloom.operators.joins import materialize_and_join, lookup_join
from filmloom.plans.catalog import ACTING_CATEGORIES, MIN_RUNTIME, Catalog
from filmloom.plans.workspace import Workspace
from filmloom.sources.scratch import materialize, materialize_unless_small

MIN_VOTES = 100
MIN_FILMS = 15
MIN_SPAN_YEARS = 20
FILM_COLUMNS = ("tconst", "start_year", "score")
DROP_BINS = (
    Bin("0-0.25", 0, 0.25, "[]"),
    Bin("0.25-0.5", 0.25, 0.5, "(]"),
    Bin("0.5-1", 0.5, 1, "(]"),
    Bin("1-2", 1, 2, "(]"),
    Bin("2+", 2, 10, "(]"),
)


def find_long_career_candidates(
    parts: DataFrame, min_films: int, min_span: int
) -> DataFrame:
    """Return the first and last year of each person who may have a long career.

    Duplicate credits in ``parts`` can cause false positives, but never false negatives.
    """
    return (
        parts.groupBy("nconst")
        .agg(
            count("*").alias("n"),
            F.min("start_year").alias("first_year"),
            F.max("start_year").alias("last_year"),
        )
        .filter(
            (col("n") >= min_films) & (col("last_year") - col("first_year") >= min_span)
        )
        .drop("n")
    )


def find_early_peaks(
    parts: DataFrame, min_films: int = MIN_FILMS, min_span: int = MIN_SPAN_YEARS
) -> DataFrame:
    """Find long careers whose first half has both the best film (``tconst``) and the higher mean rating.

    ``parts`` holds acting credits and may contain duplicates. Long careers are rare, so candidates are
    selected first and only their films are deduplicated and compared.
    """
    parts = materialize(parts, "parts")
    careers = materialize(
        find_long_career_candidates(parts, min_films, min_span), "careers"
    )
    span = col("last_year") - col("first_year")
    midpoint = col("first_year") + span / 2
    is_early = col("start_year") <= midpoint
    sort_key = struct((-col("score")).alias("order"), "start_year", "tconst")
    early_mean = MeanRating.of("early_total", "early_n")
    late_mean = MeanRating.of("late_total", "late_n")
    return (
        lookup_join(parts, careers, "nconst")
        .distinct()
        .groupBy("nconst", "first_year", "last_year")
        .agg(
            count("*").alias("n_movies"),
            F.min(sort_key).alias("best"),
            count_if(is_early).alias("early_n"),
            count_if(~is_early).alias("late_n"),
            F.sum(when(is_early, col("score"))).alias("early_total"),
            F.sum(when(~is_early, col("score"))).alias("late_total"),
        )
        .filter((col("n_movies") >= min_films) & (col("best.start_year") <= midpoint))
        .select(
            "nconst",
            "n_movies",
            "first_year",
            "last_year",
            span.alias("span_years"),
            "best.tconst",
            col("best.start_year").alias("best_year"),
            (col("best.order") / -10).alias("best_rating"),
            early_mean.value().alias("early_avg"),
            late_mean.value().alias("late_avg"),
            early_mean.minus(late_mean).value().alias("rating_drop"),
        )
        .filter(col("rating_drop") > 0)
    )


def _early_peaks_without_names(catalog: Catalog) -> DataFrame:
    films = materialize_unless_small(
        catalog.rated_films(MIN_VOTES, details=["start_year"]).select(*FILM_COLUMNS),
        "films",
    )
    return catalog.of_known_people(
        find_early_peaks(catalog.credits(films, ACTING_CATEGORIES))
    )


def early_peak_actors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_votes: int = MIN_VOTES,
    min_films: int = MIN_FILMS,
    min_span: int = MIN_SPAN_YEARS,
    min_runtime: int = MIN_RUNTIME,
) -> DataFrame:
    """Find actors with long careers whose best film and higher mean rating fall in the first half.

    A career qualifies with at least ``min_films`` feature films, each with at least ``min_votes`` votes,
    spanning at least ``min_span`` years. Ties for best film are broken by earliest year.
    """
    ws = Workspace(
        spark,
        data_dir,
        out_dir,
        min_votes=min_votes,
        min_films=min_films,
        min_span=min_span,
        min_runtime=min_runtime,
    )
    films = ws.catalog.rated_films(min_votes, details=["start_year", "primary_title"])
    films = materialize(films.select(*FILM_COLUMNS, "primary_title"), "films")
    peaks = find_early_peaks(
        ws.catalog.credits(films.select(*FILM_COLUMNS), ACTING_CATEGORIES),
        min_films,
        min_span,
    )
    # Look up titles only for the few best films, to avoid shuffling them with every credit.
    with_titles = materialize_and_join(
        peaks,
        films.select("tconst", col("primary_title").alias("best_movie")),
        "tconst",
    )
    with_titles = with_titles.select(
        *("best_movie" if name == "tconst" else name for name in peaks.columns)
    )
    actors = ws.catalog.with_names(with_titles, how="inner")
    decimal_places = {"early_avg": 2, "late_avg": 2, "rating_drop": 2}
    return ws.deliver(
        "early_peak_actors", actors, [desc("rating_drop"), "nconst"], decimal_places
    )


def early_peak_histogram(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a histogram of the drop in mean rating between the career halves of early-peaking actors."""
    ws = Workspace(spark, data_dir, out_dir)
    peaks = ws.stored_or(
        "early_peak_actors", lambda: _early_peaks_without_names(ws.catalog)
    )
    return histogram(peaks, "rating_drop", DROP_BINS, "n_people")


def early_peak_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report early-peaking actors' median film count, career span and rating drop, and count debut-year peaks."""
    ws = Workspace(spark, data_dir, out_dir)
    peaks = ws.stored_or(
        "early_peak_actors",
        lambda: materialize(_early_peaks_without_names(ws.catalog), "peaks"),
    )
    aliases = {
        "n_movies": "median_movies",
        "span_years": "median_span",
        "rating_drop": "median_drop",
    }
    peaked_in_debut_year = (col("best_year") == col("first_year")).alias("debuted_best")
    unpivoted = peaks.select(
        peaked_in_debut_year, *(col(name).cast("double") for name in aliases)
    ).unpivot("debuted_best", list(aliases), "measure", "value")
    ranked = rank_distinct_values(
        unpivoted,
        "value",
        ["measure"],
        carry=[count_if("debuted_best").alias("debuts")],
    )
    n_debut_peaks = F.sum(when(col("measure") == "n_movies", col("debuts")))
    return ranked.agg(
        *(
            interpolated_quantile("value", 0.5, col("measure") == name).alias(alias)
            for name, alias in aliases.items()
        ),
        coalesce(n_debut_peaks, lit(0)).alias("best_in_first_year"),
    )
