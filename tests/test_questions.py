"""Test the catalogue queries on inputs with known results, including ties and boundary cases."""

import re
from itertools import product

import pytest

from filmloom.plans import careers, directors, genres, roles, runtimes, series
from filmloom.plans.pipeline import run_all_questions
from tests.builders import cast, make_claim, film, person
from tests.support import get_physical_plan, read_result, records, rows, sample_dir


def make_rated_films(ratings, votes=20_000, **film_fields):
    """Build title and rating rows from a mapping of title IDs to ratings."""
    return {
        "title_basics": [film(tconst, **film_fields) for tconst in ratings],
        "title_ratings": [
            (tconst, rating, votes) for tconst, rating in ratings.items()
        ],
    }


def test_only_feature_films_can_be_runtime_outliers(spark, inputs, out):
    typical_films = [film(f"tt{n}", runtime=90 + n % 5) for n in range(40)]
    excluded_films = [
        film("short", runtime=40),
        film("adult", runtime=300, adult=True),
        film("undated", None, runtime=300),
    ]
    data_dir = inputs(
        title_basics=[
            *typical_films,
            *excluded_films,
            film("long", runtime=400, adult=None),
        ]
    )
    outliers_df = runtimes.runtime_outliers(spark, data_dir, out)
    assert rows(outliers_df, "tconst", "direction", "z_outlier", "iqr_outlier") == [
        ("long", "longer", True, True)
    ]
    assert read_result(out, "runtime_outliers")[0]["z_score"] == "6.24"
    assert read_result(out, "runtime_outlier_counts")[0]["both_rules"] == "1"
    assert rows(
        runtimes.runtime_outliers(spark, data_dir, out, z=7.0),
        "z_outlier",
        "iqr_outlier",
    ) == [(False, True)]


def test_genre_ranking_counts_films_in_each_genre_and_breaks_ties_alphabetically(
    spark, inputs, out
):
    data_dir = inputs(
        title_basics=[
            *(
                film(tconst, 1990, genres=g)
                for tconst, g in (
                    ("a", "Drama,Comedy"),
                    ("b", "Horror"),
                    ("c", "Action"),
                )
            ),
            film("unvoted", 1991),
            film("early", 1979),
        ],
        title_ratings=[
            ("a", 7.0, 100),
            ("b", 5.0, 50),
            ("c", 6.0, 10),
            ("unvoted", 6.0, 0),
            ("early", 6.0, 9),
        ],
    )
    top_genres_df = genres.top_genres_per_year(spark, data_dir, out)
    assert rows(top_genres_df, "start_year", "genre_rank", "genre", "avg_rating") == [
        (1990, 1, "Comedy", 7.0),
        (1990, 2, "Drama", 7.0),
        (1990, 3, "Horror", 5.0),
        (1991, 1, "Drama", None),
    ]
    genres.top_genres_vs_rest(spark, data_dir, out, first_year=1990, last_year=1990)
    result = read_result(out, "top_genres_vs_rest")
    actual = [
        (row["genre_group"], row["total_votes"], row["avg_rating"]) for row in result
    ]
    assert actual == [("top3", "250", "6.60"), ("rest", "10", "6.00")]


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(genres.genre_rankings(session, sample_dir("sf0.001")))
    pushed_filters, read_schemas = (
        " ".join(re.findall(pattern, plan))
        for pattern in (r"PushedFilters: \[.*?\]", r"ReadSchema: \S+")
    )
    assert (
        "EqualTo(title_type,movie)" in pushed_filters
        and "GreaterThanOrEqual(start_year,1980)" in pushed_filters
    )
    assert "GreaterThanOrEqual(average_rating,1.0)" in pushed_filters
    assert "genres" in read_schemas and "primary_title" not in read_schemas


def test_one_hit_requires_exactly_one_hit_and_other_films_averaging_at_most_six(
    spark, inputs, out
):
    ratings_by_director = {
        "edge": [8.0, 5.9, 6.2, 5.9],
        "few": [8.1, 4.0],
        "twice": [8.0, 9.0, 3.0, 3.0],
        "good": [9.0, 6.0, 6.1],
    }
    films = {
        f"{name}{n}": (name, rating)
        for name, ratings in ratings_by_director.items()
        for n, rating in enumerate(ratings)
    }
    data_dir = inputs(
        **make_rated_films(
            {tconst: rating for tconst, (_, rating) in films.items()}, votes=100
        ),
        title_crew=[(tconst, name) for tconst, (name, _) in films.items()] * 2,
    )
    result_df = directors.one_hit_directors(spark, data_dir, out)
    assert rows(result_df) == [("edge", None, "Title edge0", 2000, 8.0, 100, 3, 6.0)]
    custom_thresholds_df = directors.one_hit_directors(
        spark, data_dir, out, hit_rating=8.1, weak_rating=4.0, min_others=1
    )
    assert rows(custom_thresholds_df, "nconst") == [("few",)]
    assert directors.one_hit_directors(spark, data_dir, out, min_votes=101).count() == 0
    assert read_result(out, "one_hit_directors") == []


def test_series_decline_breaks_ties_by_votes_and_requires_rated_last_season(
    spark, inputs, out
):
    episode_keys = product(("fell", "open"), (1, 2, 3), range(10))
    episodes = [
        (f"{parent}-{season}-{n}", parent, season, n)
        for parent, season, n in episode_keys
    ]
    rating_overrides = {
        "1-0": (9.5, 21),
        "3-1": (9.5, 20),
        "3-9": (2.0, 21),
        "1-5": (2.0, 20),
        "2-2": (1.0, 19),
    }
    ratings = [
        (row[0], *rating_overrides.get(row[0][5:], (7.0, 50))) for row in episodes
    ]
    episodes.append(("open-4-0", "open", 4, 0))
    titles = [film(row[0], kind="tvEpisode") for row in episodes] + [
        film(s, kind="tvSeries") for s in ("fell", "open")
    ]
    data_dir = inputs(
        title_basics=titles, title_episode=episodes, title_ratings=ratings
    )
    columns = ("best_episode", "worst_episode", "n_big_seasons", "series_rating")
    assert rows(series.series_decline(spark, data_dir, out), *columns) == [
        ("fell-1-0", "fell-3-9", 3, None)
    ]
    assert series.series_decline(spark, data_dir, out, min_episodes=11).count() == 0


def test_series_trend_counts_each_rated_episode_once(spark, inputs):
    ratings = {
        "e1": (1, 9.0),
        "e2": (1, 8.0),
        "e3": (3, 7.5),
        "unrated": (9, None),
        "unnumbered": (None, 1.0),
    }
    data_dir = inputs(
        title_basics=[
            film("show", kind="tvSeries"),
            *(film(tconst, kind="tvEpisode") for tconst in ratings),
        ],
        title_episode=[
            (tconst, "show", season, 1) for tconst, (season, _) in ratings.items()
        ]
        + [("e1", "show", 1, 1)],
        title_ratings=[(tconst, rating, 20) for tconst, (_, rating) in ratings.items()],
    )
    trend_df = series.series_trends(spark, data_dir)
    assert rows(trend_df, "last_season", "n_rated", "change_per_season") == [
        (3, 3, pytest.approx(-0.5))
    ]


def test_early_peak_requires_rating_drop(spark, inputs, out):
    rating_curves = {
        "fading": lambda n: 9.0 - 0.3 * n,
        "level": lambda n: 7.1,
        "late best": lambda n: 9.0 if n == 14 else 8.0 - 0.3 * n,
        "tied best": lambda n: 9.0 if n in (7, 8) else 8.0 - 0.3 * n,
    }
    films = {(name, n): f"{name} {n}" for name in rating_curves for n in range(15)}
    data_dir = inputs(
        title_basics=[film(tconst, 1980 + 2 * n) for (_, n), tconst in films.items()],
        title_ratings=[
            (tconst, round(rating_curves[name](n), 1), 100)
            for (name, n), tconst in films.items()
        ],
        title_principals=cast(
            {name: [films[name, n] for n in range(15)] * 2 for name in rating_curves}
        ),
        name_basics=[person(name) for name in rating_curves],
    )
    peaks_df = careers.early_peak_actors(spark, data_dir, out)
    assert rows(
        peaks_df, "nconst", "n_movies", "span_years", "best_year", "best_movie"
    ) == [
        ("fading", 15, 28, 1980, "Title fading 0"),
        ("tied best", 15, 28, 1994, "Title tied best 7"),
    ]
    assert read_result(out, "early_peak_actors")[0]["rating_drop"] == "2.25"


def test_roles_merge_crew_and_principals_and_keep_crew_roles_for_unknown_people(
    spark, inputs, out
):
    acting_title_ids = ["tt0", "tt3", "tt4", "tt5"]
    data_dir = inputs(
        **make_rated_films({f"tt{n}": 8.0 if n == 0 else 6.0 for n in range(6)}),
        title_crew=[(f"tt{n}", "known,ghost", "ghost") for n in range(3)],
        title_principals=cast({"known": acting_title_ids, "ghost": acting_title_ids})
        + cast({"known": ["tt0"]}, "director"),
        name_basics=[person("known")],
    )
    assert rows(roles.multi_role_people(spark, data_dir, out)) == [
        ("ghost", None, "direct+write", 3, 0, pytest.approx(20 / 3), None, None),
        ("known", "Name known", "act+direct", 1, 5, 8.0, 6.0, 2.0),
    ]
    assert [
        row["pct_better_when_multi"]
        for row in read_result(out, "talent_profile_summary")
    ] == ["100.0", ""]
    assert roles.multi_role_people(spark, data_dir, out, min_per_role=4).count() == 0


@pytest.fixture
def language_data(inputs):
    claimed_languages = {
        "tt0": ["zh", "cmn"],
        "tt1": ["de", "fr"],
        "tt2": ["es", "it"],
        "tt4": [None],
    }
    aka_languages = {
        "tt0": ["en"],
        "tt1": ["de"],
        "tt2": ["en"],
        "tt3": ["zh", "zh", "cmn", "fr", "fr"],
    }
    claim_pairs = [
        (tconst, code) for tconst, codes in claimed_languages.items() for code in codes
    ]
    return inputs(
        **make_rated_films({f"tt{n}": 8.0 for n in range(5)} | {"weak": 6.9}),
        language_claims=[
            make_claim(n, tconst, code) for n, (tconst, code) in enumerate(claim_pairs)
        ],
        title_akas=[
            (tconst, n, f" TITLE {tconst}", None, code)
            for tconst, codes in aka_languages.items()
            for n, code in enumerate(codes)
        ],
        title_principals=cast({"nm1": ["tt0", "tt1", "tt3", "tt3", "weak"]}),
        name_basics=[person("nm1")],
    )
