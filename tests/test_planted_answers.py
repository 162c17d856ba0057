"""Test summaries and reports on small catalogs with hand-computed expected values."""

import pytest

from filmloom.plans import (
    careers,
    cleaning,
    coverage,
    directors,
    duo_statistics,
    duos,
    genres,
    roles,
    runtimes,
    selection,
    series,
)
from filmloom.plans.enrichment import NO_ARTICLE, NO_PLOT, NOT_LOOKED_UP
from tests.builders import cast, film, make_page, person
from tests.support import read_result, rows


def test_one_hit_director_can_qualify_under_strict_criteria_only(spark, inputs, out):
    careers_by_director = {
        "both": [
            (8.0, 1000, 2026),
            (6.0, 1000, 2000),
            (6.0, 1000, 2000),
            (6.0, 100, 2000),
        ],
        "base": [(9.0, 999, 2026), (5.0, 1000, 2000), (5.0, 1000, 2000)],
        "strict": [
            (9.0, 1000, 2000),
            (9.0, 999, 2000),
            (5.0, 1000, 2000),
            (5.0, 1000, 2000),
        ],
    }
    films = [
        (f"{director}{n}", director, *film_attrs)
        for director, career in careers_by_director.items()
        for n, film_attrs in enumerate(career)
    ]
    data_dir = inputs(
        title_basics=[film(tconst, year) for tconst, *_, year in films],
        title_ratings=[
            (tconst, rating, votes) for tconst, _, rating, votes, _ in films
        ],
        title_crew=[film_row[:2] for film_row in films],
    )
    assert rows(directors.one_hit_sensitivity(spark, data_dir, out)) == [
        (2, 1, 1, 2, 1)
    ]
    assert rows(directors.one_hit_histogram(spark, data_dir, out)) == [
        (1, "2", 1),
        (2, "3-4", 1),
        (3, "5-9", 0),
        (4, "10+", 0),
    ]


def test_ties_do_not_count_as_wins_for_top_genres(spark, inputs, out):
    films = [(1990, genre, 6.1, 30) for genre in "ABCD"]
    films += [
        (2001, "E", 8.0, 50),
        (2001, "B", 8.0, 20),
        (2001, "C", 8.0, 20),
        (2001, "A", 4.0, 5),
        (2001, "D", 6.0, 5),
    ]
    data_dir = inputs(
        title_basics=[
            film(f"tt{n}", year, genres=genre)
            for n, (year, genre, *_) in enumerate(films)
        ],
        title_ratings=[(f"tt{n}", *film_row[2:]) for n, film_row in enumerate(films)],
    )
    assert rows(
        genres.top_genres_per_year(spark, data_dir, out, leaders=1), "genre"
    ) == [("A",), ("E",)]
    assert set(
        rows(genres.top_genres_vs_rest(spark, data_dir, out, leaders=1), "genre_group")
    ) == {("top1",), ("rest",)}
    assert read_result(out, "top_genre_frequency")[0] == {
        "genre": "A",
        "years_in_top1": "1",
        "years_ranked_1": "1",
    }
    assert rows(genres.top_vs_rest_wins(spark, data_dir, out)) == [
        (1, 1, 4, 5, 1.0, 1.0)
    ]
    assert rows(genres.top_genre_frequency(spark, data_dir, out)) == [
        ("A", 1, 1),
        ("B", 2, 0),
        ("C", 2, 0),
        ("E", 1, 1),
    ]
    assert rows(genres.genre_rank_shares(spark, data_dir, out)) == [
        (1990, 25, 25, 25, 75),
        (2001, 50, 20, 20, 90),
    ]
    expected_by_decade = [(1990, 6.1, 6.1, 75, 25, 30, 30), (2000, 8, 5, 90, 10, 30, 5)]
    assert (
        rows(genres.top_vs_rest_by_decade(spark, data_dir, out)) == expected_by_decade
    )
    expected_means = [
        ("rest", 17.5, pytest.approx(5.55), 17.5, 1.5),
        ("top3", 82.5, pytest.approx(7.05), 30, 3),
    ]
    assert rows(genres.top_vs_rest_summary(spark, data_dir, out)) == expected_means


def test_runtime_can_be_high_outlier_in_one_genre_and_low_in_another(
    spark, inputs, out
):
    short_films = [film(f"b{n}", runtime=50, genres="Brief") for n in range(15)]
    long_films = [film(f"e{n}", runtime=200, genres="Epic") for n in range(8)]
    data_dir = inputs(
        title_basics=[
            *short_films,
            *long_films,
            film("odd", runtime=110, genres="Brief,Epic"),
        ]
    )
    assert rows(runtimes.runtime_outlier_totals(spark, data_dir, out)) == [
        ("IQR", 2, 1, 1, 1, 1, 1),
        ("either", 2, 1, 1, 1, 1, 1),
        ("z-score", 1, 1, 1, 0, 1, 0),
    ]
    assert rows(runtimes.runtime_outlier_bounds(spark, data_dir, out)) == [
        pytest.approx(("Brief", 16, 53.75, 15, 50, 50, 50, 8.75, 98.75, 50, 50)),
        pytest.approx(("Epic", 9, 190, 30, 200, 200, 200, 100, 280, 200, 200)),
    ]
    assert rows(
        runtimes.shortest_outliers(spark, data_dir, out), "genre", "z_score"
    ) == [("Epic", pytest.approx(-8 / 3))]
    assert rows(
        runtimes.runtime_outliers(spark, data_dir, out, min_runtime=51), "genre"
    ) == [("Epic",)]


def test_cohort_requires_thirty_duos_and_lift_ties_break_by_id(spark, inputs, out):
    """Two casts, of 29 and 30 actors, each make five films with their director. All other films are rated 6."""
    casts_by_director = {"a": (29, 1995, 8.0), "b": (30, 2005, 5.0)}
    films = {
        f"{director}{n}": (year, rating if n < 5 else 6.0)
        for director, (_, year, rating) in casts_by_director.items()
        for n in range(9)
    }
    films_by_actor = {
        f"{director}-{n}": [f"{director}{k}" for k in range(7)]
        for director, (cast_size, *_) in casts_by_director.items()
        for n in range(cast_size)
    }
    data_dir = inputs(
        title_basics=[film(tconst, year) for tconst, (year, _) in films.items()],
        title_ratings=[(tconst, rating, 1000) for tconst, (_, rating) in films.items()],
        title_crew=[(tconst, tconst[0]) for tconst in films if tconst[1] not in "56"],
        title_principals=cast(films_by_actor),
        name_basics=[person(nconst) for nconst in (*films_by_actor, "a")],
    )
    duos.duo_lift(spark, data_dir, out)
    assert rows(duo_statistics.duo_cohorts(spark, data_dir, out)) == [
        (2000, 30, -1.0, 0.0)
    ]
    assert rows(
        duo_statistics.duo_extremes(spark, data_dir, out, n=3),
        "side",
        "place",
        "actor",
        "lift",
    ) == [
        *[
            ("highest", 1, "a-0", 2.0),
            ("highest", 2, "a-1", 2.0),
            ("highest", 3, "a-10", 2.0),
        ],
        *[
            ("lowest", 1, "b-0", -1.0),
            ("lowest", 2, "b-1", -1.0),
            ("lowest", 3, "b-10", -1.0),
        ],
    ]
    assert rows(duo_statistics.directors_with_most_duos(spark, data_dir, out)) == [
        (1, "b", None, 30),
        (2, "a", "Name a", 29),
    ]
    significance_df = duo_statistics.duo_lift_significance(spark, data_dir, out)
    assert rows(
        significance_df, "n_duos", "n_directors", "n_actors", "n_better", "n_worse"
    ) == [(59, 2, 59, 29, 30)]


def test_entity_dictionary_drops_short_keys_and_keeps_people_from_unlisted_titles(
    spark, inputs
):
    titles_by_id = {
        "short": "Up (2009)",
        "kept": " Été (film) ",
        "few": "Nearly",
        "nameless": "",
    }
    data_dir = inputs(
        title_basics=[
            *(film(tconst, title=title) for tconst, title in titles_by_id.items()),
            film("game", kind="videoGame"),
        ],
        title_ratings=[
            ("short", 7.0, 19_999),
            ("kept", None, 5000),
            ("few", 7.0, 4999),
            ("nameless", 7.0, 5000),
        ]
        + [("game", 7.0, 20_000), ("unlisted", 11.0, 30_000)],
        title_principals=cast(
            {"nm1": ["game", "unlisted"], "nm2": ["short"], "ghost": ["game"]}
        )
        + cast({"nm3": ["game"]}, "writer"),
        name_basics=[person(f"nm{n}") for n in (1, 2, 3)],
    )
    assert rows(selection.entity_dictionary(spark, data_dir)) == [
        ("person", "nm1", "name nm1", "Name nm1", 30_000),
        ("title", "kept", "été", " Été (film) ", 5000),
    ]


def test_coverage_counts_films_and_people_once_per_group(spark, inputs, out):
    films = [
        film("ok", 1995, genres="Drama,War"),
        film("bare", 1999),
        film("none", 2005),
        film("unasked", 2015),
    ]
    links = [
        ("ok", "Story"),
        ("bare", "Stub"),
        ("none", None),
        ("ada", "Ada"),
        ("bo", "Stub"),
    ]
    data_dir = inputs(
        title_basics=films,
        title_ratings=[(tconst, 7.0, 10) for tconst, *_ in films],
        title_principals=cast({"ada": ["ok", "bare"], "cy": ["ok"]})
        + cast({"ada": ["none"], "bo": ["none"]}, "director"),
        name_basics=[person(nconst) for nconst in ("ada", "bo", "cy")],
        article_links=[(n, *link) for n, link in enumerate(links)],
        wiki_pages=[
            make_page(1, "Story", "Lead\n== Plot ==\none two\xa0three"),
            make_page(2, "Stub", "x"),
            make_page(3, "Ada", "w " * 11),
        ],
    )
    assert rows(coverage.enrichment_coverage(spark, data_dir, out)) == [
        *[
            ("film", NO_PLOT, 1),
            ("film", NO_ARTICLE, 1),
            ("film", NOT_LOOKED_UP, 1),
            ("film", "ok", 2),
        ],
        *[("person", NOT_LOOKED_UP, 1), ("person", "ok", 2)],
    ]
    assert rows(coverage.coverage_by_decade(spark, data_dir, out)) == [
        (1990, 2, 1, 2, 1),
        (2000, 1, 0, 2, 2),
        (2010, 1, 0, 0, 0),
    ]
    assert rows(coverage.coverage_by_genre(spark, data_dir, out)) == [
        ("Drama", 1, 1, 1, 1),
        ("War", 1, 0, 0, 0),
    ]
    assert rows(coverage.coverage_by_role(spark, data_dir, out)) == [
        ("actor", 2, 1),
        ("director", 2, 2),
    ]
    assert rows(coverage.text_length_stats(spark, data_dir, out)) == [
        ("biography", 2, 6, 2, 10, 11),
        ("synopsis", 1, 3, 3, 3, 3),
    ]
    assert rows(coverage.lineage_completeness(spark, data_dir, out)) == [(25.0, 100.0)]


def test_cleaning_audits_and_clear_undated_ends_option(spark, inputs, out):
    titles = [
        film("tt1", 2027),
        film("tt1", 2027),
        film("tt2", 2026, runtime=0),
        film("tt3", 2031, runtime=1000),
    ]
    titles += [
        {"tconst": "tt4", "start_year": 2001, "end_year": 2000},
        {"tconst": "tt5", "end_year": 1999},
    ]
    data_dir = inputs(
        title_basics=titles,
        name_basics=[("nm1", "Ada", 1950, 1940), ("nm2", "Bo", None, 1990)],
    )
    assert rows(cleaning.audit_values_nulled(spark, data_dir, out)) == [
        ("name_basics", "death_year", 2, 1, 1),
        ("title_basics", "end_year", 2, 1, 1),
        ("title_basics", "runtime_minutes", 4, 2, 2),
    ]
    assert rows(cleaning.audit_future_titles(spark, data_dir, out)) == [(2, 2031)]
    assert set(
        rows(
            cleaning.clean_titles(spark, data_dir, out, clear_undated_ends=True),
            "end_year",
        )
    ) == {(None,)}


def test_role_summaries(spark, inputs, out):
    ratings = {"t1": 9.0, "t2": 7.0, "t3": 6.0, "t4": 4.0}
    data_dir = inputs(
        title_basics=list(map(film, ratings)),
        title_ratings=[
            (tconst, rating, 100 * int(tconst[1])) for tconst, rating in ratings.items()
        ],
        title_principals=cast({"nm1": ["t1", "t2"]}) + cast({"nm1": ["t3"]}, "self"),
        title_crew=[("t1", "nm1"), ("t2", "nm1"), ("t4", "nm1", "nm2")],
        name_basics=[person("nm1")],
    )
    assert rows(
        roles.film_role_sets(spark, data_dir, out), "nconst", "tconst", "roles"
    ) == [
        *[
            ("nm1", "t1", "act+direct"),
            ("nm1", "t2", "act+direct"),
            ("nm1", "t3", "act"),
            ("nm1", "t4", "direct"),
        ],
        ("nm2", "t4", "write"),
    ]
    expected_combinations = [
        ("act", 1, 1, 6, 6, 300),
        ("act+direct", 2, 1, 8, 7, 150),
        ("direct", 1, 1, 4, 4, 400),
    ]
    assert (
        rows(roles.role_combination_ratings(spark, data_dir, out))
        == expected_combinations
    )
    assert rows(roles.talent_profile_summary(spark, data_dir, out)) == [
        ("act+direct", 1, 1, 8, 5, 3, 100)
    ]


def test_early_peak_summary_interpolates_medians(spark, inputs, out):
    careers_by_actor = {
        "debut": [(1980, 8.0)] + [(2000, 6.0)] * 14,
        "slow": [(1970, 6.0), (1971, 8.0)] + [(1995, 6.0)] * 14,
    }
    films = {
        f"{actor}{n}": film_attrs
        for actor, career in careers_by_actor.items()
        for n, film_attrs in enumerate(career)
    }
    data_dir = inputs(
        title_basics=[film(tconst, year) for tconst, (year, _) in films.items()],
        title_ratings=[(tconst, rating, 100) for tconst, (_, rating) in films.items()],
        title_principals=cast(
            {
                actor: [tconst for tconst in films if tconst.startswith(actor)]
                for actor in careers_by_actor
            }
        ),
        name_basics=list(map(person, careers_by_actor)),
    )
    assert rows(careers.early_peak_summary(spark, data_dir, out)) == [
        (15.5, 22.5, 1.5, 1)
    ]


def test_series_decline_summary_aggregates_two_series(spark, inputs, out):
    rating_overrides = {"a-1-0": 9.0, "a-3-0": 2.0, "b-2-0": 8.0, "b-3-0": 5.0}
    episodes = [
        (f"{series_id}-{season}-{n}", series_id, season, n)
        for series_id in "ab"
        for season in (1, 2, 3)
        for n in range(10)
    ]
    data_dir = inputs(
        title_basics=[film(tconst, kind="tvEpisode") for tconst, *_ in episodes]
        + [
            film("a", kind="tvSeries"),
            {"tconst": "b", "title_type": "tvSeries", "end_year": 2003},
        ],
        title_episode=episodes,
        title_ratings=[
            (tconst, rating_overrides.get(tconst, 7.0), 20) for tconst, *_ in episodes
        ],
    )
    assert rows(series.series_decline_summary(spark, data_dir, out)) == [
        (2, 1, 1, 8.5, 3.5, 5.0, 1)
    ]
