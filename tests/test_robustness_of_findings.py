"""Test the robustness analysis jobs against manually calculated results."""

import pytest

from filmloom.plans.duos import duo_before_after
from filmloom.plans.genres import genre_leader_sensitivity
from tests.builders import cast, film, person
from tests.support import rows


def test_before_and_after_periods_exclude_first_collaboration_year_and_joint_films(
    any_scale, inputs
):
    joint_films = {"j1": (2000, 7.0), "j2": (2000, 8.0), "j3": (2005, 9.0)}
    director_films = {
        "d1": (1990, 6.1),
        "d2": (1995, 6.3),
        "d3": (2000, 1.0),
        "d4": (2005, 6.2),
    }
    actor_films = {"a1": (2000, 2.0), "a2": (2010, 5.0)}
    films = joint_films | director_films | actor_films
    data_dir = inputs(
        title_basics=[film(tconst, year) for tconst, (year, _) in films.items()],
        title_ratings=[(tconst, rating, 1000) for tconst, (_, rating) in films.items()],
        title_crew=[(tconst, "nm1") for tconst in joint_films | director_films],
        title_principals=cast({"nm2": [*joint_films, *actor_films], "nm1": ["a2"]}),
        name_basics=[person("nm1"), person("nm2")],
    )
    assert rows(duo_before_after(any_scale, data_dir)) == [
        ("nm1", "nm2", "actor", 2000, 8.0, 0, None, 1, 5.0, None, None),
        ("nm1", "nm2", "director", 2000, 8.0, 2, 6.2, 1, 6.2, 1.8, 0.0),
    ]


def test_top_genres_change_with_runtime_threshold(spark, inputs):
    films = [
        (2000, 40, "Short", 9.0, 600),
        (2000, 80, "Drama,War", 7.0, 100),
        (2000, 81, "War", 7.0, 200),
    ]
    films += [(2001, 30, "Short", 5.0, 0), (2002, 90, " ", 5.0, 10)]
    data_dir = inputs(
        title_basics=[film(f"tt{n}", *fields[:3]) for n, fields in enumerate(films)],
        title_ratings=[(f"tt{n}", *fields[3:]) for n, fields in enumerate(films)],
    )
    assert rows(
        genre_leader_sensitivity(
            spark, data_dir, min_runtimes=[0, 50, 80, 900], leaders=[1, 2]
        )
    ) == [
        (0, 1, 4, 2, 0, 60.0, 1),
        (0, 2, 4, 2, 0, 90.0, 1),
        (50, 1, 2, 1, 1, 75.0, 0),
        (50, 2, 2, 1, 1, 100.0, 0),
        (80, 1, 1, 1, 1, 100.0, 0),
        (80, 2, 1, 1, 0, 100.0, 0),
        (900, 1, 0, 0, 0, None, 0),
        (900, 2, 0, 0, 0, None, 0),
    ]
    with pytest.raises(ValueError, match="at least one"):
        genre_leader_sensitivity(spark, data_dir, leaders=[])
