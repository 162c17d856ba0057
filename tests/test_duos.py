from itertools import groupby

import numpy as np
import pytest

from filmloom.operators import pairs
from filmloom.plans import duo_statistics, duos
from filmloom.plans.effects import person_rating_effects
from filmloom.plans.workspace import Workspace
from tests.builders import cast, film, person
from tests.support import (
    read_result,
    records,
    rows,
    sample_dir,
    run_reference_sql,
    written_tables,
)


def make_duo_inputs(inputs, joint_ratings, director_only_ratings, actor_only_ratings):
    """Write input tables for one director-actor duo from the ratings of their joint and separate films."""
    groups = {"j": joint_ratings, "d": director_only_ratings, "a": actor_only_ratings}
    ratings = {
        f"{prefix}{n}": rating
        for prefix, group in groups.items()
        for n, rating in enumerate(group)
    }
    return inputs(
        title_basics=[film(tconst, 1990 + int(tconst[1:])) for tconst in ratings],
        title_ratings=[(tconst, rating, 1000) for tconst, rating in ratings.items()],
        title_crew=[(tconst, "dir") for tconst in ratings if tconst[0] != "a"],
        title_principals=cast(
            {
                "act": [t for t in ratings if t[0] != "d"],
                "dir": [t for t in ratings if t[0] == "j"],
            }
        ),
        name_basics=[person("act"), person("dir")],
    )


def test_lift_weights_both_partners_equally(spark, inputs, out):
    data_dir = make_duo_inputs(inputs, [8.0] * 3, [5.0] * 2, [7.0] * 6)
    lift_df = duos.duo_lift(spark, data_dir, out)
    assert rows(lift_df) == [
        ("dir", "act", "Name dir", "Name act", 3, 1990, 1992, 8.0, 5.0, 7.0, 6.0, 2.0)
    ]
    assert read_result(out, "duo_lift")[0]["lift"] == "2.00"
    assert read_result(out, "duo_lift_by_size")[0]["films_together"] == "3"
    (significance,) = records(
        duo_statistics.duo_lift_significance(spark, data_dir, out)
    )
    assert (
        significance["mean_lift"],
        significance["ci_low"],
        significance["sign_z"],
    ) == (2.0, None, 1.0)
    assert rows(duo_statistics.duo_lift_robustness(spark, data_dir, out)) == [
        (100.0, 0.0, 100.0, None, None)
    ]
    assert (
        rows(
            duo_statistics.duo_lift_clustered(spark, data_dir, out),
            "n_clusters",
            "std_error",
        )
        == [(1, None)] * 2
    )
    assert duos.duo_lift(spark, data_dir, out, min_films=4).count() == 0


def test_lift_is_exactly_zero_when_joint_mean_equals_baseline(spark, inputs, out):
    data_dir = make_duo_inputs(
        inputs, [6.1, 6.2, 6.3], [6.1, 6.1, 6.2], [6.2, 6.3, 6.3]
    )
    assert rows(duos.duo_lift(spark, data_dir, out), "lift") == [(0.0,)]
    assert rows(
        duo_statistics.duo_lift_histogram(spark, data_dir, out).filter("n_duos > 0"),
        "bin_no",
    ) == [(4,)]
    assert rows(
        duo_statistics.duo_lift_significance(spark, data_dir, out), "n_zero", "sign_z"
    ) == [(1, None)]


def test_members_are_deduplicated_and_clustered_by_film(spark, inputs):
    titles = [f"t{n}" for n in range(20)]
    data_dir = inputs(
        title_basics=[film(tconst, 1990) for tconst in titles],
        title_ratings=[(tconst, 7.0, 1000) for tconst in titles],
        title_principals=2 * cast({f"act{n}": titles for n in range(10)}),
    )
    items = [
        row.item
        for row in duos._career_members(
            Workspace(spark, data_dir).catalog, 1000
        ).collect()
    ]
    assert sorted((item, len(list(run))) for item, run in groupby(items)) == [
        (tconst, 10) for tconst in sorted(titles)
    ]


def test_lift_requires_two_separate_films_per_partner(spark, inputs):
    assert (
        duos.duo_lift(
            spark, make_duo_inputs(inputs, [8.0] * 3, [5.0], [7.0] * 6)
        ).count()
        == 0
    )


def test_ineligible_people_are_prefiltered_and_duos_are_materialized_once(
    large_scale, inputs, out
):
    with written_tables(large_scale) as written_dfs:
        duos.duo_lift(
            large_scale, make_duo_inputs(inputs, [8.0] * 3, [5.0] * 2, [7.0]), out
        )
    assert [
        set(rows(df, "member", "is_left"))
        for df in written_dfs
        if {"item", "total"} <= set(df.columns)
    ] == [{("dir", True)}]
    materialized_and_published_dfs = [
        df for df in written_dfs if {"left", "director"} & set(df.columns)
    ]
    assert len(materialized_and_published_dfs) == 2


def test_prefiltering_preserves_results_and_duos_are_materialized_once(
    spark, out, monkeypatch
):
    data_dir = sample_dir("sf0.01")
    expected = sorted(rows(duos.duo_lift(spark, data_dir)))
    monkeypatch.setattr(pairs, "is_small", lambda totals: False)
    with written_tables(spark) as written_dfs:
        assert (
            expected and sorted(rows(duos.duo_lift(spark, data_dir, out))) == expected
        )
    assert not [df for df in written_dfs if {"item", "total"} <= set(df.columns)]
    assert (
        len([df for df in written_dfs if {"left", "director"} & set(df.columns)]) == 2
    )


def test_effect_pools_separate_films_within_stratum(spark, inputs, out):
    films = {
        "t1": (1995, "Drama", 8.0),
        "t2": (1999, "Drama,Comedy", 8.0),
        "t3": (1997, "Drama", 6.0),
    }
    films |= {"t4": (1998, "Comedy", 5.0), "t5": (2000, "War", 1.0)}
    data_dir = inputs(
        title_basics=[
            film(t, year, runtime=None, genres=genres)
            for t, (year, genres, _) in films.items()
        ],
        title_ratings=[(t, rating, 1000) for t, (*_, rating) in films.items()],
        title_principals=cast({"self": ["t1", "t2", "t4", "t5"]})
        + cast({"self": ["t1", "t2", "t3"]}, "director"),
        name_basics=[person("self")],
    )
    assert rows(duos.duo_effect_by_decade(spark, data_dir, out)) == [
        (1990, 1, 2.5, 2.5, 1.0, 2.0)
    ]
    assert read_result(out, "duo_effect_by_decade")[0]["mean_effect"] == "2.500"
    assert duos.duo_effect_by_decade(spark, data_dir, out, min_apart=3).count() == 0
    by_genre_df = duos.duo_effect_by_genre(
        spark, data_dir, out, min_joint=1, min_apart=1
    )
    assert rows(by_genre_df, "genre", "mean_effect") == [
        ("Comedy", 3.0),
        ("Drama", 2.0),
    ]


def test_rating_effects_loss_is_within_one_percent_of_ridge_optimum(spark):
    data_dir = sample_dir("sf0.001")
    observations = records(run_reference_sql(data_dir, "rating_observations"))
    fit = records(person_rating_effects(spark, data_dir))
    design = np.array(
        [
            [obs[row["factor"]] == row["factor_level"] for row in fit]
            for obs in observations
        ],
        float,
    )
    assert set(design.sum(axis=1)) == {3.0}
    assert (
        list(design.sum(axis=0)) == [row["n_observations"] for row in fit]
        and design.sum(axis=0).min() > 0
    )

    ratings = np.array([obs["rating"] for obs in observations])
    centred = ratings - ratings.mean()

    def ridge_loss(effects):
        return ((centred - design @ effects) ** 2).sum() + (effects**2).sum()

    optimal_effects = np.linalg.solve(
        design.T @ design + np.eye(len(fit)), design.T @ centred
    )
    assert ridge_loss(np.array([row["effect"] for row in fit])) == pytest.approx(
        ridge_loss(optimal_effects), rel=0.01
    )
