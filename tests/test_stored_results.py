"""Verify that stored results are reused only while their upstream dependencies are unchanged."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from filmloom.plans import cleaning, coverage, enrichment, genres, selection
from filmloom.plans.workspace import Workspace
from tests.builders import cast, film, person
from tests.support import rows

TWO_FILMS = {
    "title_basics": [film("tt1"), film("tt2")],
    "title_ratings": [("tt1", 8.0, 200_000), ("tt2", 8.0, 20_000)],
    "title_principals": cast({f"nm{n}": [f"tt{1 + n % 2}"] for n in range(6)}),
    "name_basics": [person(f"nm{n}") for n in range(6)],
}


@pytest.mark.parametrize("per_film", [3, 2])
def test_expanded_film_selection_rebuilds_people_with_stored_options(
    spark, inputs, out, per_film
):
    data_dir = inputs(**TWO_FILMS)
    selection.select_films(spark, data_dir, out, per_group=1)
    selection.select_people(spark, data_dir, out, per_film=per_film)
    assert enrichment.enrich_people(spark, data_dir, out).count() == per_film
    selection.select_films(spark, data_dir, out)
    assert rows(coverage.coverage_by_role(spark, data_dir, out)) == [
        ("actor", 2 * per_film, 0)
    ]
    part_files = sorted(Path(out, "tables").rglob("part-*"))
    scope = dict(rows(coverage.enrichment_scope(spark, data_dir, out)))
    assert (
        scope["film x person rows"],
        scope["films with fewer than 3 principals"],
    ) == (2 * per_film, 2 * (per_film < 3))
    assert sorted(Path(out, "tables").rglob("part-*")) == part_files


def test_changed_input_invalidates_clean_layer_and_results(spark, inputs, out):
    data_dir = inputs(**TWO_FILMS)
    cleaning.clean_titles(spark, data_dir, out)
    genres.top_genres_per_year(spark, data_dir, out)
    cleaning.clean_titles(spark, data_dir, out)
    assert Workspace(spark, data_dir, out).is_stored("top_genres_per_year")
    inputs(**TWO_FILMS | {"title_basics": [film("tt1", genres="Western")]})
    assert rows(genres.top_genre_frequency(spark, data_dir, out), "genre") == [
        ("Western",)
    ]


def test_scratch_dir_is_resolved_lazily():
    mock_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    workspace = Workspace(mock_session, "data")
    assert not workspace.is_stored("select_films")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.path("results")
