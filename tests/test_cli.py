from pathlib import Path

import pytest

from filmloom import cli
from tests.builders import film
from tests.support import read_result

DIR_ARGS = ["--data-dir", "data", "--out-dir", "out"]


def test_every_job_is_a_documented_command(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert not [name for name in cli.discover_jobs() if f"`{name}`" not in readme]


def test_command_runs_job_and_writes_results(spark, inputs, out, capsys):
    data_dir = inputs(
        title_basics=[film("tt1", 1970, genres="Western")],
        title_ratings=[("tt1", 7.0, 5)],
    )
    options = [
        "--data-dir",
        data_dir,
        "--out-dir",
        out,
        "--first-year",
        "1970",
        "--csv",
    ]
    cli.run(spark, ["top_genres_per_year", *options])
    assert "Western" in capsys.readouterr().out
    for result_name in ("top_genres_per_year", "returned/top_genres_per_year"):
        assert read_result(out, result_name)[0]["genre"] == "Western"
