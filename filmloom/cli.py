"""Command-line interface: ``python -m filmloom JOB --data-dir DIR --out-dir DIR [options]``.

Each job is exposed as a subcommand, with its keyword parameters as options.
"""

import argparse
import inspect
import types
import typing
from collections.abc import Sequence

from filmloom.plans import (
    careers,
    claims,
    cleaning,
    coverage,
    directors,
    duo_statistics,
    duos,
    effects,
    enrichment,
    exports,
    genres,
    ingestion,
    languages,
    linking,
    merging,
    pages,
    pipeline,
    report,
    roles,
    runtimes,
    selection,
    series,
    validation,
)
from filmloom.plans.workspace import Job, Workspace
from filmloom.session import build_session
from filmloom.sources.scratch import clear_scratch
from filmloom.streaming import feed_health, jobs, live, match_audit, staleness, upsert

PREPARATION_MODULES = (ingestion, validation, cleaning, merging, exports)
ANALYSIS_MODULES = (
    runtimes,
    genres,
    directors,
    series,
    claims,
    languages,
    careers,
    roles,
)
COLLABORATION_MODULES = (duos, duo_statistics, effects)
ENRICHMENT_MODULES = (selection, pages, linking, enrichment, coverage)
REPORTING_MODULES = (report, pipeline)
STREAMING_MODULES = (jobs, live, upsert, staleness, feed_health, match_audit)
JOB_MODULES = (
    PREPARATION_MODULES
    + ANALYSIS_MODULES
    + COLLABORATION_MODULES
    + ENRICHMENT_MODULES
    + REPORTING_MODULES
    + STREAMING_MODULES
)
JOB_PARAMETERS = ["spark", "data_dir", "out_dir"]


def discover_jobs() -> dict[str, Job]:
    """Return the functions defined in the job modules that match the job signature, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:3] == JOB_PARAMETERS
    }


class _ListOrAll(argparse.Action):
    """Action for list options that stores None, disabling the filter, when no values are passed."""

    def __call__(self, parser, namespace, values, option_string=None):
        setattr(namespace, self.dest, values or None)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if typing.get_origin(param_type) in (typing.Union, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif typing.get_origin(param_type) is Sequence:
        kwargs |= {
            "action": _ListOrAll,
            "nargs": "*",
            "type": typing.get_args(param_type)[0],
        }
        kwargs["help"] += "; without values: all"
    else:
        kwargs["type"] = param_type
    subparser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="filmloom", description="Film catalogue analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder with the input tables or dumps"
        )
        subparser.add_argument(
            "--out-dir",
            required=True,
            help="folder for tables, results, caches and checkpoints",
        )
        subparser.add_argument(
            "--csv",
            action="store_true",
            help="publish the returned rows in results/returned",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="print the first N returned rows",
        )
        for parameter in list(inspect.signature(job).parameters.values())[
            len(JOB_PARAMETERS) :
        ]:
            _add_option(subparser, parameter)
    return parser


def run(spark, argv: Sequence[str] | None = None) -> None:
    """Run a subcommand on an existing SparkSession."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    as_csv = options.pop("csv")
    show_rows = options.pop("show")
    result_df = discover_jobs()[job_name](spark, **options)
    if result_df is not None and as_csv:
        Workspace(spark, options["data_dir"], options["out_dir"]).publish(
            f"returned/{job_name}", result_df
        )
    if result_df is not None and show_rows:
        result_df.show(show_rows, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in a dedicated SparkSession, then clear scratch data and stop the session."""
    job_name = build_parser().parse_args(argv).job
    spark = build_session(f"filmloom {job_name}")
    try:
        run(spark, argv)
    finally:
        clear_scratch(spark)
        spark.stop()
