"""Running many jobs at once: all questions, or every batch stage from the raw tables to the report."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filmloom.plans.careers import early_peak_actors
from filmloom.plans.claims import language_table
from filmloom.plans.cleaning import clean_catalog, ensure_clean_tables
from filmloom.plans.directors import one_hit_directors
from filmloom.plans.duos import duo_effect_by_decade, duo_effect_by_genre, duo_lift
from filmloom.plans.enrichment import collect_article_texts, enrich_films, enrich_people
from filmloom.plans.genres import top_genres_per_year, top_genres_vs_rest
from filmloom.plans.languages import multilingual_actors
from filmloom.plans.linking import link_entities_by_name
from filmloom.plans.report import report_figures
from filmloom.plans.roles import multi_role_people
from filmloom.plans.runtimes import runtime_outliers
from filmloom.plans.selection import entity_dictionary, select_films, select_people
from filmloom.plans.series import series_decline
from filmloom.plans.validation import quality_report
from filmloom.plans.workspace import Job, Workspace
from filmloom.sources.results import count_records
from filmloom.sources.tables import LANGUAGE_CLAIMS

# Each question's job, and the results that it publishes besides the one under its own name.
QUESTIONS: dict[Job, tuple[str, ...]] = {
    runtime_outliers: ("genre_runtime_stats", "runtime_outlier_counts"),
    top_genres_per_year: (),
    top_genres_vs_rest: ("top_genre_frequency", "top_vs_rest_summary"),
    one_hit_directors: (),
    series_decline: (),
    multilingual_actors: (
        "multilingual_actors_3plus",
        "language_coverage",
        "films_per_language",
    ),
    early_peak_actors: (),
    multi_role_people: ("role_combination_ratings", "talent_profile_summary"),
}


def run_all_questions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Answer the eight questions, or ``only`` those named, and count the records of each result file.

    The cleaned tables and the language table are stored first if they are missing, so that the
    questions share one cleaning.
    """
    by_name = {job.__name__: job for job in QUESTIONS}
    if unknown := set(only or ()) - set(by_name):
        raise ValueError(
            f"unknown questions {sorted(unknown)}; choose from {', '.join(by_name)}"
        )
    chosen = [job for name, job in by_name.items() if not only or name in only]
    ws = Workspace(spark, data_dir, out_dir)
    ensure_clean_tables(ws)
    if multilingual_actors in chosen and ws.has_source(LANGUAGE_CLAIMS):
        ws.result_of(language_table)
    ws.together(*(partial(ws.run, job) for job in chosen))
    return count_records(
        spark,
        [
            ws.result_folder(name)
            for job in chosen
            for name in (job.__name__, *QUESTIONS[job])
        ],
    )


# The stages in their documented order. Each reads only what earlier ones stored.
STAGES = (
    quality_report,
    clean_catalog,
    language_table,
    run_all_questions,
    link_entities_by_name,
    select_films,
    select_people,
    collect_article_texts,
    enrich_films,
    enrich_people,
    entity_dictionary,
    duo_lift,
    duo_effect_by_decade,
    duo_effect_by_genre,
    report_figures,
)
# Once the clean layer is stored, these runs of stages do not depend on each other.
INDEPENDENT_RUNS = (
    (language_table, run_all_questions),
    (link_entities_by_name, entity_dictionary),
    (select_films, select_people, collect_article_texts, enrich_films, enrich_people),
    (duo_lift, duo_effect_by_decade, duo_effect_by_genre),
)


def full_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every batch stage with its defaults, and count the rows that each returns.

    A rerun, also after a stop, replaces tables and results and keeps the lookup caches.
    """
    ws = Workspace(spark, data_dir, out_dir)
    rows: dict[Job, int] = {}

    def run(*stages: Job) -> None:
        for stage in stages:
            rows[stage] = ws.run(stage).count()

    ws.together(partial(run, quality_report), partial(run, clean_catalog))
    ws.together(*(partial(run, *stages) for stages in INDEPENDENT_RUNS))
    run(report_figures)
    log = [
        (stage.__name__, number, rows[stage])
        for number, stage in enumerate(STAGES, start=1)
    ]
    return spark.createDataFrame(log, "stage string, stage_no int, n_rows bigint")
