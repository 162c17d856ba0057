"""The report's headline figures and derived tables, from the stored results of the other jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from filmloom.functions.numbers import percent_where
from filmloom.operators.reshape import unpivot_row, union_all
from filmloom.plans import (
    careers,
    cleaning,
    coverage,
    directors,
    duo_statistics,
    duos,
    enrichment,
    genres,
    languages,
    roles,
    runtimes,
    selection,
    series,
)
from filmloom.plans.catalog import MIN_RUNTIME
from filmloom.plans.workspace import Job, Workspace
from filmloom.sources.results import count_records

# The jobs whose stored results the figures read, and the one-row summaries whose columns are figures.
FIGURE_SOURCES = (
    genres.top_genres_vs_rest,
    careers.early_peak_actors,
    languages.multilingual_actors,
    roles.multi_role_people,
    enrichment.enrich_films,
    duos.duo_lift,
)
SUMMARIES = (
    cleaning.audit_future_titles,
    genres.top_vs_rest_wins,
    directors.one_hit_sensitivity,
    careers.early_peak_summary,
    coverage.lineage_completeness,
    duo_statistics.duo_lift_significance,
    duo_statistics.duo_lift_robustness,
)
# The further jobs whose stored results the derived tables read, and each table with its order.
TABLE_SOURCES = (
    runtimes.runtime_outliers,
    genres.top_genres_per_year,
    directors.one_hit_directors,
    series.series_decline,
    enrichment.enrich_people,
)
DERIVED_TABLES: dict[Job, tuple[str, ...]] = {
    cleaning.audit_rows_removed: ("table_name",),
    cleaning.audit_values_nulled: ("table_name", "column_name"),
    runtimes.runtime_outlier_bounds: ("genre",),
    runtimes.runtime_outlier_totals: ("rule_name",),
    runtimes.shortest_outliers: ("place",),
    genres.genre_rank_shares: ("start_year",),
    genres.top_vs_rest_by_decade: ("decade",),
    directors.one_hit_histogram: ("bin_no",),
    series.series_decline_summary: (),
    languages.actors_by_language_count: ("n_languages",),
    languages.top_language_pairs: ("place",),
    careers.early_peak_histogram: ("bin_no",),
    roles.talent_profile_summary: ("talents",),
    coverage.enrichment_scope: ("item",),
    coverage.coverage_by_decade: ("decade",),
    coverage.coverage_by_genre: ("genre",),
    coverage.coverage_by_role: ("category",),
    coverage.text_length_stats: ("text_kind",),
    duo_statistics.duo_lift_by_baseline: ("baseline_quartile",),
    duo_statistics.duo_lift_histogram: ("bin_no",),
    duo_statistics.duo_cohorts: ("decade",),
    duo_statistics.duo_extremes: ("side", "place"),
    duo_statistics.directors_with_most_duos: ("place",),
}


def _bound_diagnostics(bounds: DataFrame) -> DataFrame:
    """Genres whose lower limits lie below any feature film, so that a rule cannot flag short ones."""
    shortest = MIN_RUNTIME
    return bounds.agg(
        *(
            count_if(col("z_low") < n).alias(f"genres_z_low_under_{n}")
            for n in (shortest - 1, shortest)
        ),
        count_if(col("iqr_low") <= shortest).alias(f"genres_iqr_low_to_{shortest}"),
        count_if(col("mean_runtime") > col("median_runtime")).alias(
            "genres_mean_above_median"
        ),
    )


def _unpivot_figures(row: DataFrame, prefix: str = "") -> DataFrame:
    return unpivot_row(row, "figure", "figure_value", "double", prefix)


def report_figures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Gather the report's forty headline figures in one table. Missing results are built first."""
    ws = Workspace(spark, data_dir, out_dir)
    ws.together(*(partial(ws.result_of, job) for job in FIGURE_SOURCES))
    summaries = ws.together(*(partial(ws.run, job) for job in SUMMARIES))
    figures = [
        _unpivot_figures(row, prefix=f"{job.__name__}.")
        for job, row in zip(SUMMARIES, summaries)
    ]

    with_english = percent_where(languages.works_in_english()).alias(
        "multilingual_pct_with_english"
    )
    with_both = count_if(col("n_single_role_movies") > 0).alias("people_with_both")
    figures += [
        _unpivot_figures(_bound_diagnostics(ws.run(runtimes.runtime_outlier_bounds))),
        _unpivot_figures(ws.result_of(languages.multilingual_actors).agg(with_english)),
        _unpivot_figures(ws.result_of(roles.multi_role_people).agg(with_both)),
    ]
    return ws.deliver("report_figures", union_all(figures), ["figure"])


def report_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the report's derived tables under ``results/report`` and count the records of each."""
    ws = Workspace(spark, data_dir, out_dir)
    cleaning.ensure_clean_tables(ws)
    ws.result_of(selection.select_films)
    ws.together(*(partial(ws.result_of, job) for job in FIGURE_SOURCES + TABLE_SOURCES))

    def publish(job: Job) -> str:
        table = ws.run(job)
        name = f"report/{job.__name__}"
        ws.publish(
            name,
            table,
            DERIVED_TABLES[job],
            {c: 3 for c, data_type in table.dtypes if data_type == "double"},
        )
        return ws.result_folder(name)

    return count_records(
        spark, ws.together(*(partial(publish, job) for job in DERIVED_TABLES))
    )
