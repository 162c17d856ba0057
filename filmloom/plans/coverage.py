"""Coverage and completeness reports for the film and person enrichment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    percentile,
    when,
)

from filmloom.functions.numbers import decade, percent
from filmloom.functions.text import word_count
from filmloom.operators.reshape import unpivot_row, union_all
from filmloom.plans.enrichment import (
    NO_ARTICLE,
    NO_PLOT,
    NOT_LOOKED_UP,
    PREVIEW_YEAR,
    count_by_status,
    distinct_people_by_status,
    enrich_films,
    enrich_people,
    load_or_build_enriched,
    preview_synopses,
)
from filmloom.plans.selection import (
    FILMS_PER_GROUP,
    PEOPLE_PER_FILM,
    select_films,
    select_people,
)
from filmloom.plans.workspace import Workspace

FILM_OUTCOMES = {
    "n_ok": None,
    "n_no_article": NO_ARTICLE,
    "n_no_plot": NO_PLOT,
    "n_not_looked_up": NOT_LOOKED_UP,
}


def _has_text() -> Column:
    """Flag rows with text. Each row has either text or a note, so checking ``note`` avoids reading the text column."""
    return col("note").isNull().alias("has_text")


def _coverage(
    df: DataFrame, group_col: str, id_col: str, total: str, covered: str
) -> DataFrame:
    """Count distinct entities and those with text per ``group_col``, aliased as ``total`` and ``covered``."""
    entities = df.select(group_col, id_col, _has_text()).distinct()
    return entities.groupBy(group_col).agg(
        count("*").alias(total), count_if("has_text").alias(covered)
    )


def enrichment_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count film rows and distinct people by enrichment status."""
    films, people = load_or_build_enriched(Workspace(spark, data_dir, out_dir))
    counts = {
        "film": count_by_status(films),
        "person": distinct_people_by_status(people),
    }
    return union_all(
        df.select(lit(kind).alias("kind"), "*") for kind, df in counts.items()
    )


def enrichment_preview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = PREVIEW_YEAR,
) -> DataFrame:
    """Return the first 300 characters of the synopsis of each genre's most-voted film in ``year``."""
    return preview_synopses(
        Workspace(spark, data_dir, out_dir).result_of(enrich_films), year
    )


def enrichment_scope(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the selection size and the number of genre-year groups and casts below their target size."""
    ws = Workspace(spark, data_dir, out_dir)
    films = ws.result_of(select_films)
    people = ws.result_of(select_people)
    group_sizes = films.groupBy("start_year", "genre").count()
    cast_sizes = (
        films.select("tconst")
        .distinct()
        .join(people.groupBy("tconst").count(), "tconst", "left")
    )
    summaries = [
        group_sizes.agg(
            count_distinct("genre").alias("genres"),
            count("*").alias("genre-year groups"),
            count_if(col("count") < FILMS_PER_GROUP).alias(
                f"groups with fewer than {FILMS_PER_GROUP} films"
            ),
            coalesce(F.sum("count"), lit(0)).alias("film x genre rows"),
        ),
        cast_sizes.fillna(0, "count").agg(
            count("*").alias("distinct films"),
            count_if(col("count") < PEOPLE_PER_FILM).alias(
                f"films with fewer than {PEOPLE_PER_FILM} principals"
            ),
        ),
        people.agg(
            count("*").alias("film x person rows"),
            count_distinct("nconst").alias("distinct people"),
        ),
    ]
    return union_all(unpivot_row(summary, "item", "n", "long") for summary in summaries)


def coverage_by_decade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report synopsis and biography coverage by decade for the selected films and their credited people."""
    films, people = load_or_build_enriched(Workspace(spark, data_dir, out_dir))
    films = films.withColumn("decade", decade("start_year"))
    people_with_decade = people.join(
        films.select("tconst", "decade").distinct(), "tconst"
    )
    return (
        _coverage(films, "decade", "tconst", "n_films", "with_synopsis")
        .join(
            _coverage(
                people_with_decade, "decade", "nconst", "n_people", "with_biography"
            ),
            "decade",
            "left",
        )
        .fillna(0, ["n_people", "with_biography"])
    )


def coverage_by_genre(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate the selected films by genre and enrichment status."""
    counts = [
        count_if(col("note").eqNullSafe(note)).alias(name)
        for name, note in FILM_OUTCOMES.items()
    ]
    return (
        Workspace(spark, data_dir, out_dir)
        .result_of(enrich_films)
        .groupBy("genre")
        .agg(*counts)
    )


def coverage_by_role(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report biography coverage by credit category for the selected people."""
    people = (
        Workspace(spark, data_dir, out_dir)
        .result_of(enrich_people)
        .filter(col("category").isNotNull())
    )
    return _coverage(people, "category", "nconst", "n_people", "with_biography")


def _length_statistics(df: DataFrame, id_col: str, text: str) -> DataFrame:
    lengths = (
        df.filter(col(text).isNotNull())
        .select(id_col, word_count(text).alias("words"))
        .distinct()
    )
    # Exact percentiles use little memory here: percentile keeps one counter per distinct length,
    # and k distinct lengths require at least about k^2/2 words of input.
    quantiles = percentile("words", [0.5, 0.1, 0.9])
    return lengths.agg(
        lit(text).alias("text_kind"),
        count("*").alias("n_texts"),
        *(
            get(quantiles, i).alias(f"{name}_words")
            for i, name in enumerate(("median", "p10", "p90"))
        ),
        F.max("words").cast("long").alias("max_words"),
    )


def text_length_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute word count statistics for synopses and biographies, counting each film and person once."""
    films, people = load_or_build_enriched(Workspace(spark, data_dir, out_dir))
    synopsis_stats = _length_statistics(films, "tconst", "synopsis")
    return synopsis_stats.unionByName(_length_statistics(people, "nconst", "biography"))


def lineage_completeness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the percentages of selected films with a synopsis and of ``NO_PLOT`` rows with a source URL."""
    films = Workspace(spark, data_dir, out_dir).result_of(enrich_films)
    with_synopsis = count_distinct(when(col("note").isNull(), col("tconst")))
    no_plot = col("note") == NO_PLOT
    no_plot_with_url = count_if(no_plot & col("source_url").isNotNull())
    return films.agg(
        percent(with_synopsis, count_distinct("tconst")).alias(
            "pct_films_with_synopsis"
        ),
        percent(no_plot_with_url, count_if(no_plot)).alias("pct_no_plot_with_url"),
    )
