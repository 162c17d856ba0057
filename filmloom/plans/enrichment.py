"""Enrich the selected films and people with synopses, biographies, source lineage and notes on missing text."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, desc, lit, substring, when

from filmloom.functions.pages import introduction, section
from filmloom.functions.text import clean_text
from filmloom.operators.joins import materialize_and_join, lookup_join
from filmloom.operators.reshape import union_all
from filmloom.plans.pages import look_up_entity_articles, resolve_article_pages
from filmloom.plans.selection import select_films, select_people
from filmloom.plans.workspace import Job, Workspace
from filmloom.sources.scratch import materialize
from filmloom.sources.sizes import with_join_hint
from filmloom.sources.tables import ARTICLE_LINKS, PAGES, PEOPLE

# Reasons a film or person has no text.
NOT_LOOKED_UP = "not looked up yet"
NO_ARTICLE = "no English Wikipedia article"
NO_PLOT = "article found but no Plot section"
NO_TEXT = "article found but no usable text"
ARTICLE_SCHEMA = "entity_id string, article string"
TEXT_SCHEMA = "article string, page_text string, source_url string, retrieved_at string"
PERSON_DETAIL_COLUMNS = ("primary_name", "birth_year", "death_year")
PREVIEW_YEAR = 2010
PREVIEW_CHARACTERS = 300


@dataclass(frozen=True)
class EnrichmentSpec:
    """Configuration for enriching one entity type, including its selection job, text extractor and output column."""

    kind: str
    selection: Job
    id_column: str
    extract: Callable[[str], Column]
    text_column: str
    no_text_note: str


SYNOPSES = EnrichmentSpec("film", select_films, "tconst", section, "synopsis", NO_PLOT)
BIOGRAPHIES = EnrichmentSpec(
    "person", select_people, "nconst", introduction, "biography", NO_TEXT
)


def look_up_texts(
    resolved_articles: DataFrame, pages: DataFrame, extract: Callable[[str], Column]
) -> DataFrame:
    """Return one ``TEXT_SCHEMA`` record per output row of ``resolve_article_pages``.

    ``page_text`` and ``retrieved_at`` are null if the article name does not resolve to a page.
    Names are resolved without reading any text, so only the bodies of matched pages are parsed.
    """
    # Size estimates assume short strings, so make sure the page bodies are never the build side of the join.
    bodies = pages.select("fetch_id", "body", "retrieved_at")
    matched = bodies.join(with_join_hint(resolved_articles), "fetch_id").withColumn(
        "page_text", extract("body")
    )
    records = union_all([matched, resolved_articles.filter(col("fetch_id").isNull())])
    return records.select("article", "page_text", "source_url", "retrieved_at")


def collect_articles(
    ws: Workspace, subject: EnrichmentSpec, selection: DataFrame
) -> DataFrame:
    """Look up and cache the article for each ID in ``selection``.

    IDs with no lookup result yet are not cached, so they are retried after more results have been ingested.
    """
    ids = selection.select(col(subject.id_column).alias("entity_id")).distinct()
    return ws.cache(f"{subject.kind}_articles", ARTICLE_SCHEMA, ["entity_id"]).fill(
        ids, lambda missing: look_up_entity_articles(missing, ws.source(ARTICLE_LINKS))
    )


def collect_texts(
    ws: Workspace, articles: Mapping[EnrichmentSpec, DataFrame]
) -> list[DataFrame]:
    """Look up and cache the article texts for each spec. On a cache miss, all names are resolved in one batch."""
    name_dfs = [
        df.select("article").filter(col("article").isNotNull()).distinct()
        for df in articles.values()
    ]
    resolve_pages = cache(
        lambda: resolve_article_pages(union_all(name_dfs).distinct(), ws.source(PAGES))
    )

    def fill_cache(subject: EnrichmentSpec, article_names: DataFrame) -> DataFrame:
        def look_up_missing(missing: DataFrame) -> DataFrame:
            return look_up_texts(
                resolve_pages().join(missing, "article", "left_semi"),
                ws.source(PAGES),
                subject.extract,
            )

        return ws.cache(f"{subject.kind}_texts", TEXT_SCHEMA, ["article"]).fill(
            article_names, look_up_missing
        )

    return list(map(fill_cache, articles, name_dfs))


def collect_article_texts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Collect plots for the selected films and article introductions for their people, resuming from the cache."""
    ws = Workspace(spark, data_dir, out_dir)
    specs = (SYNOPSES, BIOGRAPHIES)
    articles = ws.together(
        *(
            partial(collect_articles, ws, spec, ws.result_of(spec.selection))
            for spec in specs
        )
    )
    texts = collect_texts(ws, dict(zip(specs, articles)))
    return union_all(
        df.select(lit(spec.kind).alias("kind"), "*") for spec, df in zip(specs, texts)
    )


def _with_texts(
    ws: Workspace, subject: EnrichmentSpec, selection: DataFrame
) -> DataFrame:
    """Add cleaned text and its lineage to the materialized ``selection``, with a ``note`` explaining missing text."""
    articles = collect_articles(ws, subject, selection)
    (texts,) = collect_texts(ws, {subject: articles})
    lookup_results = articles.select(
        col("entity_id").alias(subject.id_column),
        "article",
        lit(True).alias("answered"),
    )
    texts = texts.withColumn(subject.text_column, clean_text("page_text")).drop(
        "page_text"
    )
    joined = materialize_and_join(
        lookup_join(selection, lookup_results, subject.id_column, "left"),
        texts,
        "article",
        "left",
    )
    note = (
        when(col("answered").isNull(), NOT_LOOKED_UP)
        .when(col("article").isNull(), NO_ARTICLE)
        .when(col(subject.text_column).isNull(), subject.no_text_note)
    )
    return joined.select(
        *selection.columns,
        subject.text_column,
        "source_url",
        "retrieved_at",
        note.alias("note"),
    )


def count_by_status(df: DataFrame) -> DataFrame:
    """Count enriched rows by ``note``, reporting null notes as ``ok``."""
    return df.groupBy(coalesce("note", lit("ok")).alias("status")).agg(
        count("*").alias("n")
    )


def distinct_people_by_status(people: DataFrame) -> DataFrame:
    """Count people by status, deduplicating those selected for multiple films."""
    return count_by_status(people.select("nconst", "note").distinct())


def preview_synopses(films: DataFrame, year: int = PREVIEW_YEAR) -> DataFrame:
    """Return a truncated synopsis for the most-voted film of each genre in ``year``."""
    excerpt = substring("synopsis", 1, PREVIEW_CHARACTERS).alias("synopsis_start")
    top_films = films.filter((col("start_year") == year) & (col("film_rank") == 1))
    return top_films.select(
        "genre", "start_year", "primary_title", excerpt, "source_url", "note"
    )


def enrich_films(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the selected films with a cleaned synopsis and its source, or a note explaining why it is missing.

    Also publishes the counts per status and a preview.
    """
    ws = Workspace(spark, data_dir, out_dir)
    films = ws.store(
        "enrich_films", _with_texts(ws, SYNOPSES, ws.result_of(select_films))
    )
    ws.together(
        lambda: ws.publish(
            "film_coverage", count_by_status(films), [desc("n"), "status"]
        ),
        lambda: ws.publish("enrichment_preview", preview_synopses(films), ["genre"]),
    )
    return films


def enrich_people(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the selected people with their name, birth and death years, and a cleaned biography.

    A note explains each missing biography. Also publishes the count of distinct people per status.
    """
    ws = Workspace(spark, data_dir, out_dir)
    selection = ws.result_of(select_people)
    person_details = ws.catalog.unique(PEOPLE).select("nconst", *PERSON_DETAIL_COLUMNS)
    joined = lookup_join(selection, person_details, "nconst", "left").select(
        *selection.columns, *PERSON_DETAIL_COLUMNS
    )
    people = ws.store(
        "enrich_people", _with_texts(ws, BIOGRAPHIES, materialize(joined, "people"))
    )
    ws.publish(
        "people_coverage", distinct_people_by_status(people), [desc("n"), "status"]
    )
    return people


def load_or_build_enriched(ws: Workspace) -> list[DataFrame]:
    """Load the enriched films and people, first building any dataset that is missing."""
    ws.result_of(select_films)
    return ws.together(
        lambda: ws.result_of(enrich_films), lambda: ws.result_of(enrich_people)
    )
