"""Link titles and people to pages by matching candidate page titles built from their names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    posexplode,
    struct,
    substring,
    when,
)

from filmloom.functions.text import contains_any
from filmloom.operators.joins import lookup_join
from filmloom.operators.ranking import latest_per_key
from filmloom.plans.pages import resolve_articles
from filmloom.plans.selection import (
    TOP_PEOPLE,
    TOP_TITLES,
    popular_entities,
    top_entities,
)
from filmloom.plans.workspace import Workspace
from filmloom.sources.caches import lookup_timestamp
from filmloom.sources.scratch import materialize
from filmloom.sources.tables import PAGES

# Suffixes appended to the entity name to build candidate page titles, in priority order.
NAME_SUFFIXES = {
    "title": (" (YEAR film)", " (film)", " (YEAR TV series)", " (TV series)", ""),
    "person": ("", " (actor)", " (director)", " (actress)"),
}
# Keywords indicating that a page matches the entity kind.
KIND_HINTS = {
    "title": ("film", "series", "television", "movie", "sitcom", "drama"),
    "person": (
        "actor",
        "actress",
        "director",
        "filmmaker",
        "producer",
        "screenwriter",
        "comedian",
        "singer",
        "born",
    ),
}
# Keywords are matched only in the description and the start of the summary, which state the page's subject.
INTRO_CHARACTERS = 300
LINK_SCHEMA = (
    "entity_id string, kind string, entity_name string, status string, page_title string, description string, "
    "summary string, source_url string, revision string, edited_at string, fetched_at string"
)


def _candidate_titles() -> Column:
    """Build an entity's array of candidate page titles. A candidate is null if it needs a year that is missing."""

    def build_title(suffix: str) -> Column:
        before, year, after = suffix.partition("YEAR")
        return concat(
            "entity_name",
            lit(before),
            col("start_year") if year else lit(""),
            lit(after),
        )

    return coalesce(
        *(
            when(col("kind") == kind, array(*map(build_title, suffixes)))
            for kind, suffixes in NAME_SUFFIXES.items()
        )
    )


def first_relevant_pages(entities: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the ``page_title`` and ``fetch_id`` of the first matching page for each materialized entity with a match.

    Match flags are computed during the page scan, so only titles and flags are shuffled.
    """
    intro = concat_ws(" ", "description", substring("summary", 1, INTRO_CHARACTERS))
    kind_flags = {
        kind: (col("page_type") == "standard") & contains_any(intro, hints)
        for kind, hints in KIND_HINTS.items()
    }
    flagged = pages.select(
        "title",
        "fetch_id",
        *(flag.alias(f"fits_{kind}") for kind, flag in kind_flags.items()),
    )
    candidates = entities.select(
        "kind", "entity_id", posexplode(_candidate_titles()).alias("attempt", "title")
    )
    candidates = candidates.filter(col("title").isNotNull())
    matches_kind = when(col("kind") == "title", col("fits_title")).otherwise(
        col("fits_person")
    )
    return (
        lookup_join(candidates, latest_per_key(flagged, "title", "fetch_id"), "title")
        .filter(matches_kind)
        .groupBy("kind", "entity_id")
        .agg(F.min(struct("attempt", "title", "fetch_id")).alias("page"))
        .select(
            "kind", "entity_id", col("page.title").alias("page_title"), "page.fetch_id"
        )
    )


def look_up_pages(entities: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one ``LINK_SCHEMA`` row per materialized entity, including entities with no matching page."""
    url = col("content_urls.desktop.page").alias("source_url")
    details = pages.select(
        "fetch_id", "description", "summary", url, "revision", "edited_at"
    )
    matches = materialize(first_relevant_pages(entities, pages), "chosen")
    matched_pages = lookup_join(matches, details, "fetch_id")
    return entities.join(matched_pages, ["kind", "entity_id"], "left").select(
        "entity_id",
        "kind",
        "entity_name",
        when(col("fetch_id").isNull(), "not_found").otherwise("ok").alias("status"),
        "page_title",
        *details.columns[1:],
        lookup_timestamp().alias("fetched_at"),
    )


def link_entities_by_name(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_titles: int = TOP_TITLES,
    n_people: int = TOP_PEOPLE,
) -> DataFrame:
    """Link the most popular titles and people to the first candidate page that matches their kind.

    Both matched and unmatched results are cached, so later runs look up only new entities. Also
    publishes the counts per kind and status.
    """
    ws = Workspace(spark, data_dir, out_dir)
    entities = materialize(
        ws.run(top_entities, n_titles=n_titles, n_people=n_people), "entities"
    )
    links = ws.cache("name_links", LINK_SCHEMA, ["kind", "entity_id"]).fill(
        entities, lambda uncached: look_up_pages(uncached, ws.source(PAGES))
    )
    counts = links.groupBy("kind", "status").agg(count("*").alias("n"))
    ws.together(
        lambda: ws.publish("link_entities_by_name", links, ["kind", "entity_id"]),
        lambda: ws.publish("name_link_counts", counts, ["kind", "status"]),
    )
    return links


def link_method_agreement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the page matched by name with the page linked by id for every popular entity."""
    ws = Workspace(spark, data_dir, out_dir)
    entities, articles = ws.together(
        lambda: materialize(popular_entities(ws.catalog), "entities"),
        lambda: ws.run(resolve_articles),
    )
    name_links = first_relevant_pages(entities, ws.source(PAGES)).withColumnRenamed(
        "page_title", "page_by_name"
    )
    id_links = articles.filter("resolved").select(
        "entity_id", col("page_title").alias("page_by_id")
    )
    by_name = col("page_by_name")
    by_id = col("page_by_id")
    outcome = (
        when(by_name == by_id, "same")
        .when(by_name != by_id, "different")
        .when(by_name.isNotNull(), "name_only")
        .when(by_id.isNotNull(), "id_only")
        .otherwise("neither")
    )
    return (
        entities.join(name_links, ["kind", "entity_id"], "left")
        .join(id_links, "entity_id", "left")
        .select("kind", "entity_id", by_name, by_id, outcome.alias("outcome"))
    )
