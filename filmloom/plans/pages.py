"""Select the latest versions of landed encyclopedia pages, resolve their aliases and extract their text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from filmloom.functions.pages import introduction, build_page_url, section
from filmloom.functions.text import clean_text
from filmloom.operators.graphs import resolve_chain_ends, follow_pointers
from filmloom.operators.joins import materialize_and_join, lookup_join
from filmloom.operators.ranking import latest_per_key
from filmloom.operators.reshape import union_all
from filmloom.plans.workspace import Workspace
from filmloom.sources.scratch import materialize, materialize_unless_small
from filmloom.sources.tables import ARTICLE_LINKS, PAGES

# A lookup allows for one title normalization and one redirect.
MAX_HOPS = 2


def build_page_index(pages: DataFrame) -> DataFrame:
    """Materialize the latest ``fetch_id`` and ``alias_of`` per title, without shuffling page text."""
    return materialize(
        latest_per_key(
            pages.select("title", "fetch_id", "alias_of"), "title", "fetch_id"
        ),
        "pages",
    )


def _alias_edges(index: DataFrame) -> DataFrame:
    return (
        index.filter(col("alias_of").isNotNull())
        .select("title", "alias_of")
        .toDF("node", "target")
    )


def get_latest_links(links: DataFrame) -> DataFrame:
    """Return the latest lookup result per ``entity_id``. ``article`` is null if the lookup found none."""
    return latest_per_key(links, "entity_id", "link_id").drop("link_id")


def look_up_entity_articles(
    ids: DataFrame, links: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Join each distinct ``entity_id`` to its latest ``article``. ``keep_unmatched`` keeps ids with no link row."""
    return lookup_join(
        ids, get_latest_links(links), "entity_id", "left" if keep_unmatched else "inner"
    )


def resolve_all_aliases(pages: DataFrame) -> DataFrame:
    """Map every page title, as ``article``, to its target page.

    Returns the target ``page_title``, the number of ``hops``, the ``fetch_id`` if the page exists, and
    ``resolved``: whether the target is a non-alias page. Only aliases, a small fraction of all pages, are joined.
    """
    index = build_page_index(pages)
    targets = index.select(
        col("title").alias("page_title"),
        "fetch_id",
        col("alias_of").isNull().alias("resolved"),
    )
    canonical = targets.filter("resolved").withColumns(
        {"article": col("page_title"), "hops": lit(0)}
    )
    redirects = follow_pointers(_alias_edges(index), MAX_HOPS).toDF(
        "article", "page_title", "hops"
    )
    return canonical.unionByName(
        materialize(
            materialize_and_join(redirects, targets, "page_title", "left"), "routes"
        )
    )


def resolve_article_pages(articles: DataFrame, pages: DataFrame) -> DataFrame:
    """Resolve a small set of distinct names to materialized rows of ``article``, ``fetch_id`` and ``source_url``.

    Reaches the same targets as ``resolve_all_aliases``, but starts from the requested names. Each hop scans the
    page titles once and keeps only the requested ones, so the pages are neither indexed nor materialized.
    """
    latest_pages = latest_per_key(
        pages.select(col("title").alias("page_title"), "fetch_id", "alias_of"),
        "page_title",
        "fetch_id",
    )
    pending = materialize_unless_small(
        articles.select("article", col("article").alias("page_title")), "names"
    )
    completed = []
    for hops_left in range(MAX_HOPS, -1, -1):
        joined = materialize(
            lookup_join(pending, latest_pages, "page_title", "left"), "reached"
        )
        should_follow = col("alias_of").isNotNull() & lit(hops_left > 0)
        completed.append(joined.filter(~should_follow))
        pending = joined.filter(should_follow).select(
            "article", col("alias_of").alias("page_title")
        )
    return union_all(completed).select(
        "article", "fetch_id", build_page_url("page_title").alias("source_url")
    )


def with_resolved_pages(df: DataFrame, alias_lookup: DataFrame) -> DataFrame:
    """Join materialized rows to the output of ``resolve_all_aliases`` on ``article`` and add the ``source_url``.

    An article with no page keeps its own name as the title. A null article is unresolved, with nulls elsewhere.
    """
    page_title = coalesce("page_title", "article")
    return lookup_join(df, alias_lookup, "article", "left").select(
        *df.columns,
        page_title.alias("page_title"),
        when(col("article").isNotNull(), coalesce("hops", lit(0))).alias("hops"),
        coalesce("resolved", lit(False)).alias("resolved"),
        build_page_url(page_title).alias("source_url"),
        "fetch_id",
    )


def linked_pages(ws: Workspace) -> DataFrame:
    """Return every looked-up ``entity_id`` with its latest ``article`` and the ``with_resolved_pages`` columns."""
    links, alias_lookup = ws.together(
        lambda: materialize_unless_small(
            get_latest_links(ws.source(ARTICLE_LINKS)), "links"
        ),
        lambda: resolve_all_aliases(ws.source(PAGES)),
    )
    return with_resolved_pages(links, alias_lookup)


def resolve_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve every looked-up title and person to its current page, following at most two aliases."""
    return linked_pages(Workspace(spark, data_dir, out_dir)).drop("fetch_id")


def extract_page_texts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the raw and cleaned introduction and plot section from the latest version of each page.

    Sections are extracted during the page scan to avoid shuffling full page bodies.
    """
    fetches = Workspace(spark, data_dir, out_dir).source(PAGES)
    texts = fetches.select(
        "title",
        "fetch_id",
        introduction("body").alias("intro"),
        section("body").alias("plot"),
    )
    return latest_per_key(texts, "title", "fetch_id").select(
        "title",
        "intro",
        "plot",
        clean_text("intro").alias("intro_clean"),
        clean_text("plot").alias("plot_clean"),
    )


def alias_chain_ends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Follow every alias to its final target to find long chains, missing targets and cycles that lookups miss."""
    index = build_page_index(Workspace(spark, data_dir, out_dir).source(PAGES))
    pages = index.select(col("title").alias("target"), "fetch_id")
    status = (
        when(col("target").isNull(), "loop")
        .when(col("fetch_id").isNull(), "missing")
        .otherwise("resolved")
    )
    return lookup_join(
        resolve_chain_ends(_alias_edges(index)), pages, "target", "left"
    ).select(
        col("node").alias("title"),
        col("target").alias("final_title"),
        col("hops").cast("int"),
        status.alias("status"),
    )
