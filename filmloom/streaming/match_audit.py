"""Audit name-based matching by comparing it with ID-based links for every edited page."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit, when

from filmloom.operators.joins import materialize_and_join, lookup_join
from filmloom.operators.reshape import union_all
from filmloom.plans.pages import linked_pages
from filmloom.plans.selection import entity_dictionary
from filmloom.plans.workspace import Workspace
from filmloom.sources.scratch import materialize
from filmloom.sources.sizes import with_join_hint
from filmloom.sources.tables import CHANGE_FEED
from filmloom.streaming.matching import qualifier_matches_kind, with_match_keys
from filmloom.streaming.messages import parse_timestamped_edits

ENTITY_MATCH_COLUMNS = ("title", "entity_id", "n_edits", "linked_page")


def compare_entity_matches(
    edited_pages: DataFrame, dictionary: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``ENTITY_MATCH_COLUMNS`` and a ``verdict`` for each page-entity pair matched by name or ID.

    All three inputs must be materialized. ``edited_pages`` has one row per ``title``, with its match keys and
    ``n_edits``. ``links`` maps each ``entity_id`` to its ``linked_page``.
    """
    name_matches = lookup_join(
        edited_pages, dictionary.select("match_key", "kind", "entity_id"), "match_key"
    ).filter(qualifier_matches_kind())
    name_matches = materialize_and_join(
        name_matches.select("title", "entity_id", "n_edits"), links, "entity_id", "left"
    )
    dictionary_ids = dictionary.select("entity_id", lit(True).alias("in_dictionary"))
    id_matches = lookup_join(
        links.withColumn("title", col("linked_page")),
        edited_pages.select("title", "n_edits"),
        "title",
    )
    all_matches = union_all(
        [
            name_matches.withColumn("by_name", lit(True)),
            id_matches.join(with_join_hint(dictionary_ids), "entity_id", "left"),
        ]
    )
    name_match_verdict = (
        when(col("linked_page") == col("title"), "confirmed")
        .when(col("linked_page").isNull(), "unverified")
        .otherwise("other_page")
    )
    verdict = when(bool_or("by_name"), name_match_verdict).when(
        bool_or("in_dictionary"), "missed"
    )
    return all_matches.groupBy(*ENTITY_MATCH_COLUMNS).agg(
        verdict.otherwise("not_in_dictionary").alias("verdict")
    )


def edit_match_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the stream's name matches against ID-based links to find false positives and false negatives.

    A name match is ``confirmed`` if the entity's link resolves to the edited page, ``other_page`` if it resolves
    to a different page and ``unverified`` if there is no resolved link. A page matched only by link is ``missed``,
    or ``not_in_dictionary`` if the stream does not track that entity. Edits are counted per title before any join.
    """
    ws = Workspace(spark, data_dir, out_dir)

    def build_edited_pages() -> DataFrame:
        edit_counts = (
            parse_timestamped_edits(ws.source(CHANGE_FEED))
            .groupBy("title")
            .agg(count("*").alias("n_edits"))
        )
        return materialize(with_match_keys(edit_counts), "edited-pages")

    def build_links() -> DataFrame:
        resolved = linked_pages(ws).filter("resolved")
        return materialize(
            resolved.select("entity_id", col("page_title").alias("linked_page")),
            "linked-pages",
        )

    return compare_entity_matches(
        *ws.together(
            build_edited_pages, partial(ws.result_of, entity_dictionary), build_links
        )
    )
