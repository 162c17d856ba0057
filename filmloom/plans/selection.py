"""Select the titles and people to enrich or monitor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    length,
    lit,
    struct,
)

from filmloom.functions.text import entries, build_match_key
from filmloom.operators.ranking import top_per_group
from filmloom.operators.reshape import union_all
from filmloom.plans.catalog import ACTING_OR_DIRECTING_CATEGORIES, MIN_RUNTIME, Catalog
from filmloom.plans.genres import FIRST_YEAR, LAST_YEAR
from filmloom.plans.workspace import Workspace
from filmloom.sources.scratch import materialize, materialize_unless_small
from filmloom.sources.tables import RATINGS

FILMS_PER_GROUP = 10
PEOPLE_PER_FILM = 3
TOP_TITLES = TOP_PEOPLE = 200
TOP_TITLE_TYPES = ("movie", "tvSeries")
WATCHED_TITLE_TYPES = ("movie", "tvSeries", "tvMiniSeries", "tvMovie")
NAME_AND_YEAR = ("primary_title", "start_year")
MIN_TITLE_VOTES = 5_000
MIN_PERSON_VOTES = 20_000
# Shorter names would match too many unrelated pages.
MIN_KEY_LENGTH = 3


def select_films(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    per_group: int = FILMS_PER_GROUP,
    min_runtime: int = MIN_RUNTIME,
) -> DataFrame:
    """Select and store the films to enrich: the top ``per_group`` feature films by votes per genre and year."""
    ws = Workspace(
        spark,
        data_dir,
        out_dir,
        first_year=first_year,
        last_year=last_year,
        per_group=per_group,
        min_runtime=min_runtime,
    )
    films = ws.catalog.rated_films(
        years=(first_year, last_year), details=["primary_title", "start_year", "genres"]
    )
    detail_columns = ("tconst", "primary_title", "average_rating", "num_votes")
    by_genre = films.select(
        "start_year", explode(entries("genres")).alias("genre"), *detail_columns
    )
    ranked = top_per_group(
        by_genre,
        ["start_year", "genre"],
        [desc("num_votes"), "tconst"],
        per_group,
        "film_rank",
    )
    return ws.store(
        "select_films",
        ranked.select("start_year", "genre", "film_rank", *detail_columns),
    )


def select_top_billed_people(
    catalog: Catalog, films: DataFrame, per_film: int
) -> DataFrame:
    """Return each film's top ``per_film`` people with their highest-ranked credit.

    Acting and directing credits rank first, then billing order applies. Ids missing from the people table are excluded.
    """
    is_actor_or_director = coalesce(
        col("category").isin(*ACTING_OR_DIRECTING_CATEGORIES), lit(False)
    )
    sort_key = struct((~is_actor_or_director).alias("behind"), "ordering", "category")
    credits = catalog.credits(films, None, "category", "ordering")
    top_credits = credits.groupBy("tconst", "nconst").agg(
        F.min(sort_key).alias("credit")
    )
    top_billed = top_per_group(
        catalog.of_known_people(top_credits), ["tconst"], ["credit", "nconst"], per_film
    )
    return top_billed.select("tconst", "nconst", "credit.category", "credit.ordering")


def select_people(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    per_film: int = PEOPLE_PER_FILM,
) -> DataFrame:
    """Select and store the people to enrich: the top ``per_film`` principals of each selected film.

    Also publishes the distinct film and person counts.
    """
    ws = Workspace(spark, data_dir, out_dir, per_film=per_film)
    films = ws.result_of(select_films).select("tconst").distinct()
    people = ws.store(
        "select_people", select_top_billed_people(ws.catalog, films, per_film)
    )
    counts = [
        count("tconst").alias("n_films"),
        count_distinct("nconst").alias("n_people"),
    ]
    ws.publish(
        "selection_size", union_all([films, people.select("nconst")]).agg(*counts)
    )
    return people


def _as_entities(
    df: DataFrame, kind: str, entity_id: str, name: str, *columns: str
) -> DataFrame:
    return df.select(
        lit(kind).alias("kind"),
        col(entity_id).alias("entity_id"),
        col(name).alias("entity_name"),
        *columns,
    )


def top_entities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_titles: int = TOP_TITLES,
    n_people: int = TOP_PEOPLE,
) -> DataFrame:
    """Select the most-voted movies and series, and the actors and directors with the most credits in them.

    Reads the raw tables, so names are returned unchanged, including blank ones.
    """
    catalog = Workspace(spark, data_dir, out_dir).catalog.as_delivered()
    rated_titles = catalog.rated_titles(
        col("title_type").isin(*TOP_TITLE_TYPES), details=NAME_AND_YEAR
    )
    most_voted = rated_titles.orderBy(desc_nulls_last("num_votes"), "tconst").limit(
        n_titles
    )
    titles = materialize(
        most_voted.select("tconst", "primary_title", "start_year"), "titles"
    )

    credits = catalog.credits(
        titles.select("tconst"), ACTING_OR_DIRECTING_CATEGORIES, "ordering"
    ).distinct()
    most_credited = (
        credits.groupBy("nconst")
        .count()
        .orderBy(desc("count"), "nconst")
        .limit(n_people)
    )
    people = catalog.with_names(most_credited, how="inner")
    return union_all(
        [
            _as_entities(titles, "title", "tconst", "primary_title", "start_year"),
            _as_entities(people, "person", "nconst", "primary_name"),
        ]
    )


def popular_entities(
    catalog: Catalog,
    min_title_votes: int = MIN_TITLE_VOTES,
    min_person_votes: int = MIN_PERSON_VOTES,
) -> DataFrame:
    """Return popular titles and people whose ``match_key`` has at least ``MIN_KEY_LENGTH`` characters.

    Titles need at least ``min_title_votes`` votes. People need an acting or directing credit on a title
    with at least ``min_person_votes`` votes.
    """
    catalog = catalog.as_delivered()
    is_watched_type = col("title_type").isin(*WATCHED_TITLE_TYPES)
    is_popular = col("num_votes") >= min_title_votes
    titles = catalog.rated_titles(is_watched_type, is_popular, details=NAME_AND_YEAR)
    high_vote_titles = materialize_unless_small(
        catalog.unique(RATINGS, col("num_votes") >= min_person_votes).select(
            "tconst", "num_votes"
        ),
        "hits",
    )
    person_votes = (
        catalog.credits(high_vote_titles, ACTING_OR_DIRECTING_CATEGORIES)
        .groupBy("nconst")
        .agg(F.max("num_votes").alias("num_votes"))
    )
    people = catalog.with_names(person_votes, how="inner")
    entities = union_all(
        [
            _as_entities(
                titles, "title", "tconst", "primary_title", "num_votes", "start_year"
            ),
            _as_entities(people, "person", "nconst", "primary_name", "num_votes"),
        ]
    )
    keyed_df = entities.withColumns(
        {
            "match_key": build_match_key("entity_name"),
            "votes": col("num_votes").cast("long"),
        }
    )
    return keyed_df.filter(length("match_key") >= MIN_KEY_LENGTH).drop("num_votes")


def entity_dictionary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_title_votes: int = MIN_TITLE_VOTES,
    min_person_votes: int = MIN_PERSON_VOTES,
) -> DataFrame:
    """Store the popular titles and people that page changes are matched against, and publish counts per kind.

    A person's ``votes`` is the vote count of their most-voted title. Entities with the same name are all
    kept and share a match key.
    """
    ws = Workspace(
        spark,
        data_dir,
        out_dir,
        min_title_votes=min_title_votes,
        min_person_votes=min_person_votes,
    )
    entities = popular_entities(ws.catalog, min_title_votes, min_person_votes)
    entities = entities.select("kind", "entity_id", "match_key", "entity_name", "votes")
    dictionary = ws.store("entity_dictionary", entities)
    ws.publish(
        "dictionary_entries",
        dictionary.groupBy("kind").agg(count("*").alias("n")),
        ["kind"],
    )
    return dictionary
