"""Catalogue views shared by the jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode

from filmloom.functions.numbers import to_tenths
from filmloom.functions.text import entries
from filmloom.operators.cleaning import apply_cleaning_rules
from filmloom.operators.joins import (
    materialize_and_join,
    find_hot_keys,
    drop_orphans,
    lookup_join,
    salted_join,
    apply_bloom_filter,
)
from filmloom.sources.scratch import materialize_unless_small
from filmloom.sources.sizes import with_join_hint, is_small
from filmloom.sources.tables import CREDITS, CREW, PEOPLE, RATINGS, TITLES, Table

# A feature film runs for over 40 minutes; cleaning treats more than 1,000 as an error.
MIN_RUNTIME, MAX_RUNTIME = 41, 1000
TITLE_DETAILS = tuple(name for name in TITLES.columns if name not in TITLES.key)
ACTING_CATEGORIES = ("actor", "actress")
ACTING_OR_DIRECTING_CATEGORIES = ("actor", "actress", "director")
# Maps each credit category to the crew column that lists its person ids.
CREW_LIST_COLUMNS = {"director": "directors", "writer": "writers"}


def is_dated_movie() -> Column:
    """Match movies with a known start year, regardless of runtime or adult flag."""
    return (col("title_type") == "movie") & col("start_year").isNotNull()


def is_feature_film(min_runtime: int = MIN_RUNTIME) -> Column:
    """Match feature-length movies that have a known start year and are not flagged as adult."""
    not_adult = col("is_adult").isNull() | ~col("is_adult")
    return (
        is_dated_movie()
        & not_adult
        & col("runtime_minutes").between(max(min_runtime, 1), MAX_RUNTIME)
    )


def join_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Join a narrow scan of a child table to ``titles`` on ``tconst``. The result may contain duplicates.

    ``titles`` should come from ``materialize_unless_small``. If small enough, it is broadcast and the child
    table is filtered map-side. Otherwise the child table is pruned with a Bloom filter before the shuffle,
    and its hot keys are salted.
    """
    if is_small(titles):
        return df.join(broadcast(titles), "tconst")
    hot_keys = find_hot_keys(df, "tconst")
    df = apply_bloom_filter(df, titles.select("tconst"))
    # Salting cannot spread identical rows across partitions, so deduplicate first if there are hot keys.
    return salted_join(
        df.distinct() if hot_keys else df,
        with_join_hint(titles),
        "tconst",
        hot=hot_keys,
    )


class Catalog:
    """Cleaned views that read from the stored clean layer if available and otherwise clean on the fly.

    On-the-fly cleaning filters rows before deduplicating them, and skips foreign key checks against parent
    tables that the view already joins. This assumes that raw rows with the same key are exact duplicates.
    Filters are applied to the stored values so that they are pushed down to the Parquet scan, and therefore
    must not match values that cleaning sets to null.
    """

    def __init__(
        self,
        read_raw: Callable[[Table], DataFrame],
        read_clean: Callable[[Table], DataFrame | None],
        repair_values: bool = True,
        min_runtime: int = MIN_RUNTIME,
    ):
        self.min_runtime = min_runtime
        self._raw = read_raw
        self._stored_clean = read_clean
        self._repair_values = repair_values
        self._scans: dict[str, tuple[DataFrame, bool]] = {}

    def _scan(self, table: Table) -> tuple[DataFrame, bool]:
        """Return ``(df, is_clean)``, reading from the clean layer and falling back to the raw table."""
        if table.name not in self._scans:
            clean_df = self._stored_clean(table)
            self._scans[table.name] = (
                (self._raw(table), False) if clean_df is None else (clean_df, True)
            )
        return self._scans[table.name]

    def is_clean(self, table: Table) -> bool:
        """Return whether the table is read from the clean layer, and so has no duplicates or orphans."""
        return self._scan(table)[1]

    def as_delivered(self) -> "Catalog":
        """Return a catalogue over the raw tables that skips the cleaning rules but still deduplicates."""
        return Catalog(self._raw, lambda table: None, repair_values=False)

    def rows(self, table: Table, condition: Column | None = None) -> DataFrame:
        """Return rows with cleaned values. The result may still contain duplicates and orphans."""
        df, is_clean = self._scan(table)
        df = df if condition is None else df.filter(condition)
        return (
            apply_cleaning_rules(df, table)
            if self._repair_values and not is_clean
            else df
        )

    def unique(self, table: Table, condition: Column | None = None) -> DataFrame:
        """Return rows with cleaned values, deduplicated by key."""
        df = self.rows(table, condition)
        return df if self.is_clean(table) else df.dropDuplicates(list(table.key))

    def rated_titles(
        self,
        title_filter: Column,
        rating_filter: Column | None = None,
        *,
        details: Sequence[str] = TITLE_DETAILS,
    ) -> DataFrame:
        """Return one row per title with the ``details`` columns, its rating and ``score`` (the rating in tenths).

        If the filtered ratings are small enough to broadcast, the titles are filtered map-side.
        """
        ratings = materialize_unless_small(
            self.unique(RATINGS, rating_filter), "ratings"
        )
        titles = self.rows(TITLES, title_filter).select("tconst", *details)
        if self.is_clean(TITLES):
            rated = titles.join(with_join_hint(ratings), "tconst")
        elif is_small(ratings):
            rated = titles.join(broadcast(ratings), "tconst").distinct()
        else:
            rated = titles.distinct().join(with_join_hint(ratings), "tconst")
        return rated.withColumn("score", to_tenths("average_rating"))

    def rated_films(
        self,
        min_votes: int = 0,
        min_rating: float | None = None,
        years: tuple[int, int] | None = None,
        *,
        details: Sequence[str] = TITLE_DETAILS,
    ) -> DataFrame:
        """Return feature films with their ratings, optionally filtered by votes, rating and year range."""
        title_filter = is_feature_film(self.min_runtime)
        rating_filter = col("num_votes") >= min_votes
        if years is not None:
            title_filter &= col("start_year").between(*years)
        if min_rating is not None:
            rating_filter &= col("average_rating") >= min_rating
        return self.rated_titles(title_filter, rating_filter, details=details)

    def rated_movies(
        self, min_votes: int, *, details: Sequence[str] = TITLE_DETAILS
    ) -> DataFrame:
        """Return movies with a known start year and their ratings, regardless of runtime or adult flag."""
        return self.rated_titles(
            is_dated_movie(), col("num_votes") >= min_votes, details=details
        )

    def credits(
        self, titles: DataFrame, categories: Sequence[str] | None, *columns: str
    ) -> DataFrame:
        """Join ``titles`` to their credits, adding ``nconst`` and any extra ``columns``.

        ``titles`` should come from ``materialize_unless_small``. The result may contain duplicates and
        orphaned person ids; see ``known_credits`` and ``of_known_people``.
        """
        category_filter = col("category").isin(*categories) if categories else None
        return join_titles(
            self.rows(CREDITS, category_filter).select("tconst", "nconst", *columns),
            titles,
        )

    def known_credits(
        self, titles: DataFrame, categories: Sequence[str], *columns: str
    ) -> DataFrame:
        """Return ``credits``, excluding rows whose person is missing from the people table."""
        credits = self.credits(titles, categories, *columns)
        if self.is_clean(CREDITS):
            return credits
        source = self.rows(CREDITS, col("category").isin(*categories))
        return drop_orphans(
            credits, "nconst", self.rows(PEOPLE).select("nconst"), source=source
        )

    def of_known_people(self, df: DataFrame, id_col: str = "nconst") -> DataFrame:
        """Filter ``df``, derived from ``credits``, to rows whose ``id_col`` exists in the people table.

        Much cheaper than ``known_credits`` when the credits have already been reduced to a few rows.
        """
        if self.is_clean(CREDITS):
            return df
        people = self.rows(PEOPLE).select(col("nconst").alias(id_col))
        return materialize_and_join(
            df, people if is_small(people) else people.distinct(), id_col, "left_semi"
        ).select(*df.columns)

    def crew(self, titles: DataFrame, categories: Sequence[str]) -> DataFrame:
        """Join ``titles`` to their crew lists and explode them into a row per ``category`` and ``nconst``.

        ``titles`` should come from ``materialize_unless_small``. The result may contain duplicates.
        """
        crew = self.rows(CREW).select(
            "tconst", *(col(CREW_LIST_COLUMNS[name]).alias(name) for name in categories)
        )
        unpivoted = join_titles(crew, titles).unpivot(
            titles.columns, list(categories), "category", "ids"
        )
        return unpivoted.withColumn("nconst", explode(entries("ids"))).drop("ids")

    def with_names(
        self,
        df: DataFrame,
        id_col: str = "nconst",
        name_col: str = "primary_name",
        how: str = "left",
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Join person names to ``df``, placing ``id_col`` and ``name_col`` first. An inner join drops unmatched ids.

        Pass the stored table that the ids come from as ``source`` to avoid materializing ``df`` for the join.
        """
        names = self.unique(PEOPLE).select(
            col("nconst").alias(id_col), col("primary_name").alias(name_col)
        )
        other_cols = [column for column in df.columns if column != id_col]
        joined = (
            materialize_and_join(df, names, id_col, how)
            if source is None
            else lookup_join(df, names, id_col, how, source=source)
        )
        return joined.select(id_col, name_col, *other_cols)
