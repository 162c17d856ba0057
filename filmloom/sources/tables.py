"""Schemas and constraints of all input tables, used for reading, validation and cleaning."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

LAST_RELEASED_YEAR = 2026


class ViolationAction(Enum):
    """The cleaning action to apply when a rule is violated."""

    KEEP = "keep the value"
    CLEAR = "set the value to null"
    DROP = "drop the row, also if the rule cannot be evaluated"


@dataclass(frozen=True)
class Rule:
    """A validation rule whose SQL predicate, ``violation``, is true when ``column`` is invalid."""

    column: str
    violation: str
    remedy: ViolationAction


@dataclass(frozen=True)
class ForeignKey:
    """A ``column`` that references the ``parent`` table by a single id or a comma-separated list of ids."""

    column: str
    parent: str
    is_list: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition: columns and SQL types, primary key, foreign keys and validation rules."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    links: tuple[ForeignKey, ...] = ()
    rules: tuple[Rule, ...] = ()

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def typed_columns(self) -> dict[str, str]:
        """The non-string columns and their types."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if data_type != "string"
        }

    @property
    def is_numbered(self) -> bool:
        """Whether the primary key is a composite of an id and an integer sequence number."""
        return len(self.key) == 2 and self.columns[self.key[1]] == "int"

    @property
    def parents(self) -> list[ForeignKey]:
        """The scalar foreign keys, which determine orphan rows. List-valued foreign keys are only validated."""
        return [foreign_key for foreign_key in self.links if not foreign_key.is_list]


TITLES = Table(
    "title_basics",
    {
        "tconst": "string",
        "title_type": "string",
        "primary_title": "string",
        "original_title": "string",
        "is_adult": "boolean",
        "start_year": "int",
        "end_year": "int",
        "runtime_minutes": "int",
        "genres": "string",
    },
    key=("tconst",),
    rules=(
        Rule("end_year", "end_year < start_year", ViolationAction.CLEAR),
        Rule(
            "runtime_minutes",
            "runtime_minutes NOT BETWEEN 1 AND 1000",
            ViolationAction.CLEAR,
        ),
        Rule("start_year", f"start_year > {LAST_RELEASED_YEAR}", ViolationAction.KEEP),
    ),
)
PEOPLE = Table(
    "name_basics",
    {
        "nconst": "string",
        "primary_name": "string",
        "birth_year": "int",
        "death_year": "int",
        "primary_profession": "string",
        "known_for_titles": "string",
    },
    key=("nconst",),
    links=(ForeignKey("known_for_titles", "title_basics", is_list=True),),
    rules=(Rule("death_year", "death_year < birth_year", ViolationAction.CLEAR),),
)
RATINGS = Table(
    "title_ratings",
    {"tconst": "string", "average_rating": "double", "num_votes": "int"},
    key=("tconst",),
    links=(ForeignKey("tconst", "title_basics"),),
    rules=(
        Rule(
            "average_rating",
            "average_rating NOT BETWEEN 1 AND 10",
            ViolationAction.DROP,
        ),
    ),
)
CREW = Table(
    "title_crew",
    {"tconst": "string", "directors": "string", "writers": "string"},
    key=("tconst",),
    links=(
        ForeignKey("tconst", "title_basics"),
        ForeignKey("directors", "name_basics", is_list=True),
        ForeignKey("writers", "name_basics", is_list=True),
    ),
)
EPISODES = Table(
    "title_episode",
    {
        "tconst": "string",
        "parent_tconst": "string",
        "season_number": "int",
        "episode_number": "int",
    },
    key=("tconst",),
    links=(
        ForeignKey("tconst", "title_basics"),
        ForeignKey("parent_tconst", "title_basics"),
    ),
)
CREDITS = Table(
    "title_principals",
    {
        "tconst": "string",
        "ordering": "int",
        "nconst": "string",
        "category": "string",
        "job": "string",
        "characters": "string",
    },
    key=("tconst", "ordering"),
    links=(ForeignKey("tconst", "title_basics"), ForeignKey("nconst", "name_basics")),
    rules=(Rule("ordering", "ordering IS NULL", ViolationAction.KEEP),),
)
ALTERNATIVE_TITLES = Table(
    "title_akas",
    {
        "title_id": "string",
        "ordering": "int",
        "title": "string",
        "region": "string",
        "language": "string",
        "types": "string",
        "attributes": "string",
        "is_original_title": "boolean",
    },
    key=("title_id", "ordering"),
    links=(ForeignKey("title_id", "title_basics"),),
)

CATALOG = {
    table.name: table
    for table in (TITLES, PEOPLE, RATINGS, CREW, EPISODES, CREDITS, ALTERNATIVE_TITLES)
}

# Append-only logs of ingested files and responses, keyed by log offset.
DUMP_LINES = Table(
    "dump_lines",
    {
        "line_id": "bigint",
        "table_name": "string",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    key=("line_id",),
)
LANGUAGE_CLAIMS = Table(
    "language_claims",
    {
        "claim_id": "bigint",
        "title_ref": "struct<value: string>",
        "film": "struct<value: string>",
        "iso1": "struct<value: string>",
        "iso3": "struct<value: string>",
        "wm": "struct<value: string>",
        "lang_label": "struct<value: string>",
        "retrieved_at": "string",
    },
    key=("claim_id",),
)
ARTICLE_LINKS = Table(
    "article_links",
    {"link_id": "bigint", "entity_id": "string", "article": "string"},
    key=("link_id",),
)
PAGES = Table(
    "wiki_pages",
    {
        "fetch_id": "bigint",
        "title": "string",
        "page_type": "string",
        "alias_of": "string",
        "description": "string",
        "summary": "string",
        "body": "string",
        "revision": "string",
        "edited_at": "string",
        "content_urls": "struct<desktop: struct<page: string>>",
        "retrieved_at": "string",
    },
    key=("fetch_id",),
)
CHANGE_FEED = Table(
    "change_feed",
    {"feed_id": "bigint", "received_at": "timestamp", "payload": "string"},
    key=("feed_id",),
)
