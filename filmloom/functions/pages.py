"""Column expressions for encyclopedia pages: extracting plain-text sections and building URLs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    transform,
    translate,
    url_encode,
    when,
)

from filmloom.functions.text import ColumnOrName, column, strip

# Matches a "== Heading ==" line at any level. The flags make \s Unicode-aware and \n the only line terminator.
HEADING_PATTERN = r"(?Ud)\n==+\s*(.+?)\s*==+\n"
# Headings that identify a film's plot section.
PLOT_HEADINGS = ("plot", "synopsis", "plot summary", "premise", "story")
PAGE_URL_PREFIX = "https://en.wiki.example/wiki/"


def _prepend_newline(body: ColumnOrName) -> Column:
    return concat(lit("\n"), column(body))


def introduction(body: ColumnOrName) -> Column:
    """Extract and trim the text before the first heading, or the whole body if there are no headings."""
    return strip(get(split(_prepend_newline(body), HEADING_PATTERN, 2), 0))


def section(body: ColumnOrName, headings: Sequence[str] = PLOT_HEADINGS) -> Column:
    """Extract and trim the first section whose heading matches one of ``headings``, which must be lowercase.

    A section ends at the next heading of any level. Returns null if no section matches.
    """
    text = _prepend_newline(body)
    page_headings = regexp_extract_all(text, lit(HEADING_PATTERN), 1)
    position = array_position(
        transform(page_headings, lambda heading: lower(heading).isin(*headings)), True
    )
    return strip(
        get(split(text, HEADING_PATTERN), when(position > 0, position).cast("int"))
    )


def build_page_url(title: ColumnOrName, prefix: str = PAGE_URL_PREFIX) -> Column:
    """Build a page URL from its title, replacing spaces with underscores and percent-encoding the path."""
    path = url_encode(translate(title, " ", "_"))
    # url_encode uses form encoding, which differs from path encoding for these three characters.
    for form_encoded, path_encoded in (("*", "%2A"), ("%7E", "~"), ("%2F", "/")):
        path = replace(path, lit(form_encoded), lit(path_encoded))
    return concat(lit(prefix), path)
