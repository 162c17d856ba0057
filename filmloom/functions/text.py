"""Column expressions for strings and comma-separated lists."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    trim,
    when,
)

ColumnOrName = Column | str

# Characters with the Unicode White_Space property.
UNICODE_SPACES = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Matches a trailing qualifier in parentheses, as in "Harbour Lights (1994 film)".
QUALIFIER_PATTERN = r"\s*\(([^)]*)\)\s*\z"
# Matches a footnote marker such as [12].
FOOTNOTE_PATTERN = r"\[[0-9]+\]"


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or contains only spaces. Returns null for null input."""
    return trim(text) == ""


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    return nullif(column(text), lit(""))


def entries(text: ColumnOrName) -> Column:
    """Split a comma-separated list into an array without trimming its entries."""
    return split(text, ",")


def normalize_name(text: ColumnOrName) -> Column:
    """Trim and lowercase a name for comparison."""
    return lower(trim(text))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(column(text), lit(UNICODE_SPACES))


def clean_text(text: ColumnOrName) -> Column:
    """Collapse whitespace to single spaces, then remove footnote markers and trim. Empty results become null."""
    # The pattern skips single spaces because they need no replacement.
    collapsed = regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")
    return empty_to_null(trim(regexp_replace(collapsed, FOOTNOTE_PATTERN, "")))


def word_count(text: ColumnOrName) -> Column:
    """Count words delimited by Unicode whitespace."""
    return regexp_count(column(text), lit(r"(?U)\S+"))


def build_match_key(name: ColumnOrName) -> Column:
    """Build the join key for page titles and catalogue names: the normalized name without its trailing qualifier."""
    name = column(name)
    # Most names have no parentheses, and a substring check is much cheaper than running the regex.
    return normalize_name(
        when(name.contains("("), regexp_replace(name, QUALIFIER_PATTERN, "")).otherwise(
            name
        )
    )


def extract_qualifier(name: ColumnOrName) -> Column:
    """Return the trailing qualifier in lowercase, or an empty string if there is none."""
    return lower(regexp_extract(name, QUALIFIER_PATTERN, 1))


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the keywords as a case-insensitive substring."""
    return column(text).rlike(
        "(?iu)" + "|".join(rf"\Q{keyword}\E" for keyword in keywords)
    )


def recode(
    value: ColumnOrName, mapping: Mapping, default: Column | None = None
) -> Column:
    """Map values using a small dictionary. Unmapped values are left unchanged unless ``default`` is given."""
    value = column(value)
    result = value if default is None else default
    for old, new in mapping.items():
        result = when(value == old, lit(new)).otherwise(result)
    return result
