"""Strict parsers that turn anything malformed into null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    inline,
    lit,
    regexp_extract,
    size,
    timestamp_seconds,
    transform,
    trim,
    unix_seconds,
    when,
)

from filmloom.functions.text import ColumnOrName, column, empty_to_null

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Epoch seconds of the first and the last second of the years 1 to 9999.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)
# An ISO 8601 calendar date, optionally with hour, minute, second and offset, and what a missing part stands for.
ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,]\d+)?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
ISO_DEFAULTS = ("", "", "", "00", "00", "00", "Z")


def parse_cell(cell: ColumnOrName, data_type: str) -> Column:
    """A text cell as ``string``, ``int``, ``double`` or ``boolean`` (0 or any other integer)."""
    cell = column(cell)
    if data_type == "string":
        return cell
    if data_type == "boolean":
        return parse_cell(cell, "int") != 0
    pattern = {"int": INTEGER_PATTERN, "double": DECIMAL_PATTERN}[data_type]
    return when(cell.rlike(pattern), cell.try_cast(data_type))


def parse_json_object(
    text: ColumnOrName, schema: str, marker: str | None = None
) -> Column:
    """Generator: one row with the fields of ``schema``, all null unless the text is exactly one JSON object.

    Unlike a plain expression, a generator is not copied into the filters on its fields, so each text is
    parsed once. ``marker`` names a further column that is true for an object, even one without any of the fields.
    """
    # from_json stops after the first value. Inside an array, whatever follows it is an error, and the
    # closing null shows that the array was read to its end.
    wrapped = concat(lit("["), column(text), lit(",null]"))
    parsed = from_json(wrapped, f"array<struct<{schema}>>", STRICT_JSON_OPTIONS)

    def only_object(values: Column) -> Column:
        fields = when(size(values) == 2, get(values, 0))
        return fields.withField(marker, lit(True)) if marker else fields

    return inline(transform(array(parsed), only_object))


def parse_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Epoch seconds as a timestamp; null outside the years 1 to 9999."""
    seconds = column(seconds)
    return timestamp_seconds(when(seconds.between(*EPOCH_SECONDS_RANGE), seconds))


def parse_iso_seconds(text: ColumnOrName) -> Column:
    """An ISO 8601 time as epoch seconds, rounded down. Without an offset it is UTC, whatever the session's zone."""
    parts = (
        coalesce(
            empty_to_null(regexp_extract(trim(text), ISO_TIMESTAMP_PATTERN, group)),
            lit(default),
        )
        for group, default in enumerate(ISO_DEFAULTS, 1)
    )
    return unix_seconds(
        format_string("%s-%s-%sT%s:%s:%s%s", *parts).try_cast("timestamp_ltz")
    )
