"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence.

Every line that occurs more than once gets an id. Unique lines cannot be part of a duplicate run, so they
only split the documents into sequences of ids. The LCP intervals of the suffix array over these sequences
contain all occurrences of each repeated run. All steps are DataFrame operations.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    row_number,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from filmloom.llm.frames import with_exclusive_prefix_sum
from filmloom.llm.suffix_array import build_suffix_array
from filmloom.operators.joins import find_hot_keys, lookup_join, salted_join
from filmloom.operators.reshape import unique_column_name
from filmloom.sources.scratch import materialize

# A document is identified by its key and a hash of its text, which distinguishes rows that share a key.
DOCUMENT_KEY_COLUMNS = ["id", "version"]
DIGEST_COLUMNS = ["digest", "second_digest"]
MAX_ID = 2**63 - 1
TRIM_CHARS = " \t\r"
# Line ids are assigned in 2^14 digest ranges, each processed by a single task.
DIGEST_CHUNK_SHIFT = 50


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it inside a loop."""
    return transform(array(value), func)[0]


def _content(line: Column) -> Column:
    return btrim(line, lit(TRIM_CHARS))


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Drop blank lines and return each remaining line's ``index`` in its document, byte size and 128-bit digest."""

    def hash_line(line: Column) -> Column:
        digests = (
            xxhash64(lit(seed), line).alias(name)
            for seed, name in enumerate(DIGEST_COLUMNS)
        )
        return struct(*digests, octet_length(line).alias("bytes"))

    lines = F.filter(transform(split("text", "\n"), _content), lambda line: line != "")
    hashed = docs.select(
        *DOCUMENT_KEY_COLUMNS, transform(lines, hash_line).alias("lines")
    ).distinct()
    exploded = hashed.select(
        *DOCUMENT_KEY_COLUMNS, posexplode_outer("lines").alias("index", "line")
    )
    return exploded.select(*DOCUMENT_KEY_COLUMNS, "index", "line.*")


def _build_symbol_sequences(
    lines: DataFrame, min_lines: int, min_bytes: int
) -> DataFrame:
    """Encode repeated lines as suffix array symbols, with the minimum length (``needed``) of a run starting at each."""
    duplicates = (
        lines.filter(col("digest").isNotNull())
        .groupBy(DIGEST_COLUMNS)
        .count()
        .filter(col("count") > 1)
    )
    line_ids = with_exclusive_prefix_sum(
        duplicates,
        "count",
        "rank",
        order=DIGEST_COLUMNS,
        chunk=shiftright("digest", DIGEST_CHUNK_SHIFT),
    )
    df = lookup_join(
        lines, materialize(line_ids.drop("count"), "line-ids"), DIGEST_COLUMNS
    ).drop(*DIGEST_COLUMNS)

    doc_window = Window.partitionBy(DOCUMENT_KEY_COLUMNS).orderBy("index")
    run_bytes = {
        n: F.sum("bytes").over(doc_window.rowsBetween(0, n - 1))
        for n in range(1, min_lines)
    }
    qualifying_lengths = (when(size >= min_bytes, n) for n, size in run_bytes.items())
    sequence_id = col("index") - row_number().over(doc_window)
    df = df.withColumns(
        {
            "needed": coalesce(*qualifying_lengths, lit(min_lines)),
            "sequence": sequence_id,
        }
    )
    suffix_length = (
        F.max("index").over(Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "sequence"))
        - col("index")
        + 1
    )
    symbols = df.select(
        *DOCUMENT_KEY_COLUMNS, "index", "needed", "rank", suffix_length.alias("length")
    )
    return symbols.sortWithinPartitions(*DOCUMENT_KEY_COLUMNS, "index").withColumn(
        "pos", monotonically_increasing_id()
    )


def _find_duplicate_runs(symbols: DataFrame, min_lines: int) -> DataFrame:
    """Return the document, ``index`` and ``stop`` of each qualifying run that has an earlier occurrence.

    Runs may overlap. Every such run is covered by qualifying runs of at most ``min_lines`` lines, so deeper
    LCP intervals would not add any lines.
    """
    suffix_array = build_suffix_array(symbols)
    suffixes = symbols.select(
        "pos", struct(*DOCUMENT_KEY_COLUMNS, "index").alias("place"), "needed"
    ).join(suffix_array.suffixes, "pos")
    suffixes = materialize(suffixes.drop("pos"), "suffixes")
    first_occurrences = suffixes.groupBy("rank").agg(F.min("place").alias("first"))
    members = materialize(
        suffix_array.lcp_intervals(min_lines).join(first_occurrences, "rank"),
        "intervals",
    )
    runs = members.groupBy("interval").agg(
        F.min("first").alias("first"),
        F.min("shared").alias("run"),
        F.sum("copies").alias("copies"),
    )
    runs = runs.filter(col("copies") > 1).drop("copies")
    runs_by_rank = salted_join(
        members.select("interval", "rank"),
        runs,
        "interval",
        hot=find_hot_keys(members, "interval"),
    )
    occurrences = salted_join(
        suffixes,
        runs_by_rank.drop("interval").distinct(),
        "rank",
        hot=find_hot_keys(suffixes, "rank"),
    )
    duplicates = occurrences.filter(
        (col("place") > col("first")) & (col("run") >= col("needed"))
    )
    return duplicates.select(
        "place.*", (col("place.index") + col("run")).cast("int").alias("stop")
    )


def _merge_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent runs into a sorted array of disjoint ``spans``."""
    doc_window = Window.partitionBy(DOCUMENT_KEY_COLUMNS).orderBy("index", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_starts = runs.withColumn(
        "start", when(col("index") > coalesce(prev_max_stop, lit(-1)), col("index"))
    )
    spans = with_starts.withColumn("start", F.max("start").over(doc_window)).groupBy(
        *DOCUMENT_KEY_COLUMNS, "start"
    )
    spans = spans.agg(F.max("stop").alias("stop"))
    return spans.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )


def _to_original_line_spans(lines: Column, spans: Column) -> Column:
    """Convert spans from non-blank line indices to original line numbers."""

    def remap_spans(line_numbers: Column) -> Column:
        return transform(
            spans,
            lambda span: struct(
                line_numbers[span.start].alias("start"),
                (line_numbers[span.stop - 1] + 1).alias("stop"),
            ),
        )

    return _evaluate_once(
        array_compact(transform(lines, lambda line, n: when(_content(line) != "", n))),
        remap_spans,
    )


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    """Remove the given line spans and return a struct of the remaining ``text`` and the ``removed`` spans."""
    starts = array_prepend(spans.stop, 0)
    stops = array_append(spans.start, F.size(lines))
    remaining_lines = flatten(
        zip_with(
            starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
        )
    )
    return struct(
        array_join(remaining_lines, "\n").alias("text"), spans.alias("removed")
    )


def remove_duplicate_line_runs(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    min_lines: int = 3,
    min_bytes: int = 100
) -> DataFrame:
    """Remove runs of lines that also start earlier in the corpus, ordered by integer ``key`` and line number.

    A run qualifies if it has at least ``min_lines`` lines or at least ``min_bytes`` bytes; the defaults cover
    every line of over 50 words and preserve isolated short lines. Lines are compared after trimming spaces,
    tabs and carriage returns. Blank lines are ignored when matching and removed only inside a deleted span.
    The first occurrence of every line is kept, including when the duplicates are in the same document.

    All rows are returned, with ``removed_runs`` (the maximal deleted spans as zero-based line numbers, ``stop``
    exclusive) and their total length ``n_lines_removed``; both overwrite any column of the same name. Null
    text stays null, and text with all lines removed becomes empty. Rows with the same key and text are treated
    as one document and get the same result. Other rows that share a key are ordered by a hash of the text,
    and null keys sort last. Empty input returns no rows.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    *join_keys, spans_col, result_col = (
        unique_column_name(docs, name)
        for name in (*DOCUMENT_KEY_COLUMNS, "spans", "result")
    )
    key_exprs = coalesce(col(key).cast("long"), lit(MAX_ID)), xxhash64(text)
    keyed = docs.withColumns(dict(zip(join_keys, key_exprs)))
    lines = materialize(
        _hash_lines(keyed.select(*join_keys, text).toDF(*DOCUMENT_KEY_COLUMNS, "text")),
        "lines",
    )
    symbols = materialize(
        _build_symbol_sequences(lines, min_lines, min_bytes), "line-sequences"
    )
    duplicate_spans = materialize(
        _merge_overlapping_runs(_find_duplicate_runs(symbols, min_lines)).toDF(
            *join_keys, spans_col
        ),
        "deleted-runs",
    )

    def remove_duplicates(all_lines: Column) -> Column:
        return _evaluate_once(
            _to_original_line_spans(all_lines, col(spans_col)),
            lambda spans: _remove_line_spans(all_lines, spans),
        )

    # Avoid a broadcast join: span arrays compress so well that their stored size understates their memory use.
    # Only duplicate rows can skew this join, and adaptive query execution splits those partitions.
    joined = keyed.join(duplicate_spans.hint("shuffle_hash"), join_keys, "left")
    joined = joined.withColumn(
        result_col,
        when(
            col(spans_col).isNotNull(),
            _evaluate_once(split(text, "\n"), remove_duplicates),
        ),
    )
    removed_runs = coalesce(col(result_col).removed, array())
    return joined.withColumns(
        {
            text: coalesce(col(result_col).text, col(text)),
            "removed_runs": removed_runs,
            "n_lines_removed": aggregate(
                removed_runs, lit(0), lambda total, span: total + span.stop - span.start
            ),
        }
    ).drop(*join_keys, spans_col, result_col)
