"""Generalized suffix array with longest common prefixes (LCP), built by prefix doubling on DataFrames.

The rank of a suffix is the number of suffixes that sort before it. Pass ``k`` sorts by the first ``2^k``
symbols by pairing each rank with the rank ``2^(k-1)`` positions ahead (Manber and Myers, 1993). A suffix
is excluded from later passes once it is unique or fully compared. Equal suffixes share a rank, and only
distinct rank pairs are sorted, so heavily duplicated sequences cause no skew.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftright,
    size,
    when,
    xxhash64,
    zip_with,
)

from filmloom.llm.frames import with_exclusive_prefix_sum
from filmloom.operators.joins import find_hot_keys, salted_join
from filmloom.operators.reshape import union_all
from filmloom.sources.scratch import materialize

END_OF_SEQUENCE = -1


@dataclass(frozen=True)
class SuffixArray:
    """``suffixes`` maps each ``pos`` to its ``rank``. ``entries`` has one row per distinct suffix, with its ``rank``,
    ``copies`` (occurrence count), ``length`` and ``lcp`` (length of the prefix shared with the previous entry).
    """

    suffixes: DataFrame
    entries: DataFrame
    chunk_bits: int

    def lcp_intervals(self, max_depth: int) -> DataFrame:
        """Assign an LCP ``interval`` to entries of at least ``depth`` symbols, for each depth from 1 to ``max_depth``.

        An interval is a maximal range of the array in which adjacent entries share a prefix of at least ``depth``
        symbols, so it contains every occurrence of that prefix. The minimum of ``shared`` over an interval is
        the length of the longest common prefix of all its suffixes.
        """
        exploded = self.entries.withColumn(
            "depth", explode(sequence(lit(1), least("length", lit(max_depth))))
        )
        exploded = exploded.withColumn(
            "opens", (col("lcp") < col("depth")).cast("long")
        )
        chunk = shiftright("rank", self.chunk_bits)
        numbered = with_exclusive_prefix_sum(
            exploded, "opens", "opened", within=["depth"], order=["rank"], chunk=chunk
        )
        interval_id = (col("opened") + col("opens")) * max_depth + col("depth")
        prefix_length = when(col("opens") == 1, col("length")).otherwise(col("lcp"))
        return numbered.select(
            interval_id.alias("interval"),
            "depth",
            "rank",
            "copies",
            prefix_length.alias("shared"),
        )


def _prefix_doubling_step(
    active_suffixes: DataFrame, ranks: DataFrame, width: int, chunk_bits: int
) -> DataFrame:
    """Rank the active suffixes by their first ``2 * width`` symbols, given all ``ranks`` by ``width`` symbols."""
    shifted_ranks = ranks.select(
        (col("pos") - width).alias("pos"), col("rank").alias("next")
    )
    paired = active_suffixes.join(shifted_ranks, "pos", "left")
    paired = paired.withColumn(
        "next", when(col("length") > width, col("next")).otherwise(END_OF_SEQUENCE)
    )
    paired = materialize(paired, "rank-pairs").withColumn(
        "pair", xxhash64("rank", "next")
    )
    pair_counts = paired.groupBy("pair", "rank", "next").count()
    chunk = shiftright("next", chunk_bits)
    pair_counts = with_exclusive_prefix_sum(
        pair_counts, "count", "smaller", within=["rank"], order=["next"], chunk=chunk
    )
    return salted_join(
        paired, pair_counts, ["pair", "rank", "next"], hot=find_hot_keys(paired, "pair")
    ).select(
        "pos",
        "length",
        (col("rank") + col("smaller")).alias("rank"),
        ((col("count") == 1) | (col("length") < 2 * width)).alias("settled"),
    )


def _build_rank_histories(symbols: DataFrame, chunk_bits: int) -> DataFrame:
    """Compute each suffix's ``ranks`` for prefix lengths 1, 2, 4, ... until its rank is final."""
    passes = [symbols.select("pos", "length", "rank", lit(False).alias("settled"))]
    while not (active_suffixes := passes[-1].filter(~col("settled"))).isEmpty():
        ranks = union_all(
            [*(prior_pass.filter("settled") for prior_pass in passes[1:-1]), passes[-1]]
        )
        passes.append(
            materialize(
                _prefix_doubling_step(
                    active_suffixes, ranks, 2 ** (len(passes) - 1), chunk_bits
                ),
                "suffix-ranks",
            )
        )
    all_ranks = union_all(
        [
            ranks.withColumn("number", lit(pass_idx))
            for pass_idx, ranks in enumerate(passes)
        ]
    )
    rank_by_pass = [
        F.max(when(col("number") == pass_idx, col("rank")))
        for pass_idx in range(len(passes))
    ]
    return all_ranks.groupBy("pos", "length").agg(
        array_compact(array(*rank_by_pass)).alias("ranks")
    )


def _extend_lcp(pairs: DataFrame) -> DataFrame:
    """Extend ``lcp`` by the largest power-of-two prefix length at which the two rank histories match."""
    rank_matches = zip_with(
        "own_ranks", "other_ranks", lambda left, right: left == right
    )
    num_matches = size(F.filter(rank_matches, lambda is_match: is_match))
    increment = when(
        col("agreeing") > 0, expr("shiftleft(1L, agreeing - 1)")
    ).otherwise(0)
    extended = pairs.withColumn("agreeing", coalesce(num_matches, lit(0)))
    extended = extended.withColumn("lcp", least(col("lcp") + increment, "limit"))
    is_done = (col("agreeing") <= 1) | (col("lcp") == col("limit"))
    return extended.select(
        "rank",
        "copies",
        "length",
        "own",
        "other",
        "limit",
        "lcp",
        is_done.alias("done"),
    )


def _with_lcp(entries: DataFrame, histories: DataFrame) -> DataFrame:
    """Compute each entry's ``lcp`` by binary lifting over the rank histories."""
    previous = entries.select(col("rank") + col("copies"), "own", "own_ranks", "length")
    pairs = entries.join(
        previous.toDF("rank", "other", "other_ranks", "limit"), "rank", "left"
    )
    pairs = pairs.withColumns({"limit": least("limit", "length"), "lcp": lit(0)})
    steps = [materialize(_extend_lcp(pairs), "common-prefixes")]
    while not (pairs := steps[-1].filter(~col("done"))).isEmpty():
        for side in ("own", "other"):
            side_ranks = histories.select("pos", col("ranks").alias(f"{side}_ranks"))
            pairs = pairs.withColumn("pos", col(side) + col("lcp")).join(
                side_ranks, "pos"
            )
        steps.append(materialize(_extend_lcp(pairs), "common-prefixes"))
    return union_all([step.filter("done") for step in steps]).select(
        "rank", "copies", "length", "lcp"
    )


def build_suffix_array(symbols: DataFrame) -> SuffixArray:
    """Build a suffix array from a materialized table of sequences with one row per symbol.

    ``pos`` is unique and consecutive within a sequence, ``length`` is the number of symbols from ``pos`` to
    the end of the sequence, and ``rank`` is the number of rows with a smaller symbol. The number of passes is
    logarithmic in the length of the longest repeat.
    """
    # Prefix sums over ranks are chunked. A chunk size of about sqrt(n) balances chunk count against chunk size.
    chunk_bits = (symbols.count().bit_length() + 1) // 2
    histories = materialize(
        _build_rank_histories(symbols, chunk_bits), "rank-histories"
    )
    suffixes = histories.withColumn("rank", element_at("ranks", -1))
    entries = suffixes.groupBy("rank", "length", col("ranks").alias("own_ranks"))
    entries = entries.agg(count("*").alias("copies"), F.min("pos").alias("own"))
    return SuffixArray(
        suffixes.select("pos", "rank"), _with_lcp(entries, histories), chunk_bits
    )
