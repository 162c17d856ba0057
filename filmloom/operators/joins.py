"""Join operators that handle skewed keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and nothing
downstream reuses the partitioning, which rules out most joins against an aggregate. These operators
salt the hot keys instead, or replace the join with an aggregation. The choice of hot keys never affects
the result.

A side is broadcast only after its size has been checked. It then gets an explicit hint, because AQE might
otherwise fall back to an unsalted shuffle join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
)

from filmloom.operators.reshape import as_list, row_hash, union_all, unique_column_name
from filmloom.sources.scratch import materialize
from filmloom.sources.sizes import (
    broadcast_limit,
    with_join_hint,
    estimated_bytes,
    is_small,
    is_tiny,
    shuffle_partitions,
)

# Beyond this many hot keys, no remaining key can account for more than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
MIN_SAMPLE_BYTES = 256 << 10
SAMPLE_BYTES_PER_PARTITION = 4 << 10
# A Bloom filter row is a word index and a 64-bit word. A key set many times the filter's size would saturate it.
SIEVE_ROW_BYTES = 16
MAX_KEY_BYTES_PER_SIEVE_BYTE = 16
# Types for which equal values always have equal hashes.
BLOOM_FILTER_TYPES = {"string", "boolean", "int", "bigint"}


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key``, including null, estimated from a sample to fill over half a shuffle partition.

    This scans the column, so ``df`` should be materialized. Small inputs are not scanned.
    """
    keys_df = df.select(key)
    if is_small(keys_df):
        return []
    num_partitions = shuffle_partitions(df.sparkSession)
    sample_bytes = max(MIN_SAMPLE_BYTES, SAMPLE_BYTES_PER_PARTITION * num_partitions)
    sample = keys_df.sample(
        min(1.0, sample_bytes / max(estimated_bytes(keys_df), 1)), seed=0
    )
    # The rollup adds a grand total row with a null key, which sorts first and gives the sample size.
    counts = sample.rollup(key).count().orderBy(desc("count"), asc_nulls_first(key))
    top_counts = counts.limit(MAX_HOT_KEYS + 1).collect()
    return [
        value
        for value, count in top_counts[1:]
        if 2 * num_partitions * count > top_counts[0]["count"]
    ]


def _salt_columns(df: DataFrame, key_col: str, hot: Sequence) -> tuple[Column, Column]:
    """Return the salt expression for ``df`` and the exploded salts that replicate the other side of the join."""
    key = col(key_col)
    num_salts = shuffle_partitions(df.sparkSession)
    is_hot = key.isin([value for value in hot if value is not None])
    bucket = pmod(row_hash(df), lit(num_salts)).cast("int")
    # Null keys never match, so they are salted without replicating the other side.
    row_salt = when(is_hot | key.isNull(), bucket).otherwise(0)
    return row_salt, explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))


def salted_join(
    df: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    hot: Sequence,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting hot keys to spread them across all partitions.

    ``hot`` lists values of the first join key. Their rows are salted with a hash of the whole row, so task
    retries are deterministic, and the matching rows in ``other`` are replicated for every salt. Without
    hot keys this is a plain join.
    """
    keys = as_list(on)
    if not hot:
        return df.join(other, keys, how)
    salt_col = unique_column_name(df, "salt")
    row_salt, exploded_salts = _salt_columns(df, keys[0], hot)
    return (
        df.withColumn(salt_col, row_salt)
        .join(other.withColumn(salt_col, exploded_salts), [*keys, salt_col], how)
        .drop(salt_col)
    )


class CachedJoinSide:
    """A materialized table that is joined repeatedly on the same ``key``, as in an iterative job.

    It is salted, shuffled and sorted once and stays cached until ``close``, so each join shuffles only the other side.
    """

    def __init__(self, df: DataFrame, key: str):
        self._key = key
        self._salt = unique_column_name(df, "salt")
        row_salt, self._copied = _salt_columns(df, key, find_hot_keys(df, key))
        partitioned = df.withColumn(self._salt, row_salt).repartition(
            shuffle_partitions(df.sparkSession), key, self._salt
        )
        self._rows = partitioned.sortWithinPartitions(key, self._salt).persist()
        # Populate the cache eagerly; the planner cannot rely on its partitioning until then.
        self._rows.count()

    def join(self, other: DataFrame) -> DataFrame:
        """Return the inner join with ``other``, which should have few rows per key."""
        replicated_df = other.withColumn(self._salt, self._copied).hint("merge")
        return self._rows.join(replicated_df, [self._key, self._salt]).drop(self._salt)

    def close(self) -> None:
        self._rows.unpersist()


def can_bloom_filter(df: DataFrame, keys_df: DataFrame) -> bool:
    """Return whether ``apply_bloom_filter`` can filter ``df`` by these keys within the broadcast limit."""
    compatible = (
        set(keys_df.dtypes) <= set(df.dtypes)
        and {dtype for _, dtype in keys_df.dtypes} <= BLOOM_FILTER_TYPES
    )
    return compatible and estimated_bytes(
        keys_df
    ) <= MAX_KEY_BYTES_PER_SIEVE_BYTE * broadcast_limit(df.sparkSession)


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df``, without shuffling it, to rows that may match the materialized ``keys_df`` on all its columns.

    The Bloom filter can be broadcast even when the keys cannot. It allows false positives, so an exact join must
    follow. If there are too many keys even for a Bloom filter, ``df`` is returned unfiltered.
    """
    if not can_bloom_filter(df, keys_df):
        return df
    num_words = max(
        1,
        min(estimated_bytes(keys_df), broadcast_limit(df.sparkSession))
        // SIEVE_ROW_BYTES,
    )
    key_hash = row_hash(keys_df)
    index_col = unique_column_name(df, "word_no")
    bits_col = unique_column_name(df, "bits")
    word_index = shiftrightunsigned(key_hash, 12) % num_words
    first_bit, second_bit = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    one = lit(1).cast("long")
    mask = call_function("shiftleft", one, first_bit).bitwiseOR(
        call_function("shiftleft", one, second_bit)
    )
    bloom_filter = keys_df.groupBy(word_index.alias(index_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    return df.join(
        broadcast(bloom_filter),
        (word_index == col(index_col)) & (col(bits_col).bitwiseAND(mask) == mask),
        "left_semi",
    )


def _should_prefilter(other: DataFrame, keys_df: DataFrame) -> bool:
    if is_tiny(other) or not is_small(keys_df):
        return False
    return not is_small(other) or 2 * estimated_bytes(keys_df) < estimated_bytes(other)


def lookup_join(
    df: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``other``, which has few rows per key, using the cheapest strategy for their sizes.

    If ``df`` has few keys, they are broadcast to filter ``other`` at the scan, before any aggregation.
    Otherwise a small ``other`` is broadcast, and two large tables are shuffled with the hot keys salted. A much
    larger ``other`` is prefiltered with ``apply_bloom_filter``. The keys are read from ``df``, which should be
    materialized, or from ``source``, the materialized table that ``df`` derives from.
    """
    keys = as_list(on)
    keys_df = (df if source is None else source).select(keys[0])
    if _should_prefilter(other, keys_df):
        return df.join(other.join(broadcast(keys_df), keys[0], "left_semi"), keys, how)
    if is_small(other):
        return df.join(broadcast(other), keys, how)
    candidates = (
        apply_bloom_filter(other, keys_df)
        if 4 * estimated_bytes(keys_df) < estimated_bytes(other)
        else other
    )
    return salted_join(
        df,
        with_join_hint(candidates, like=other),
        keys,
        how,
        hot=find_hot_keys(keys_df, keys[0]),
    )


def materialize_and_join(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` on a derived ``df``, materializing it first to measure its size unless ``other`` is tiny."""
    return lookup_join(
        df if is_tiny(other) else materialize(df, "rows"), other, on, how
    )


def semi_join(df: DataFrame, key: str, known_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in the single-column ``known_ids``. ``df`` should have few rows per key."""
    known_ids = known_ids.toDF(key)
    return df.join(
        broadcast(known_ids) if is_small(known_ids) else known_ids.distinct(),
        key,
        "left_semi",
    )


def find_missing_ids(
    known_ids: DataFrame, referencing_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Return each ``id`` in the single-column ``referencing_dfs`` that is missing from ``known_ids``.

    Bit ``i`` of ``used_by`` is set if table ``i`` contains the ID. One aggregation covers all tables, so the
    known IDs are read once and duplicate IDs are combined before the shuffle.
    """
    tagged_dfs = [
        ids.toDF("id").withColumn("used_by", lit(1 << bit).cast("long"))
        for bit, ids in enumerate([*referencing_dfs, known_ids])
    ]
    usage = union_all(tagged_dfs).groupBy("id").agg(bit_or("used_by").alias("used_by"))
    return usage.filter(col("used_by") < (1 << len(referencing_dfs)))


def drop_orphans(
    df: DataFrame, key: str, known_ids: DataFrame, *, source: DataFrame
) -> DataFrame:
    """Drop rows whose ``key`` is not in the single-column ``known_ids``. Optimized for few orphans.

    If ``known_ids`` is too large to broadcast, it is not joined to ``df``. Instead, the few *missing* IDs
    are found first in ``source``, the materialized table that ``df`` derives from. They are broadcast for
    an anti join if they fit, so ``df`` is usually not shuffled.
    """
    known_ids = known_ids.toDF(key)
    if is_small(known_ids):
        return df.join(broadcast(known_ids), key, "left_semi").select(*df.columns)
    orphan_ids = materialize(
        find_missing_ids(known_ids, [source.select(key)]).select(col("id").alias(key)),
        "orphans",
    )
    non_null_df = df.filter(col(key).isNotNull())
    return lookup_join(non_null_df, orphan_ids, key, "left_anti", source=source).select(
        *df.columns
    )
