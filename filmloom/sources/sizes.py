"""Size checks for choosing between query plans for small and large inputs.

All checks respect ``spark.sql.autoBroadcastJoinThreshold``. Setting it to -1 forces the large-input
plans, which lets the tests exercise them with only a few rows.
"""

from pyspark.sql import DataFrame, SparkSession

# Below this size, scheduling another stage takes longer than processing the table.
TINY_BYTES = 2 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, which uses file sizes and ignores filter selectivity."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum partition size in bytes when reading splittable files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def is_tiny(df: DataFrame) -> bool:
    """Return whether ``df`` is so small that broadcasting it directly is cheaper than reducing it first."""
    return estimated_bytes(df) <= min(broadcast_limit(df.sparkSession), TINY_BYTES)


def with_join_hint(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Return ``df`` with a hint for the cheapest join strategy that its size allows.

    Small tables are broadcast. Tables with small partitions use a shuffled hash join, which avoids
    sorting either side. ``df`` must have few rows per join key to avoid partition skew.
    Join output sizes cannot be estimated, so in that case pass a stored table of the same size as ``like``.
    """
    size_bytes = estimated_bytes(df if like is None else like)
    threshold = broadcast_limit(df.sparkSession)
    if size_bytes <= threshold:
        return df.hint("broadcast")
    if size_bytes <= threshold * shuffle_partitions(df.sparkSession):
        return df.hint("shuffle_hash")
    return df
