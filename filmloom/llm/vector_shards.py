"""Split vectors into overlapping shards with hierarchical k-means until each shard fits in a single task."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from filmloom.llm.arrays import lengths_to_offsets, mix64
from filmloom.llm.tasks import Columns, map_cogroups, map_groups
from filmloom.llm.texts import Texts, binary_array
from filmloom.llm.vamana import k_means
from filmloom.operators.joins import lookup_join
from filmloom.operators.reshape import union_all
from filmloom.sources.scratch import materialize

MEMBER_SCHEMA = "shard string, node long, vector binary, is_home boolean"
CENTROID_SCHEMA = "shard string, parts long, centroids binary"
OVERLAP = 2
MIN_CHILDREN, MAX_CHILDREN = 8, 256
ROWS_PER_PART = 20_000


def pack_unit_vectors(vectors: pa.ListArray) -> pa.Array:
    """L2-normalize non-zero vectors and pack them as float64 bytes, which Spark transfers far faster than arrays."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    bounds = lengths_to_offsets(lengths)
    # Rescale by a power of two first to avoid overflow when squaring.
    values = np.ldexp(
        values,
        -np.repeat(
            np.frexp(np.maximum.reduceat(np.abs(values), bounds[:-1]))[1], lengths
        ),
    )
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, bounds[:-1])), lengths)
    return binary_array(values, bounds * values.itemsize)


def unpack_unit_vectors(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unpack equal-length vectors from ``pack_unit_vectors`` into a matrix with one row per vector."""
    return np.frombuffer(Texts.of(packed).data).reshape(len(packed), -1)


def _fit_centroids(sample: pa.Table, max_rows: int) -> Columns:
    """Fit the centroids shared by all parts of one shard, targeting child shards that average half of ``max_rows``."""
    sample, row_count = sample.sort_by("node"), sample["count"][0].as_py()
    num_clusters = int(
        np.clip(2 * OVERLAP * row_count // max_rows, MIN_CHILDREN, MAX_CHILDREN)
    )
    centroids = k_means(unpack_unit_vectors(sample["vector"]), num_clusters)
    return {
        "shard": sample["shard"][:1],
        "parts": sample["parts"][:1],
        "centroids": [centroids.tobytes()],
    }


def _assign_to_shards(rows: pa.Table, fitted: pa.Table, level: int) -> Columns:
    points = unpack_unit_vectors(rows["vector"])
    centroids = np.frombuffer(fitted["centroids"][0].as_buffer()).reshape(
        -1, points.shape[1]
    )
    # Jitter spreads out vectors that k-means cannot separate. It grows with each level so that splitting terminates.
    jitter = (
        mix64(
            mix64(rows["node"].to_numpy(), level)[:, None]
            + np.arange(len(centroids), dtype=np.uint64)
        )
        / 2.0**64
    )
    nearest = np.argsort(10.0 ** (level - 12) * jitter - points @ centroids.T, axis=1)[
        :, :OVERLAP
    ]
    replicas = rows.take(np.repeat(np.arange(len(rows)), nearest.shape[1]))
    parent = rows["shard"][0].as_py()
    is_home = rows["is_home"].to_numpy()[:, None] & (np.arange(nearest.shape[1]) == 0)
    shards = [f"{parent}/{child}" for child in nearest.ravel()]
    return {
        "shard": shards,
        "node": replicas["node"],
        "vector": replicas["vector"],
        "is_home": is_home.ravel(),
    }


def _split_shards(
    members: DataFrame, level: int, max_rows: int, sample_rows: int
) -> DataFrame:
    """Split shards of ``count`` rows and return the child shards' members. Salting spreads each shard across tasks."""
    node_hash = xxhash64("node", lit(level))
    salted = members.withColumn("parts", ceil(col("count") / ROWS_PER_PART)).withColumn(
        "part", pmod(node_hash, "parts")
    )
    sample = salted.filter(pmod(node_hash, "count") < sample_rows)
    centroids = map_groups(
        sample, "shard", partial(_fit_centroids, max_rows=max_rows), CENTROID_SCHEMA
    )
    centroids = materialize(centroids, "centroids").withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    return map_cogroups(
        salted,
        centroids,
        ["shard", "part"],
        partial(_assign_to_shards, level=level),
        MEMBER_SCHEMA,
    )


def build_overlapping_shards(
    vectors: DataFrame, max_rows: int, sample_rows: int = 10_000
) -> DataFrame:
    """Assign vectors to overlapping shards of at most ``max_rows`` rows, returning ``MEMBER_SCHEMA`` rows.

    ``vectors`` is a materialized DataFrame of ``shard``, ``node`` and ``vector`` (from ``pack_unit_vectors``).
    An oversized shard is clustered on a sample of about ``sample_rows`` rows, and each of its vectors is assigned
    to the two nearest clusters. A vector's home shard is the one reached via the nearest cluster at every level.
    """
    members = vectors.select("shard", "node", "vector", lit(True).alias("is_home"))
    leaf_dfs = []
    while True:
        oversized = materialize(
            members.groupBy("shard").count().filter(col("count") > max_rows), "crowded"
        )
        if oversized.isEmpty():
            return union_all([*leaf_dfs, members])
        with_counts = lookup_join(members, oversized, "shard", "left")
        children = _split_shards(
            with_counts.filter(col("count").isNotNull()),
            len(leaf_dfs),
            max_rows,
            sample_rows,
        )
        leaf_dfs.append(with_counts.filter(col("count").isNull()).drop("count"))
        members = materialize(children, "shards")
