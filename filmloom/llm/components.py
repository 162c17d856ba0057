"""Connected components of a document graph, using union-find within tasks and pointer jumping across tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from filmloom.llm.tasks import Columns, coalesce_batches, map_partitions
from filmloom.operators.joins import lookup_join
from filmloom.sources.scratch import IterationState, materialize

PARENT_POINTER_SCHEMA = "node long, parent long"
EDGE_BATCH_SIZE = 1_000_000


def build_spanning_stars(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Reduce edges to a spanning forest in which each ``node`` has its component's smallest node as ``parent``."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src_idx = endpoints[: len(src)]
    dst_idx = endpoints[len(src) :]
    parents = np.arange(len(nodes))
    while len(src_idx):
        np.minimum.at(
            parents, np.maximum(src_idx, dst_idx), np.minimum(src_idx, dst_idx)
        )
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[src_idx] != parents[dst_idx]
        src_idx = parents[src_idx[roots_differ]]
        dst_idx = parents[dst_idx[roots_differ]]
    is_child = parents != np.arange(len(nodes))
    return {"node": nodes[is_child], "parent": nodes[parents[is_child]]}


def _merge_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for edges in coalesce_batches(batches, EDGE_BATCH_SIZE):
        yield build_spanning_stars(edges["node"].to_numpy(), edges["parent"].to_numpy())


def _merge_pointers(pointers_df: DataFrame) -> DataFrame:
    return map_partitions(
        pointers_df.repartition("node").sortWithinPartitions("node"),
        _merge_stars,
        PARENT_POINTER_SCHEMA,
    )


def _find_unconverged_nodes(pointers_df: DataFrame) -> DataFrame:
    """Find nodes that have multiple parents, or both a parent and children.

    Each node is returned in the ``parent`` column, with its own smallest parent in ``above``.
    """
    as_child = struct(col("node").alias("id"), col("parent").alias("above"))
    as_parent = struct(col("parent").alias("id"), lit(None).cast("long").alias("above"))
    by_node = pointers_df.select(inline(array(as_child, as_parent))).groupBy("id")
    is_unconverged = (F.min("above") < F.max("above")) | (
        count("above").between(1, count("*") - 1)
    )
    unconverged_df = by_node.agg(
        F.min("above").alias("above"), is_unconverged.alias("mixed")
    ).filter("mixed")
    return unconverged_df.select(col("id").alias("parent"), "above")


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest reachable node. Roots are omitted.

    ``edges_df`` must match ``PARENT_POINTER_SCHEMA`` and should come from ``build_spanning_stars``. Each node then
    has one parent per task that processed it, regardless of its degree, which prevents skew when shuffling by node.
    """
    state = IterationState(_merge_pointers(edges_df), "pointers")
    while not (
        unconverged_df := materialize(_find_unconverged_nodes(state.table), "unsettled")
    ).isEmpty():
        joined_df = lookup_join(state.table, unconverged_df, "parent", "left")
        state.update(
            _merge_pointers(
                joined_df.select("node", coalesce("above", "parent").alias("parent"))
            )
        )
    # Deduplicate, since multiple tasks may emit the same parent for a node.
    return state.table.groupBy("node").agg(F.min("parent").alias("component"))
