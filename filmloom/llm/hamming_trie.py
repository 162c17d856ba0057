"""Self-join 64-bit fingerprints within a Hamming distance by traversing a binary trie against itself.

A trie node is the set of fingerprints that share a prefix. The traversal tracks node pairs with the Hamming
distance between their prefixes, and prunes a pair as soon as that distance exceeds the error budget.

The budget starts at zero and grows with depth. Split the bits into ``d + 1`` blocks: if two fingerprints
differ in at most ``d`` bits, there is a cyclic rotation of the blocks in which the first ``j`` always contain
fewer than ``j`` differences (the pigeonring principle; Qin and Xiao, VLDB 2018). One trie per rotation
therefore finds every pair, and subtries that differ in the first block are never compared.

Spark expands the top levels of the tries until each node pair fits in a task, and tasks traverse the rest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from filmloom.llm.arrays import lengths_to_offsets, run_start_mask
from filmloom.llm.components import (
    EDGE_BATCH_SIZE,
    PARENT_POINTER_SCHEMA,
    build_spanning_stars,
)
from filmloom.llm.tasks import Columns, coalesce_batches, map_partitions
from filmloom.operators.joins import lookup_join
from filmloom.operators.reshape import union_all
from filmloom.sources.scratch import materialize

FINGERPRINT_BITS = 64
LEVELS_PER_SPLIT = 4
ROW_BATCH_SIZE = 200_000
PAIRS_AT_ONCE = 250_000
NODE_PAIR_COLUMNS = ["low_prefix", "differing", "depth", "rotation"]


def _block_starts(max_distance: int) -> list[int]:
    return [
        FINGERPRINT_BITS * block // (max_distance + 1)
        for block in range(max_distance + 1)
    ]


def error_budget(depth: int, max_distance: int) -> int:
    """Return the number of mismatches allowed in the first ``depth`` bits."""
    return sum(start < depth for start in _block_starts(max_distance)[1:])


def _expand_child_pairs(
    pairs: np.ndarray, bit_prefix_sums: np.ndarray, budget: int
) -> np.ndarray:
    """Return the child node pairs that may still contain a match. A node is a range of the sorted fingerprints."""
    a_start, a_stop, b_start, b_stop, errors = pairs
    a_split = a_stop - (bit_prefix_sums[a_stop] - bit_prefix_sums[a_start])
    b_split = b_stop - (bit_prefix_sums[b_stop] - bit_prefix_sums[b_start])
    has_budget = errors < budget
    children = np.hstack(
        [
            [a_start, a_split, b_start, b_split, errors],
            [a_split, a_stop, b_split, b_stop, errors],
            np.array([a_start, a_split, b_split, b_stop, errors + 1])[:, has_budget],
            # Skip self-pairs, for which this would duplicate the previous case.
            np.array([a_split, a_stop, b_start, b_split, errors + 1])[
                :, has_budget & (a_start != b_start)
            ],
        ]
    )
    return children[:, (children[0] < children[1]) & (children[2] < children[3])]


def find_close_pairs(
    bits: np.ndarray, roots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of matching fingerprints under the root node pairs, in batches of bounded size.

    ``roots`` has four rows: start and stop of the left nodes, then start and stop of the right nodes.
    ``bits`` must be sorted in ascending order and unique within each node.
    """
    prefix_sums_by_depth = {}
    stack = [(0, np.vstack([roots, np.zeros_like(roots[0])]).astype(np.int32))]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left_idx = pairs[0, is_leaf_pair]
        right_idx = pairs[2, is_leaf_pair]
        is_match = (left_idx != right_idx) & (
            np.bitwise_count(bits[left_idx] ^ bits[right_idx]) <= max_distance
        )
        yield left_idx[is_match], right_idx[is_match]
        if is_leaf_pair.all():
            continue
        if depth not in prefix_sums_by_depth:
            prefix_sums_by_depth[depth] = lengths_to_offsets(
                bits >> np.uint64(FINGERPRINT_BITS - 1 - depth) & np.uint64(1) == 1
            ).astype(np.int32)
        children = _expand_child_pairs(
            pairs[:, ~is_leaf_pair],
            prefix_sums_by_depth[depth],
            error_budget(depth + 1, max_distance),
        )
        batch_starts = range(0, children.shape[1], PAIRS_AT_ONCE)
        stack += [
            (depth + 1, children[:, start : start + PAIRS_AT_ONCE])
            for start in batch_starts
        ]


def _build_root_pairs(rows: pa.Table) -> np.ndarray:
    """Build node pair ranges from sorted rows. The lower-prefix node comes first and may be paired with itself."""
    starts = np.flatnonzero(
        run_start_mask(*(rows[key].to_numpy() for key in NODE_PAIR_COLUMNS))
    )
    stops = np.append(starts[1:], len(rows))
    splits = starts + np.add.reduceat(
        rows["in_low"].to_numpy().astype(np.int64), starts
    )
    is_self_pair = rows["differing"].to_numpy()[starts] == 0
    roots = np.array([starts, splits, np.where(is_self_pair, starts, splits), stops])
    return roots[:, (roots[0] < roots[1]) & (roots[2] < roots[3])]


def _link_partition(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    for rows in coalesce_batches(batches, ROW_BATCH_SIZE, *NODE_PAIR_COLUMNS):
        nodes = rows["node"].to_numpy()
        left = right = nodes[:0]
        for left_idx, right_idx in find_close_pairs(
            rows["bits"].to_numpy().view(np.uint64),
            _build_root_pairs(rows),
            max_distance,
        ):
            left = np.append(left, nodes[left_idx])
            right = np.append(right, nodes[right_idx])
            if len(left) > len(rows) + EDGE_BATCH_SIZE:
                left, right = build_spanning_stars(left, right).values()
        yield build_spanning_stars(left, right)


def _rotate_left(fingerprint: Column, num_bits: int) -> Column:
    return shiftleft(fingerprint, num_bits).bitwiseOR(
        shiftrightunsigned(fingerprint, FINGERPRINT_BITS - num_bits)
    )


def _assign_node_pairs(df: DataFrame, depth: int) -> DataFrame:
    """Assign each row to a node pair: its ``depth``-bit prefix and that prefix XOR the ``differing`` mask."""
    prefix = col("bits").bitwiseAND(lit(-1 << (FINGERPRINT_BITS - depth)).cast("long"))
    low_prefix = least(prefix, prefix.bitwiseXOR(col("differing")))
    return df.withColumns(
        {"depth": lit(depth), "low_prefix": low_prefix, "in_low": prefix == low_prefix}
    )


def _expand_to_depth(
    df: DataFrame, depth: int, next_depth: int, max_distance: int
) -> DataFrame:
    """Replicate each row for each of its node pairs at ``next_depth`` that is within the error budget."""
    masks = [
        lit(mask << (FINGERPRINT_BITS - next_depth)).cast("long")
        for mask in range(1 << (next_depth - depth))
    ]
    exploded = df.withColumn(
        "differing",
        explode(array(*(col("differing").bitwiseOR(mask) for mask in masks))),
    )
    return _assign_node_pairs(
        exploded.filter(
            bit_count("differing") <= error_budget(next_depth, max_distance)
        ),
        next_depth,
    )


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, max_task_rows: int = 100_000
) -> DataFrame:
    """Return ``PARENT_POINTER_SCHEMA`` edges with the same connected components as the full set of matches.

    ``fingerprints`` must be materialized, with one row per distinct ``fingerprint`` and its ``node`` id.
    Trie node pairs with more than ``max_task_rows`` rows are recursively split into pairs of their
    descendants. Each task reduces its matches to a spanning forest.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}")
    rotations = array(
        *(
            _rotate_left(col("fingerprint"), start)
            for start in _block_starts(max_distance)
        )
    )
    df = fingerprints.select("node", posexplode(rotations).alias("rotation", "bits"))
    depth = FINGERPRINT_BITS // (max_distance + 1)
    ready_dfs = []
    df = _assign_node_pairs(df.withColumn("differing", lit(0).cast("long")), depth)
    while depth < FINGERPRINT_BITS:
        oversized_pairs = materialize(
            df.groupBy(NODE_PAIR_COLUMNS).count().filter(col("count") > max_task_rows),
            "crowded",
        )
        if oversized_pairs.isEmpty():
            break
        df = materialize(
            lookup_join(df, oversized_pairs, NODE_PAIR_COLUMNS, "left"), "trie-level"
        )
        ready_dfs.append(df.filter(col("count").isNull()).drop("count"))
        next_depth = min(FINGERPRINT_BITS, depth + LEVELS_PER_SPLIT)
        df = _expand_to_depth(
            df.filter(col("count").isNotNull()).drop("count"),
            depth,
            next_depth,
            max_distance,
        )
        depth = next_depth
    sorted_df = (
        union_all([*ready_dfs, df])
        .repartition(*NODE_PAIR_COLUMNS)
        .sortWithinPartitions(*NODE_PAIR_COLUMNS, "bits")
    )
    return map_partitions(
        sorted_df,
        partial(_link_partition, max_distance=max_distance),
        PARENT_POINTER_SCHEMA,
    )
