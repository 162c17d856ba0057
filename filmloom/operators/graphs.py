"""Pointer chain resolution and connected components in a logarithmic number of iterations.

Every iteration is materialized in the shared scratch folder, so losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from filmloom.operators.joins import (
    materialize_and_join,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from filmloom.sources.scratch import IterationState, materialize
from filmloom.sources.sizes import is_small


def follow_pointers(pointers: DataFrame, max_hops: int) -> DataFrame:
    """Follow pointers from ``node`` to ``target`` transitively, for at most ``max_hops`` hops.

    Returns ``node``, the ``target`` reached and the number of ``hops``.
    """
    successors = pointers.select(
        col("node").alias("target"), col("target").alias("next")
    )
    paths = pointers.select("node", "target", lit(1).alias("hops"))
    for _ in range(max_hops - 1):
        paths = materialize_and_join(paths, successors, "target", "left").select(
            "node",
            coalesce("next", "target").alias("target"),
            (col("hops") + col("next").isNotNull().cast("int")).alias("hops"),
        )
    return paths


def _double_pointers(chains: DataFrame) -> DataFrame:
    """Return the unresolved chains, each extended by the chain that starts at its target."""
    successors = chains.select(
        col("node").alias("target"), struct("target", "hops", "ended").alias("next")
    )
    return lookup_join(
        chains.filter(~col("ended")), successors, "target", "left"
    ).select(
        "node",
        coalesce("next.target", "target").alias("target"),
        (col("hops") + coalesce("next.hops", lit(0))).alias("hops"),
        coalesce("next.ended", lit(True)).alias("ended"),
    )


def resolve_chain_ends(pointers: DataFrame) -> DataFrame:
    """Use pointer doubling to resolve each ``node`` to its terminal ``target``, which has no outgoing pointer.

    Returns a materialized table of ``node``, ``target`` and ``hops``. The last two are null for a node that
    is on a cycle or leads into one.
    """
    initial = pointers.select(
        "node", "target", lit(1).cast("long").alias("hops"), lit(False).alias("ended")
    )
    state = IterationState(initial, "chains")
    prev_unresolved = None
    # Iteration p resolves all chains shorter than 2^p hops. If it resolves none, no longer ones exist either.
    while (num_unresolved := state.table.filter(~col("ended")).count()) not in (
        0,
        prev_unresolved,
    ):
        prev_unresolved = num_unresolved
        state.update(
            state.table.filter("ended").unionByName(_double_pointers(state.table))
        )
    return state.table.select(
        "node",
        *(when(col("ended"), col(name)).alias(name) for name in ("target", "hops")),
    )


def to_undirected_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return the distinct edges in both directions as ``node`` and ``neighbour``, excluding self-loops."""
    forward = struct(col(src_col).alias("node"), col(dst_col).alias("neighbour"))
    backward = struct(col(dst_col).alias("node"), col(src_col).alias("neighbour"))
    return (
        edges.filter(col(src_col) != col(dst_col))
        .select(inline(array(forward, backward)))
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``degree`` and ``leader``: the node with the lowest hash among it and its neighbours."""
    node, neighbour = (
        struct(xxhash64(name, lit(seed)), col(name).alias("id"))
        for name in ("node", "neighbour")
    )
    return edges.groupBy("node").agg(
        F.min(least(node, neighbour))["id"].alias("leader"), count("*").alias("degree")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader. ``edges`` is symmetric, so both endpoints have the same hot keys."""
    hot_keys = [] if is_small(leaders) else find_hot_keys(edges, "node")
    canonical_edges = edges.filter(col("node") < col("neighbour"))
    for endpoint in ("node", "neighbour"):
        canonical_edges = salted_join(
            canonical_edges,
            leaders.select("node", "leader").toDF(endpoint, f"{endpoint}_leader"),
            endpoint,
            hot=hot_keys,
        )
    return to_undirected_edges(canonical_edges, "node_leader", "neighbour_leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree``, ``component`` and the component's ``size``.

    Expects the output of ``to_undirected_edges``. A component is identified by its smallest node. Randomised
    contraction (Bögeholz, Brand and Todor, ICDE 2020) merges every node into its leader, which shrinks any
    graph by a constant factor on average.
    """
    graph = IterationState(edges, "graph")
    leader_mappings = []
    while not leader_mappings or not graph.table.isEmpty():
        leader_mappings.append(
            materialize(
                _select_leaders(graph.table, seed=len(leader_mappings)), "leaders"
            )
        )
        graph.update(_contract_edges(graph.table, leader_mappings[-1]))

    # Compose the mappings in reverse order to keep all but the final join small.
    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        final_leaders = labels.select(
            col("node").alias("leader"), col("leader").alias("final")
        )
        joined = lookup_join(mapping, final_leaders, "leader", "left")
        labels = materialize(
            joined.select(
                "node", coalesce("final", "leader").alias("leader"), "degree"
            ),
            "labels",
        )
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(labels, components, "leader").drop("leader")
