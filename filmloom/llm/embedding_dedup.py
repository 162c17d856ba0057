"""Find near-duplicate embeddings by range search on a robust-pruned graph, as in DiskANN.

1. Identical vectors collapse into one node, and each label's nodes are clustered into overlapping shards.
2. Each shard builds a graph (see ``vamana``). A node's adjacency lists are merged across shards.
3. Every node is used as a query. A greedy search starts from its shards' medoids and the node itself, then
   expands through all nodes in range. If a node in range has edges in another shard, the query is forwarded
   to that shard. This repeats until no query has a shard left to visit.
4. Recall is audited against brute-force results for a sample of nodes.

Matching pairs are never shuffled: each task counts them and reduces them to a spanning forest.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    flatten,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from filmloom.llm.arrays import (
    lengths_to_offsets,
    list_array,
    segment_ids,
    concat_ranges,
    nonzero_2d,
)
from filmloom.llm.components import find_connected_components, build_spanning_stars
from filmloom.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    map_partitions,
    split_batches,
)
from filmloom.llm.vamana import (
    NO_NODE,
    GraphSettings,
    RangeSearch,
    build_graph,
    build_entry_points,
)
from filmloom.llm.vector_shards import (
    build_overlapping_shards,
    pack_unit_vectors,
    unpack_unit_vectors,
)
from filmloom.operators.joins import lookup_join
from filmloom.operators.reshape import union_all
from filmloom.sources.scratch import materialize
from filmloom.sources.sizes import shuffle_partitions

DIGEST_COLUMNS = ["digest", "second_digest"]
NODE_SCHEMA = "node long, digest long, second_digest long, shard string, vector binary, first long, copies long"
ADJACENCY_SCHEMA = "shard string, node long, is_home boolean, is_medoid boolean, neighbours array<long>"
SEARCH_RESULT_SCHEMA = (
    "shard string, visits array<struct<node: long, found: long>>, stars array<struct<node: long, parent: long>>, "
    "onward array<struct<node: long, shard: string, entry: long>>"
)
AUDITED_ROWS_AT_ONCE = 2_000
AUDITED_QUERIES_AT_ONCE = 1_000
# Each increment of the audit sample is broadcast, so a large sample takes several passes.
MAX_AUDIT_STEP = 16_000


def _records(**columns) -> pa.ListArray:
    """Pack the columns into a single row containing a list of structs."""
    records = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return list_array(np.array([len(records)]), records)


def _partition_by_shard(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Repartition by shard with a fixed count: shards are compute-heavy, so they must not be coalesced by size."""
    return df.repartition(shuffle_partitions(df.sparkSession), "shard", *extra_keys)


def _build_shard_graph(members: pa.Table, settings: GraphSettings) -> Columns:
    members = members.sort_by("node")
    graph, medoids = build_graph(unpack_unit_vectors(members["vector"]), settings)
    neighbours = list_array(
        (graph != NO_NODE).sum(axis=1),
        members["node"].to_numpy()[graph[graph != NO_NODE]],
    )
    member_columns = {name: members[name] for name in ("shard", "node", "is_home")}
    return member_columns | {
        "is_medoid": np.isin(np.arange(len(members)), medoids),
        "neighbours": neighbours,
    }


def _build_union_graph(
    nodes: DataFrame, members: DataFrame, settings: GraphSettings
) -> DataFrame:
    """Return one row per node and shard, with the node's merged ``neighbours`` and the list of its ``shards``."""
    adjacency = map_groups(
        _partition_by_shard(members),
        "shard",
        partial(_build_shard_graph, settings=settings),
        ADJACENCY_SCHEMA,
    )
    merged = adjacency.groupBy("node").agg(
        array_distinct(flatten(collect_list("neighbours"))).alias("neighbours"),
        collect_list(struct("shard", "is_home", "is_medoid")).alias("places"),
    )
    enriched = merged.join(nodes.select("node", "vector", "first", "copies"), "node")
    return enriched.select(
        "*", col("places.shard").alias("shards"), inline("places")
    ).drop("places")


def _get_local_edges(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the union graph's edges within a shard as row indices. The shard must be sorted by node."""
    nodes = shard["node"].to_numpy()
    neighbours = shard["neighbours"].combine_chunks()
    targets = neighbours.flatten().to_numpy()
    is_local = np.isin(targets, nodes)
    return segment_ids(neighbours.value_lengths().to_numpy())[
        is_local
    ], np.searchsorted(nodes, targets[is_local])


class _ShardEntryPoints:
    """Tracks one in-range entry node per query for each shard that contains a match."""

    def __init__(self, shard: pa.Table, queries: np.ndarray):
        shards = shard["shards"].combine_chunks()
        self._queries = queries
        self._nodes = shard["node"].to_numpy()
        self._counts = shards.value_lengths().to_numpy()
        self._shards = shards.flatten().dictionary_encode()
        self._entries = np.full(
            (len(queries), len(self._shards.dictionary)), NO_NODE, np.int32
        )

    def add(self, query: np.ndarray, member: np.ndarray) -> None:
        counts = self._counts[member]
        shard = self._shards.indices.to_numpy()[
            concat_ranges(lengths_to_offsets(self._counts)[member], counts)
        ]
        self._entries[np.repeat(query, counts), shard] = np.repeat(member, counts)

    def records(self) -> pa.ListArray:
        query, shard = np.nonzero(self._entries != NO_NODE)
        entry_nodes = self._nodes[self._entries[query, shard]]
        return _records(
            node=self._queries[query],
            shard=self._shards.dictionary.take(shard),
            entry=entry_nodes,
        )


def _search_shard(
    queries: pa.Table, shard: pa.Table, settings: GraphSettings, min_cosine: float
) -> Columns:
    """Run the range queries against one shard. A match counts only in its home shard, to avoid double counting."""
    shard = shard.sort_by("node")
    query_nodes = queries["node"].to_numpy()
    nodes = shard["node"].to_numpy()
    query_keys = queries["first"].to_numpy()
    member_keys = shard["first"].to_numpy()
    weights = shard["copies"].to_numpy() * shard["is_home"].to_numpy()
    search = RangeSearch(
        unpack_unit_vectors(shard["vector"]),
        *_get_local_edges(shard),
        settings,
        min_cosine,
    )
    entry_points = build_entry_points(
        np.flatnonzero(shard["is_medoid"]),
        np.searchsorted(nodes, queries["entry"].to_numpy()),
    )

    link_counts = np.zeros(len(queries), np.int64)
    stars = []
    next_entry_points = _ShardEntryPoints(shard, query_nodes)
    for batch, in_range in search(unpack_unit_vectors(queries["vector"]), entry_points):
        in_range &= query_nodes[batch, None] != nodes
        link_counts[batch] = in_range @ weights
        row, member = nonzero_2d(in_range)
        stars.append(
            list(
                build_spanning_stars(
                    query_keys[batch[row]], member_keys[member]
                ).values()
            )
        )
        next_entry_points.add(batch[row], member)
    return {
        "shard": shard["shard"][:1],
        "visits": _records(node=query_nodes, found=link_counts),
        "stars": _records(**build_spanning_stars(*np.hstack(stars))),
        "onward": next_entry_points.records(),
    }


def _range_search(
    nodes: DataFrame, graph: DataFrame, search: Callable[..., Columns], max_rows: int
) -> DataFrame:
    """Search across shards and return ``SEARCH_RESULT_SCHEMA`` rows. Queries to a hot shard are split across tasks."""

    def search_members(shard: pa.Table) -> Columns:
        return search(shard.append_column("entry", shard["node"]), shard)

    pass_results = [
        materialize(
            map_groups(
                _partition_by_shard(graph),
                "shard",
                search_members,
                SEARCH_RESULT_SCHEMA,
            ),
            "found",
        )
    ]
    while True:
        visited = union_all(pass_results).select(
            "shard", explode("visits.node").alias("node")
        )
        frontier = (
            pass_results[-1]
            .select(inline("onward"))
            .groupBy("node", "shard")
            .agg(F.min("entry").alias("entry"))
        )
        frontier = materialize(
            frontier.join(visited, ["node", "shard"], "left_anti"), "visits"
        )
        if frontier.isEmpty():
            return union_all(pass_results)
        salt_counts = materialize(
            frontier.groupBy("shard").agg(ceil(count("*") / max_rows).alias("parts")),
            "parts",
        )
        queries = lookup_join(frontier, salt_counts, "shard").join(
            nodes.select("node", "vector", "first"), "node"
        )
        queries = materialize(
            queries.withColumn("part", pmod(xxhash64("node"), "parts")), "queries"
        )
        replicated_graph = graph.join(salt_counts, "shard").withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        )
        cogroup_inputs = _partition_by_shard(queries, "part"), _partition_by_shard(
            replicated_graph, "part"
        )
        pass_results.append(
            materialize(
                map_cogroups(
                    *cogroup_inputs, ["shard", "part"], search, SEARCH_RESULT_SCHEMA
                ),
                "found",
            )
        )


def _count_links_brute_force(
    batches: Iterator[pa.RecordBatch], audited: Broadcast, min_cosine: float
) -> Iterator[Columns]:
    link_counts = {
        shard: np.zeros(len(query_nodes), np.int64)
        for shard, (query_nodes, _) in audited.value.items()
    }
    for batch in split_batches(batches, AUDITED_ROWS_AT_ONCE):
        for shard in audited.value.keys() & set(batch["shard"].unique().to_pylist()):
            query_nodes, query_vectors = audited.value[shard]
            rows = batch.filter(pc.equal(batch["shard"], shard))
            vectors = unpack_unit_vectors(rows["vector"])
            nodes = rows["node"].to_numpy()
            copies = rows["copies"].to_numpy()
            for start in range(0, len(query_nodes), AUDITED_QUERIES_AT_ONCE):
                query_slice = slice(start, start + AUDITED_QUERIES_AT_ONCE)
                is_linked = (query_vectors[query_slice] @ vectors.T >= min_cosine) & (
                    query_nodes[query_slice, None] != nodes
                )
                link_counts[shard][query_slice] += is_linked @ copies
    for shard, (query_nodes, _) in audited.value.items():
        if (has_links := link_counts[shard] > 0).any():
            yield {
                "node": query_nodes[has_links],
                "links": link_counts[shard][has_links],
            }


def _count_ground_truth_links(
    nodes: DataFrame, sample: pa.Table, min_cosine: float
) -> DataFrame:
    """Count the true ``links`` of each sampled ``node``, excluding exact duplicates. Nodes with none are omitted."""
    sample_by_shard = {
        shard: sample.filter(pc.equal(sample["shard"], shard))
        for shard in sample["shard"].unique().to_pylist()
    }
    audited = {
        shard: (rows["node"].to_numpy(), unpack_unit_vectors(rows["vector"]))
        for shard, rows in sample_by_shard.items()
    }
    count_links = partial(
        _count_links_brute_force,
        audited=nodes.sparkSession.sparkContext.broadcast(audited),
        min_cosine=min_cosine,
    )
    return (
        map_partitions(nodes, count_links, "node long, links long")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def _build_audit_sample(
    nodes: DataFrame, min_cosine: float, audit_size: int, audit_linked: int
) -> DataFrame:
    """Count true links for a seeded sample, growing it until ``audit_linked`` nodes have links or all are sampled."""
    num_buckets = max(1, nodes.count())
    bucket = pmod(xxhash64(*DIGEST_COLUMNS), lit(num_buckets))
    pass_results, start, num_linked = [], 0, 0
    while num_linked < audit_linked and start < num_buckets:
        stop = start + max(audit_size, min(start, MAX_AUDIT_STEP))
        sample = (
            nodes.filter(bucket.between(start, stop - 1))
            .select("node", "shard", "vector")
            .toArrow()
        )
        pass_results.append(
            materialize(
                _count_ground_truth_links(nodes, sample, min_cosine), "true-links"
            )
        )
        start = stop
        num_linked = num_linked + pass_results[-1].count()
    return union_all(pass_results)


def _compute_recall(ground_truth: DataFrame, link_counts: DataFrame) -> float | None:
    """Return the mean recall per sampled node, or None if the sample has no true links."""
    return (
        ground_truth.join(link_counts, "node")
        .agg(avg(col("found") / col("links")))
        .first()[0]
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _with_shard_and_digest(df: DataFrame) -> DataFrame:
    """Add an initial ``shard`` and a digest (null if invalid) to rows of ``id``, ``vector`` and ``label``."""
    is_valid = (
        col("id").isNotNull()
        & col("label").isNotNull()
        & _is_valid_vector(col("vector"))
    )
    df = df.withColumns(
        {
            "usable": is_valid,
            "shard": to_json(struct("label", size("vector").alias("length"))),
        }
    )
    digests = (
        when(col("usable"), xxhash64(lit(seed), "shard", "vector"))
        for seed in range(len(DIGEST_COLUMNS))
    )
    return df.withColumns(dict(zip(DIGEST_COLUMNS, digests)))


def _pack_vector_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        yield dict(zip(batch.column_names, batch.columns)) | {
            "vector": pack_unit_vectors(batch["vector"])
        }


def _nodes(df: DataFrame) -> DataFrame:
    """Deduplicate valid vectors per label into ``NODE_SCHEMA`` rows with min id (``first``) and count (``copies``)."""
    grouped = df.filter("usable").groupBy(*DIGEST_COLUMNS, "shard")
    nodes = grouped.agg(
        first("vector").alias("vector"),
        F.min("id").alias("first"),
        count("*").alias("copies"),
    )
    return map_partitions(
        nodes.withColumn("node", monotonically_increasing_id()),
        _pack_vector_batches,
        NODE_SCHEMA,
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    min_cosine: float = 0.98,
    settings: GraphSettings = GraphSettings(),
    max_shard_rows: int = 4_096,
    audit_size: int = 1_000,
    audit_linked: int = 100,
    min_recall: float = 0.9,
    attempts: int = 3,
) -> DataFrame:
    """Return each vector's integer ``key``, ``n_links``, ``component_id``, ``kept`` and ``audit_recall``.

    Vectors with the same dimension and ``label`` (pass None to ignore labels) are linked if the search finds
    the pair and their double-precision cosine similarity is at least ``min_cosine``. The smallest key in each
    connected component is used as its id and marked as kept.

    The audit compares about ``audit_size`` distinct vectors with all others, growing the sample until
    ``audit_linked`` of them have a true link or all are sampled. Recall is the fraction of true links found,
    averaged over these vectors, and is null if the table has no links other than exact duplicates. If it is
    below ``min_recall``, the graph is rebuilt twice as wide. Raises ``RuntimeError`` if all ``attempts`` fail.

    A row has no links if its key, label or vector is null, or if the vector is empty, all zeros or contains a
    null or non-finite element. Duplicate rows are all returned and count as linked to each other. Rows that
    share a key may have their components merged. Other columns are ignored, and empty input returns no rows.
    """
    if max_shard_rows < 16 or min(attempts, audit_size, audit_linked) < 1:
        raise ValueError(
            "max_shard_rows must be at least 16, and attempts, audit_size and audit_linked at least 1"
        )
    input_columns = (
        col(key).cast("long"),
        col(vector).cast("array<double>"),
        col(label) if label else lit(0),
    )
    hashed = _with_shard_and_digest(
        embeddings.select(*input_columns).toDF("id", "vector", "label")
    )
    nodes = materialize(_nodes(hashed), "vectors")

    members = build_overlapping_shards(nodes, max_shard_rows)
    ground_truth = _build_audit_sample(nodes, min_cosine, audit_size, audit_linked)
    for _ in range(attempts):
        graph = materialize(_build_union_graph(nodes, members, settings), "graph")
        search = partial(_search_shard, settings=settings, min_cosine=min_cosine)
        search_results = _range_search(nodes, graph, search, max_shard_rows)
        link_counts = (
            search_results.select(inline("visits"))
            .groupBy("node")
            .agg(F.sum("found").alias("found"))
        )
        recall = _compute_recall(ground_truth, link_counts)
        # A recall of None means all nodes were audited and there were no links to miss.
        if (effective_recall := 1.0 if recall is None else recall) >= min_recall:
            break
        settings = settings.widened()
    else:
        raise RuntimeError(
            f"the audited recall is {effective_recall:.3f}, below {min_recall}"
        )

    components = find_connected_components(
        search_results.select(inline("stars"))
    ).withColumnRenamed("node", "first")
    num_links = col("found") + col("copies") - 1
    component_id = coalesce("component", "first")
    results = nodes.join(link_counts, "node").join(components, "first", "left")
    results = materialize(
        results.select(
            *DIGEST_COLUMNS, num_links.alias("links"), component_id.alias("component")
        ),
        "results",
    )
    return lookup_join(
        materialize(hashed.select("id", *DIGEST_COLUMNS), "digests"),
        results,
        DIGEST_COLUMNS,
        "left",
    ).select(
        col("id").alias(key),
        coalesce("links", lit(0)).alias("n_links"),
        coalesce("component", "id").alias("component_id"),
        coalesce(col("component") == col("id"), lit(True)).alias("kept"),
        lit(recall).cast("double").alias("audit_recall"),
    )
