import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, transform

from filmloom.llm import embedding_dedup
from filmloom.llm.embedding_dedup import find_near_duplicate_vectors
from filmloom.llm.vamana import (
    NO_NODE,
    GraphSettings,
    build_graph,
    greedy_search,
    robust_prune,
)
from filmloom.llm.vector_shards import build_overlapping_shards, pack_unit_vectors
from tests.llm.support import reference_connected_components, with_clashing_columns
from tests.support import records, rows, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_from_angles(*angles):
    return [[math.cos(angle), math.sin(angle)] for angle in angles]


def test_robust_prune_drops_edge_occluded_by_closer_neighbor():
    points = np.array(vectors_from_angles(0, 0.1, 0.15, -0.3))
    candidates = np.array([[1, 2, 3], *[[NO_NODE] * 3] * 3])
    assert robust_prune(points, candidates, 3, 1.2)[0].tolist() == [1, 3, NO_NODE]


def test_greedy_search_from_medoids_finds_target_with_few_expansions():
    points = l2_normalize(np.random.default_rng(0).normal(size=(1000, 16))).astype(
        np.float32
    )
    settings = GraphSettings()
    graph, medoids = build_graph(points, settings)
    expanded = greedy_search(
        points, graph, points[:200], np.tile(medoids, (200, 1)), settings.beam
    )
    assert expanded.diagonal().mean() > 0.97 and expanded.mean() < 0.05


def test_near_duplicates_match_brute_force_across_shards(spark):
    """Cover small clusters, pairs on both sides of the threshold, exact duplicates and a cluster larger than any shard."""
    rng = np.random.default_rng(1)
    cluster_specs = (
        [(1, 0)] * 300 + [(2, 0.025)] * 100 + [(6, 0.02)] * 20 + [(40, 0), (350, 0.01)]
    )
    vectors = np.vstack(
        [
            l2_normalize(rng.normal(size=32)) + rng.normal(size=(n, 32)) * noise_std
            for n, noise_std in cluster_specs
        ]
    )
    vectors, labels = rng.permutation(vectors), (rng.random(len(vectors)) < 0.1).astype(
        int
    )
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    expected = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    embeddings = table(
        spark,
        EMBEDDINGS_SCHEMA,
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
    )
    actual = sorted(
        records(
            find_near_duplicate_vectors(
                embeddings, max_shard_rows=200, audit_size=2_000
            )
        ),
        key=lambda row: row["vec_id"],
    )
    n_links = np.array([row["n_links"] for row in actual])
    assert (n_links <= adjacency.sum(axis=1)).all() and (
        n_links == adjacency.sum(axis=1)
    ).mean() > 0.98
    assert all(
        expected[row["component_id"]] == expected[row["vec_id"]] for row in actual
    )
    assert (
        np.mean([row["component_id"] == expected[row["vec_id"]] for row in actual])
        > 0.99
    )
    assert actual[0]["audit_recall"] == pytest.approx(
        n_links.sum() / adjacency.sum(), abs=0.001
    )


@pytest.mark.parametrize(
    "group, pairs, alone, audit_size, recall",
    [(100, 50, 100, 1_000, 0.5), (0, 1, 62, 8, 0)],
)
def test_recall_audit_detects_missed_pairs_with_large_cluster_or_rare_duplicates(
    spark, monkeypatch, group, pairs, alone, audit_size, recall
):
    rng = np.random.default_rng(2)
    original_search = embedding_dedup._range_search
    cluster_sizes = [group, *[2] * pairs, *[1] * alone]
    vectors = np.vstack(
        [
            l2_normalize(rng.normal(size=32)) + rng.normal(size=(n, 32)) * 0.005
            for n in cluster_sizes
        ]
    )

    def search_and_drop_pairs(*args):
        visits = transform(
            "visits",
            lambda visit: visit.withField(
                "found", visit.found * (visit.found > 1).cast("long")
            ),
        )
        return original_search(*args).withColumn("visits", visits)

    monkeypatch.setattr(embedding_dedup, "_range_search", search_and_drop_pairs)
    embeddings = table(
        spark,
        EMBEDDINGS_SCHEMA,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
    )
    with pytest.raises(RuntimeError, match=f"recall is {recall:.3f}"):
        find_near_duplicate_vectors(embeddings, audit_size=audit_size, attempts=1)


def test_audit_recall_is_null_without_near_duplicates(spark):
    result = find_near_duplicate_vectors(
        table(spark, EMBEDDINGS_SCHEMA, [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0)])
    )
    assert (
        rows(result, "audit_recall") == [(None,)] * 2
        and dict(result.dtypes)["audit_recall"] == "double"
    )


def test_identical_unit_vectors_are_split_across_shards(spark):
    packed = pack_unit_vectors(
        pa.array([[magnitude, 0.0] for magnitude in range(1, 301)])
    ).to_pylist()
    vectors = table(
        spark, "node long, vector binary", list(enumerate(packed))
    ).withColumn("shard", lit("s"))
    assignments = build_overlapping_shards(vectors, max_rows=150)
    assert max(count for _, count in rows(assignments.groupBy("shard").count())) <= 150
    assert set(
        rows(
            assignments.groupBy("node")
            .agg(F.count("*"), count_if("is_home"))
            .drop("node")
        )
    ) == {(2, 1)}


def test_handles_edge_case_rows(large_scale):
    max_angle = math.acos(0.98)
    chain = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(
            vectors_from_angles(
                0, max_angle - 1e-9, 2 * max_angle - 2e-9, 3 * max_angle
            )
        )
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    singletons = [
        *((vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2, 10)),
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
    ]
    singletons += [(32, [1.0, 0.0, 0.0], 0), (33, [1.0, 0.0], 5), (None, [1.0, 0.0], 0)]
    scaled = [
        (40, [1e300, 1e300], 1),
        (41, [1e-300, 1e-300], 1),
        (41, [1e-300, 1e-300], 1),
    ]
    actual = rows(
        find_near_duplicate_vectors(
            with_clashing_columns(
                table(large_scale, EMBEDDINGS_SCHEMA, chain + singletons + scaled),
                "kept",
            )
        ).drop("audit_recall")
    )
    assert [row for row in actual if row[1]] == [
        (0, 1, 0, True),
        (1, 2, 0, False),
        (2, 1, 0, False),
        (40, 2, 40, True),
        *[(41, 2, 40, False)] * 2,
    ]
    assert {row for row in actual if not row[1]} == {
        (vec_id, 0, vec_id, True) for vec_id, *_ in [chain[-1], *singletons]
    }


def test_handles_empty_input_and_raises_on_unreachable_recall(spark):
    assert rows(find_near_duplicate_vectors(table(spark, EMBEDDINGS_SCHEMA, []))) == []
    with pytest.raises(RuntimeError, match="recall"):
        find_near_duplicate_vectors(
            table(spark, EMBEDDINGS_SCHEMA, [(1, [1.0], 0)]), min_recall=1.1, attempts=1
        )
