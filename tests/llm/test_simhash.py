import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from filmloom.llm import hamming_trie
from filmloom.llm.queries import simhash_groups
from filmloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    reference_connected_components,
    with_clashing_columns,
)
from tests.support import rows, table


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return {
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(fingerprints), 2)
        if (left ^ right).bit_count() <= max_distance
    }


def make_clustered_fingerprints(max_distance):
    """Generate fingerprint pairs at and just beyond the Hamming distance threshold, plus one dense cluster."""
    rng = random.Random(max_distance)
    fingerprints = {0, 2**64 - 1}

    def flip_random_bits(value, n_flips, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_flips))

    for _ in range(150):
        center = rng.getrandbits(64)
        fingerprints |= {
            center,
            flip_random_bits(center, max_distance),
            flip_random_bits(center, max_distance + 1),
        }
    return sorted(
        fingerprints
        | {flip_random_bits(center, rng.randint(2, 5), 48) for _ in range(300)}
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 6])
def test_rotated_trie_search_matches_brute_force(distance, monkeypatch):
    monkeypatch.setattr(hamming_trie, "PAIRS_AT_ONCE", 500)
    fingerprints = make_clustered_fingerprints(distance)
    actual_pairs = set()
    for shift in hamming_trie._block_starts(distance):
        rotated = np.array(
            [(value << shift | value >> 64 - shift) % 2**64 for value in fingerprints],
            np.uint64,
        )
        order = np.argsort(rotated)
        for left, right in hamming_trie.find_close_pairs(
            rotated[order], np.array([[0], [len(fingerprints)]] * 2), distance
        ):
            actual_pairs |= {
                tuple(sorted(pair))
                for pair in zip(order[left].tolist(), order[right].tolist())
            }
    assert actual_pairs == find_pairs_within_distance(fingerprints, distance)


def test_splitting_oversized_trie_nodes_preserves_components(spark):
    fingerprints = make_clustered_fingerprints(3)
    nodes = table(
        spark,
        "node long, fingerprint long",
        list(enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist())),
    )
    links = rows(hamming_trie.find_hamming_links(nodes, 3, max_task_rows=100))
    assert reference_connected_components(
        range(len(fingerprints)), links
    ) == reference_connected_components(
        range(len(fingerprints)), find_pairs_within_distance(fingerprints, 3)
    )


def test_simhash_groups_match_brute_force(large_scale, tmp_path):
    variants = [
        f"{generate_text(seed, 900)} {generate_text(n, n)}"
        for seed in range(5)
        for n in range(0, 24, 2)
    ]
    texts = [
        *variants,
        *["A copy  of\nthis", "a COPY of this"] * 40,
        *EDGE_CASE_TEXTS,
        "a b c d",
        generate_text(9, 400_000),
    ]
    random.Random(0).shuffle(texts)
    with_clashing_columns(
        documents(large_scale, enumerate(texts)), "fingerprint"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = [reference_simhash(text) for text in texts]
    components = reference_connected_components(
        range(len(texts)), find_pairs_within_distance(fingerprints, 3)
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 3
        for doc_id, component_id in components.items()
    )
    assert sorted(rows(simhash_groups(large_scale, str(tmp_path)))) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in components
    ]


def test_keeps_one_row_per_near_duplicate_group(spark):
    docs = documents(
        spark,
        [
            (2, "a b"),
            (2, "a b"),
            (3, "A B"),
            (None, "a b"),
            (5, None),
            (4, " "),
            (6, "other"),
        ],
    )
    assert rows(find_near_duplicate_groups(docs), "doc_id", "component_id") == [
        (None, None),
        *[(2, 2)] * 2,
        (3, 2),
        (4, 4),
        (5, 4),
        (6, 6),
    ]
    deduplicated = drop_near_duplicates(with_clashing_columns(docs, "component_id"))
    assert_clashing_columns_preserved(deduplicated)
    assert rows(deduplicated.select("doc_id")) == [(None,), (2,), (4,), (6,)]


def test_handles_empty_input(spark):
    assert rows(drop_near_duplicates(documents(spark, []))) == []
