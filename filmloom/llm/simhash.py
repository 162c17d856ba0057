"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when
from xxhash import xxh64_intdigest

from filmloom.llm.arrays import segment_ids, concat_ranges
from filmloom.llm.components import find_connected_components
from filmloom.llm.frames import first_per_key
from filmloom.llm.hamming_trie import find_hamming_links
from filmloom.llm.tasks import Columns, with_text_columns
from filmloom.llm.texts import NOT_SPACE, Texts
from filmloom.operators.joins import lookup_join
from filmloom.operators.reshape import named, row_hash
from filmloom.sources.scratch import materialize
from filmloom.sources.sizes import with_join_hint

HASH_SEED = 42
BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _hash_shingles(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hashes of all shingles in text order, and the shingle count per text."""
    words = texts.lower().words(NOT_SPACE)
    joined, offsets = words.spaced()
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    start_idx = concat_ranges(words.bounds[:-1], counts)
    spans = map(
        slice,
        memoryview(offsets[start_idx]),
        memoryview(offsets[start_idx + np.repeat(widths, counts)] - 1),
    )
    hashes = map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED))
    return np.fromiter(hashes, "<u8", len(start_idx)), counts


def _compute_fingerprints(texts: Texts, shingle_words: int) -> Columns:
    hashes, counts = _hash_shingles(texts, shingle_words)
    bin_offsets = segment_ids(counts) * 256
    # Deriving bit counts from per-byte histograms takes an eighth of the work of counting bits directly.
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ BITS_OF_BYTE
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return {
        "fingerprint": np.packbits(majority, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def with_fingerprint(
    docs: DataFrame, text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a ``fingerprint`` column with the 64-bit SimHash of each full text, as a long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half
    of the shingle hashes, including duplicates. A text with fewer than ``shingle_words`` words forms a
    single shingle. A null text or one without words has fingerprint zero.
    """
    return with_text_columns(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint long",
        text,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    max_task_rows: int = 100_000,
) -> DataFrame:
    """Cluster near duplicates and return each document's integer ``key``, ``fingerprint`` and ``component_id``.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``.
    The search is exact, and each connected component is identified by its smallest key. Fingerprints are
    deduplicated before the join, so a group of exact duplicates costs no more than one document.

    Duplicate rows are preserved. Rows that share a key are treated as one document, so their components
    may be merged. A row with a null key creates no links and has a null component. Other columns are
    ignored, and empty input returns no rows.
    """
    projected = docs.select(col(key).cast("long").alias("id"), col(text).alias("text"))
    fingerprints = materialize(
        with_fingerprint(projected, "text", shingle_words).drop("text"), "fingerprints"
    )
    keyed = fingerprints.filter(col("id").isNotNull())
    nodes = materialize(
        keyed.groupBy("fingerprint").agg(F.min("id").alias("node")),
        "distinct-fingerprints",
    )
    components = find_connected_components(
        find_hamming_links(nodes, max_distance, max_task_rows)
    )
    labelled = nodes.join(with_join_hint(components), "node", "left")
    labels = materialize(
        labelled.select(
            "fingerprint", coalesce("component", "node").alias("component")
        ),
        "labels",
    )
    return lookup_join(fingerprints, labels, "fingerprint", "left").select(
        col("id").alias(key),
        "fingerprint",
        when(col("id").isNotNull(), col("component")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", **options
) -> DataFrame:
    """Keep the document with the smallest key in each ``find_near_duplicate_groups`` group, with all its columns.

    Rows that share that key are deduplicated, with a row hash as the tie-breaker. Rows with a null key are all kept.
    """
    groups = find_near_duplicate_groups(docs, key=key, **options)
    keys_to_drop = materialize(
        groups.filter(col(key) != col("component_id")).select(key).distinct(), "copies"
    )
    unique_docs = first_per_key(
        docs.filter(col(key).isNotNull()), key, [row_hash(docs)]
    )
    deduplicated = unique_docs.join(
        with_join_hint(keys_to_drop), key, "left_anti"
    ).select(*map(named, docs.columns))
    return deduplicated.union(docs.filter(col(key).isNull()))
