"""Executor-side benchmark decontamination using a prefix-filtered join of shingle sets.

A benchmark window is represented as a set of (word shingle, offset) pairs. A document span of the same length
contains the window if it shares the required number of pairs. If ``r`` of ``n`` are required, at least one of
the ``n - r + 1`` rarest must be shared, so only that prefix of each window is indexed (Chaudhuri et
al., ICDE 2006; Xiao et al., WWW 2008).

Words are mapped to exact IDs using the benchmark vocabulary. Hashes are used only for candidate generation.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    find_sorted,
    segment_ids,
    concat_ranges,
    slice_by_budget,
    sorted_unique,
)
from filmloom.llm.texts import ALPHANUMERIC, Texts, Words, binary_array

Arrays = Mapping[str, np.ndarray]
UNKNOWN_WORD = -1
NO_WORD = -2
CANDIDATE_BATCH_SIZE = 200_000


def tokenize_words(texts: Texts) -> Words:
    """Split texts into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
    return texts.lower().words(ALPHANUMERIC)


def _shingle_keys(word_ids: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    keys = np.full(len(starts), size, np.uint64)
    for offset in range(size):
        keys = keys * np.uint64(GOLDEN_GAMMA) + word_ids[starts + offset].astype(
            np.uint64
        )
    return keys


def build_windows(items: pa.Table, window_words: int, shingle_words: int) -> Arrays:
    """Build the distinct windows of the benchmark items, with each window's shingles and source items."""
    words = tokenize_words(Texts.of(items["text"]))
    item_ids = Texts.of(items["item_id"])
    encoded = words.array().dictionary_encode()
    vocabulary = Texts.of(encoded.dictionary)
    word_ids = encoded.indices.to_numpy()

    widths = np.minimum(words.counts, window_words)
    windows_per_item = np.where(widths > 0, words.counts - widths + 1, 0)
    item_idx = segment_ids(windows_per_item)
    word_offsets = np.arange(window_words)
    raw_windows = word_ids.take(
        concat_ranges(words.bounds[:-1], windows_per_item)[:, None] + word_offsets,
        mode="clip",
    )
    windows, inverse = np.unique(
        np.where(word_offsets < widths[item_idx, None], raw_windows, NO_WORD),
        axis=0,
        return_inverse=True,
    )
    window_idx, source_idx = np.divmod(
        sorted_unique(inverse.ravel() * len(items) + item_idx), len(items)
    )

    widths = (windows != NO_WORD).sum(axis=1)
    sizes = np.minimum(widths, shingle_words)
    shingle_window_idx = segment_ids(widths - sizes + 1)
    offsets = concat_ranges(np.zeros(len(windows), np.int64), widths - sizes + 1)
    keys = np.zeros(len(offsets), np.uint64)
    for size in np.unique(sizes):
        size_mask = sizes[shingle_window_idx] == size
        keys[size_mask] = _shingle_keys(
            windows.ravel(),
            (shingle_window_idx * window_words + offsets)[size_mask],
            size,
        )
    shingles, shingle_idx = np.unique(keys, return_inverse=True)
    return {
        "vocabulary": vocabulary.codes,
        "vocabulary_bounds": vocabulary.bounds,
        "names": item_ids.codes,
        "name_bounds": item_ids.bounds,
        "is_named": items["item_id"].is_valid().to_numpy(),
        "windows": windows,
        "widths": widths,
        "sizes": sizes,
        "distinct_sizes": np.unique(sizes),
        "sources": source_idx,
        "source_bounds": lengths_to_offsets(
            np.bincount(window_idx, minlength=len(windows))
        ),
        "shingles": shingles,
        "members": shingle_idx,
    }


def build_prefixes(
    block: Arrays, frequencies: np.ndarray, containment: float
) -> Arrays:
    """Index the rarest shingles of each window, sorted by key, given the corpus frequency of each block shingle."""
    counts = block["widths"] - block["sizes"] + 1
    min_overlap = np.maximum(1, np.ceil(containment * counts - 1e-9)).astype(np.int64)
    window_idx = segment_ids(counts)
    offset = concat_ranges(np.zeros(len(counts), np.int64), counts)
    by_rarity = np.lexsort(
        (block["members"], frequencies[block["members"]], window_idx)
    )
    prefix = by_rarity[offset <= (counts - min_overlap)[window_idx]]
    prefix = prefix[np.argsort(block["members"][prefix], kind="stable")]
    keys = block["shingles"][block["members"][prefix]]
    return {
        "keys": keys,
        "window": window_idx[prefix],
        "offset": offset[prefix],
        "required": min_overlap,
    }


def lookup_word_ids(words: pa.Array, block: Arrays) -> np.ndarray:
    """Return each word's ID in the block's vocabulary, or ``UNKNOWN_WORD`` if it is missing."""
    vocabulary = binary_array(block["vocabulary"], block["vocabulary_bounds"])
    return pc.fill_null(
        pc.index_in(words, value_set=vocabulary), UNKNOWN_WORD
    ).to_numpy()


def find_shingle_occurrences(
    words: Words, word_ids: np.ndarray, block: Arrays, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word position of each shingle found in the sorted ``keys``, and its first index in ``keys``."""
    positions = [np.zeros(0, np.int64)]
    key_indices = [np.zeros(0, np.int64)]
    is_known = word_ids != UNKNOWN_WORD
    can_extend = np.append(is_known, False)
    can_extend[words.bounds] = False
    for size in block["distinct_sizes"]:
        starts = np.flatnonzero(is_known)
        for offset in range(1, size):
            starts = starts[can_extend[starts + offset]]
        probe_keys = _shingle_keys(word_ids, starts, size)
        insertion_idx = np.searchsorted(keys, probe_keys)
        is_match = keys.take(insertion_idx, mode="clip") == probe_keys
        positions.append(starts[is_match])
        key_indices.append(insertion_idx[is_match])
    return np.concatenate(positions), np.concatenate(key_indices)


def _count_shared_shingles(
    word_ids: np.ndarray, block: Arrays, starts: np.ndarray, window_idx: np.ndarray
) -> np.ndarray:
    """Count each window's shingles that match exactly, at the same offset, in the span beginning at ``starts``."""
    overlap = np.zeros(len(starts), np.int64)
    run_length = 0
    sizes = block["sizes"][window_idx]
    for offset, expected in enumerate(block["windows"][window_idx].T):
        run_length = np.where(
            word_ids.take(starts + offset, mode="clip") == expected, run_length + 1, 0
        )
        overlap += run_length >= sizes
    return overlap


def find_contained_windows(
    words: Words, word_ids: np.ndarray, block: Arrays, prefixes: Arrays
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the starting word position and window index of every match, in bounded-size batches."""
    positions, key_indices = find_shingle_occurrences(
        words, word_ids, block, prefixes["keys"]
    )
    first_entry, entry_counts = find_sorted(
        prefixes["keys"], prefixes["keys"][key_indices]
    )
    for batch in slice_by_budget(entry_counts, CANDIDATE_BATCH_SIZE):
        position = np.repeat(positions[batch], entry_counts[batch])
        entry_idx = concat_ranges(first_entry[batch], entry_counts[batch])
        window_idx = prefixes["window"][entry_idx]
        offset = prefixes["offset"][entry_idx]
        text_idx = np.searchsorted(words.bounds, position, "right") - 1
        text_offset = position - words.bounds[text_idx]
        text_length = words.counts[text_idx]
        width = block["widths"][window_idx]
        is_long_enough = text_length >= width
        is_in_bounds = (text_offset >= offset) & (
            text_length - text_offset >= width - offset
        )
        is_candidate = is_long_enough & is_in_bounds
        starts = (position - offset)[is_candidate]
        window_idx = window_idx[is_candidate]
        is_contained = (
            _count_shared_shingles(word_ids, block, starts, window_idx)
            >= prefixes["required"][window_idx]
        )
        yield starts[is_contained], window_idx[is_contained]


def iter_matched_item_ids(
    block: Arrays, text_idx: np.ndarray, window_idx: np.ndarray
) -> Iterator[tuple[int, str]]:
    """Yield (text index, item ID) pairs for the source items of each text's matched windows."""
    text_idx, window_idx = np.divmod(
        sorted_unique(text_idx * len(block["windows"]) + window_idx),
        len(block["windows"]),
    )
    source_starts = block["source_bounds"][window_idx]
    num_items = len(block["is_named"])
    counts = block["source_bounds"][window_idx + 1] - source_starts
    item_ids = binary_array(block["names"], block["name_bounds"])
    for batch in slice_by_budget(counts, CANDIDATE_BATCH_SIZE):
        sources = block["sources"][concat_ranges(source_starts[batch], counts[batch])]
        matched_text_idx, item_idx = np.divmod(
            sorted_unique(
                np.repeat(text_idx[batch], counts[batch]) * num_items + sources
            ),
            num_items,
        )
        has_id = block["is_named"][item_idx]
        yield from zip(
            matched_text_idx[has_id].tolist(),
            map(bytes.decode, item_ids.take(item_idx[has_id]).to_pylist()),
        )
