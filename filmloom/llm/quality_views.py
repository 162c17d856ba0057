"""Hashed feature extraction for the two document views used in co-training.

The content view covers the words and symbols in a text. The metadata view has no lexical features: it uses
the page's categorical fields, such as source and language, and binned size and layout statistics.
"""

import numpy as np
import pyarrow as pa

from filmloom.llm.arrays import lengths_to_offsets, mix64, segment_ids, sorted_unique
from filmloom.llm.logistic import FEATURE_BITS, FeatureSets
from filmloom.llm.texts import ALPHANUMERIC, Texts, Words, byte_class

SYMBOLS = byte_class(rb"[!-/:-@\[-`{-~]")
LAYOUT_CLASSES = [
    byte_class(pattern)
    for pattern in (rb"[A-Z]", rb"[0-9]", rb"\n", rb"[.,]", rb"[!-+\-/:-@\[-`{-~]")
]
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
STEM_BYTES = (4, 5)


def _hash_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word by its length and first and last eight bytes. Return the hashes and 8-byte prefixes."""
    padded = words.texts.data + bytes(8)
    byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    lengths = words.ends - words.starts
    prefixes = byte_windows[words.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes)
    long_idx = np.flatnonzero(lengths > 8)
    hashes[long_idx] ^= mix64(
        byte_windows[words.ends[long_idx] - 8] + lengths[long_idx].astype(np.uint64), 1
    )
    return hashes, prefixes


def _build_feature_sets(
    num_texts: int, *features: tuple[np.ndarray, np.ndarray]
) -> FeatureSets:
    """Build a deduplicated feature set per text from ``(text indices, feature hashes)`` array pairs."""
    keys = [
        ids << FEATURE_BITS | (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
        for ids, hashes in features
    ]
    unique_keys = sorted_unique(np.concatenate(keys))
    sizes = np.diff(
        np.searchsorted(unique_keys, np.arange(num_texts + 1) << FEATURE_BITS)
    )
    return FeatureSets(
        lengths_to_offsets(sizes),
        (unique_keys & (2**FEATURE_BITS - 1)).astype(np.int32),
    )


def _bin_measures(measures: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Discretize each per-text measure into two hashed features, using bin widths 1 and 3."""
    bins = [
        np.floor(measure / width).astype(np.int64)
        for measure in measures
        for width in (1, 3)
    ]
    return [
        (np.arange(len(values)), mix64(values, seed))
        for seed, values in enumerate(bins, 2)
    ]


def extract_content_features(texts: Texts) -> FeatureSets:
    """Extract words, stems, symbol runs and the consecutive-word repetition rate from each full text."""
    lowered = texts.lower()
    words = lowered.words(ALPHANUMERIC)
    symbols = lowered.words(SYMBOLS)
    hashes, prefixes = _hash_words(words)
    tokens = [(words.owner, hashes), (symbols.owner, _hash_words(symbols)[0])]
    for size in STEM_BYTES:
        long_idx = np.flatnonzero(prefixes > LOW_BYTE_MASKS[size])
        tokens.append(
            (words.owner[long_idx], mix64(prefixes[long_idx] & LOW_BYTE_MASKS[size]))
        )
    repeat_idx = np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (words.owner[1:] == words.owner[:-1])
    )
    repetition_rate = np.bincount(words.owner[repeat_idx], minlength=len(texts)) / (
        words.counts + 10
    )
    return _build_feature_sets(
        len(texts), *tokens, *_bin_measures([10 * repetition_rate])
    )


def extract_metadata_features(texts: Texts, fields: pa.ListArray) -> FeatureSets:
    """Extract each page's hashed ``fields``, size, five byte-class ratios and spacing regularity."""
    log_ratios = [
        np.log2(texts.count(table) / (texts.sizes + 50) + 0.002) * 2
        for table in LAYOUT_CLASSES
    ]
    spaces = np.flatnonzero(texts.codes == ord(" "))
    gaps = np.diff(spaces)
    text_ids = np.searchsorted(texts.bounds, spaces, "right") - 1
    equal_gap_idx = np.flatnonzero(
        (gaps[1:] == gaps[:-1]) & (text_ids[2:] == text_ids[:-2])
    )
    regularity = np.bincount(text_ids[equal_gap_idx], minlength=len(texts)) / (
        np.bincount(text_ids, minlength=len(texts)) + 10
    )
    categories = segment_ids(
        fields.value_lengths().to_numpy()
    ), fields.flatten().to_numpy().view(np.uint64)
    return _build_feature_sets(
        len(texts),
        categories,
        *_bin_measures([np.log2(texts.sizes + 1), 10 * regularity, *log_ratios])
    )
