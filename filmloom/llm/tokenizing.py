"""Encode texts with a ``tokenizers`` vocabulary, caching token ids per word to avoid repeated tokenization."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from filmloom.llm.arrays import lengths_to_offsets, sorted_unique
from filmloom.llm.texts import Texts, binary_array, byte_class

MAX_CACHED_WORDS = 700_000
MAX_CACHED_WORD_LENGTH = 48
WORD_BATCH_SIZE = 400

SPACE_OR_NEWLINE = byte_class(rb"[ \n]")
VISIBLE_ASCII = byte_class(rb"[\x21-\x7E]")
# UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
TWO_BYTE_START = byte_class(rb"[\xC3-\xDF]")
ASCII_LETTER = byte_class(rb"[A-Za-z]")
PERIOD_OR_COMMA = byte_class(rb"[.,]")


def _splits_at_word_ends(definition: dict) -> bool:
    """Return whether the tokenizer splits at every ``_find_word_ends`` offset, as plain byte-level tokenizers do."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            re.search(r"[^!-~]|[.,]", token["content"]) for token in added_tokens
        )
        and model["type"] == "BPE"
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
    )


def _is_non_space_char_end(texts: Texts) -> np.ndarray:
    """Return a mask of the bytes that end a known non-whitespace character."""
    mask = texts.mask(VISIBLE_ASCII).copy()
    mask[1:] |= texts.mask(TWO_BYTE_START)[:-1]
    return mask


def _is_plain_word(words: Texts) -> np.ndarray:
    """Return a mask of the words that start with a space or newline and end with a known non-whitespace character.

    When such words are concatenated, ``_find_word_ends`` detects every boundary between them.
    """
    return (
        words.mask(SPACE_OR_NEWLINE)[words.bounds[:-1]]
        & _is_non_space_char_end(words)[words.bounds[1:] - 1]
    )


def _find_word_ends(texts: Texts) -> np.ndarray:
    """Return the offsets where a space or newline follows known non-whitespace, or a period or comma follows a letter."""
    ends_before_space = (
        _is_non_space_char_end(texts)[:-1] & texts.mask(SPACE_OR_NEWLINE)[1:]
    )
    return (
        np.flatnonzero(
            ends_before_space
            | (texts.mask(ASCII_LETTER)[:-1] & texts.mask(PERIOD_OR_COMMA)[1:])
        )
        + 1
    )


class Encoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode`` without special tokens, truncation or padding."""

    def __init__(self, definition: str, id_type: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = np.dtype(id_type)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_word_ends(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte of a token as one character.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._cache: dict[bytes, bytes] = {}

    def _tokenize(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, self._id_type)

    def _tokenize_words(self, words: list[bytes]) -> list[bytes]:
        """Return each word's packed token ids. One call on concatenated words is twice as fast as one call per word."""
        joined = Texts(
            b"".join(words),
            lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words))),
        )
        if (
            self._by_word
            and np.isin(joined.bounds[1:-1], _find_word_ends(joined)).all()
        ):
            ids = self._tokenize(joined.data)
            token_offsets = lengths_to_offsets(self._token_bytes[ids])
            if token_offsets[-1] == len(joined.data):
                packed = ids.tobytes()
                bounds = (
                    np.searchsorted(token_offsets, joined.bounds) * ids.itemsize
                ).tolist()
                return [packed[start:stop] for start, stop in zip(bounds, bounds[1:])]
        return [self._tokenize(word).tobytes() for word in words]

    def _packed_ids(self, distinct_words: pa.Array) -> pa.Array:
        # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
        for _ in range(len(self._cache) - MAX_CACHED_WORDS):
            self._cache.popitem()
        words = distinct_words.to_numpy(zero_copy_only=False)
        packed = np.fromiter(map(self._cache.get, words), object, len(words))
        is_cache_miss = np.equal(packed, None)
        is_plain = _is_plain_word(Texts.of(distinct_words))
        for miss_indices in (
            np.flatnonzero(is_cache_miss & is_plain),
            np.flatnonzero(is_cache_miss & ~is_plain),
        ):
            for start in range(0, len(miss_indices), WORD_BATCH_SIZE):
                batch = miss_indices[start : start + WORD_BATCH_SIZE]
                packed[batch] = np.fromiter(
                    self._tokenize_words(words[batch].tolist()), object, len(batch)
                )
        should_cache = is_cache_miss & (
            pc.binary_length(distinct_words).to_numpy() <= MAX_CACHED_WORD_LENGTH
        )
        self._cache.update(zip(words[should_cache], packed[should_cache]))
        return pa.array(packed, pa.large_binary())

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the token count per text."""
        word_bounds = sorted_unique(
            np.append(texts.bounds, _find_word_ends(texts))
            if self._by_word
            else texts.bounds
        )
        words = binary_array(texts.data, word_bounds).dictionary_encode()
        packed = Texts.of(self._packed_ids(words.dictionary).take(words.indices))
        bounds = (
            packed.bounds[np.searchsorted(word_bounds, texts.bounds)]
            // self._id_type.itemsize
        )
        return (
            np.insert(np.frombuffer(packed.data, self._id_type), bounds[1:], end_id),
            np.diff(bounds) + 1,
        )
