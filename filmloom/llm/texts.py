"""Text columns stored as flat byte arrays, for vectorized word splitting and hashing in tasks."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmloom.llm.arrays import lengths_to_offsets, segment_ids, slice_by_budget

# Intermediate arrays are tens of times larger than the text. This chunk size keeps them within task memory.
TEXT_CHUNK_BYTES = 2 << 20


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching a single-byte regex to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# Every byte of a non-ASCII character counts as part of a word.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Texts:
    """A batch of texts as concatenated UTF-8 bytes. Text ``i`` spans offsets ``bounds[i]`` to ``bounds[i + 1]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build ``Texts`` from an Arrow column, treating nulls as empty strings."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(b"", np.zeros(1, np.int64))
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return Texts(self.data.lower(), self.bounds)

    def mask(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in a ``byte_class``."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in a ``byte_class`` for each text."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.mask(class_table)), self.bounds)
        )

    def words(self, class_table: bytes) -> "Words":
        """Split the texts into maximal runs of bytes in a ``byte_class``. Runs never cross text boundaries."""
        in_word = self.mask(class_table)
        continuation = np.zeros(len(in_word) + 1, bool)
        continuation[1:-1] = in_word[1:] & in_word[:-1]
        continuation[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continuation[:-1])
        ends = np.flatnonzero(in_word & ~continuation[1:]) + 1
        return Words(self, in_word, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in a batch of texts. Text ``i`` contains words ``bounds[i]`` to ``bounds[i + 1]``."""

    texts: Texts
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words per text."""
        return np.diff(self.bounds)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text containing each word."""
        return segment_ids(self.counts)

    def array(self) -> pa.Array:
        """Return all words as one Arrow binary array."""
        return binary_array(
            self.texts.codes[self.inside], lengths_to_offsets(self.ends - self.starts)
        )

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Concatenate all words, each with a trailing space, and return the bytes and word offsets."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        in_word = np.ones(offsets[-1], bool)
        in_word[offsets[1:] - 1] = False
        joined = np.full(offsets[-1], ord(" "), np.uint8)
        joined[in_word] = self.texts.codes[self.inside]
        return joined.tobytes(), offsets


def iter_chunk_slices(
    column: pa.Array, chunk_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling about ``chunk_bytes`` of text. A text is never split."""
    return slice_by_budget(
        pc.fill_null(pc.binary_length(column), 0).to_numpy(), chunk_bytes
    )


def iter_text_chunks(
    column: pa.Array, chunk_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[Texts]:
    """Iterate over a text column in chunks of whole texts."""
    return (
        Texts.of(column[row_slice])
        for row_slice in iter_chunk_slices(column, chunk_bytes)
    )
