"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can read the file as an ordinary stream.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from filmloom.llm.arrays import lengths_to_offsets

# Magic numbers and layouts from the seekable format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
SKIPPABLE_HEADER = struct.Struct("<II")
ENTRY = struct.Struct("<III")
FOOTER = struct.Struct("<IBI")


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Writes records in frames of about ``frame_bytes`` before compression. A record never spans two frames."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int, level: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._content, self._entries = bytearray(), []
        self.compressed_bytes = 0

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        if len(self._content) + len(record) > self._frame_bytes:
            self._end_frame()
        position = len(self._entries), len(self._content)
        self._content += record
        return position

    def _end_frame(self) -> None:
        if self._content:
            frame = self._compressor.compress(self._content)
            self._file.write(frame)
            self._entries.append(
                ENTRY.pack(len(frame), len(self._content), _checksum(self._content))
            )
            self.compressed_bytes += len(frame)
            self._content = bytearray()

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + FOOTER.pack(
            len(self._entries), CHECKSUM_FLAG, SEEKABLE_MAGIC
        )
        self._file.write(
            SKIPPABLE_HEADER.pack(SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Reads individual frames using the seek table. Raises ``ValueError`` if the file is truncated or corrupt."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_pos = file.size() - FOOTER.size
        num_frames, flags, magic = (
            FOOTER.unpack(file.read_at(FOOTER.size, footer_pos))
            if footer_pos > 0
            else (0, 0, 0)
        )
        num_fields = 3 if flags & CHECKSUM_FLAG else 2
        table_bytes = 4 * num_fields * num_frames
        if magic != SEEKABLE_MAGIC or table_bytes > footer_pos:
            raise ValueError("the file does not end in a seek table")
        self._entries = np.frombuffer(
            file.read_at(table_bytes, footer_pos - table_bytes), "<u4"
        ).reshape(-1, num_fields)
        self._starts = lengths_to_offsets(self._entries[:, 0])

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Fetch a frame with a single read and return its decompressed content."""
        compressed_size, size, *checksum = self._entries[index].tolist()
        compressed = self._file.read_at(compressed_size, int(self._starts[index]))
        try:
            content = self._decompressor.decompress(compressed, max_output_size=size)
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if len(content) != size or checksum not in ([], [_checksum(content)]):
            raise ValueError(f"frame {index} does not match the seek table")
        return content
