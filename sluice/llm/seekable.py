"""Files of independent Zstandard frames with a seek table at the end.

Frames can be decompressed one by one.  The last frame is the seek table of the
Zstandard seekable format, which ordinary decompressors skip: for each frame
its compressed size, its size and a 32-bit checksum (the low half of XXH64).
Just before it lies one more skippable frame with an index of the caller's own.
"""

from __future__ import annotations

import struct

import numpy as np
import xxhash
import zstandard

SKIPPABLE = 0x184D2A50
SEEK_TABLE = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class Writer:
    """Appends frames to an open binary stream."""

    def __init__(self, stream, level: int = 3):
        self.stream = stream
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.entries: list[tuple[int, int, int]] = []

    def add(self, content: bytes) -> int:
        """Writes one frame and returns its number."""
        frame = self.compressor.compress(content)
        self.stream.write(frame)
        self.entries.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        return len(self.entries) - 1

    def close(self, index: bytes = b"") -> None:
        packed = self.compressor.compress(index)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(packed)) + packed)
        table = np.array(self.entries, ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SEEK_TABLE, len(table) + len(footer)) + table + footer)
        self.stream.close()


class Reader:
    """Reads single frames of an open seekable file."""

    def __init__(self, file):
        self.file = file
        end = file.size()
        count, flags, magic = struct.unpack("<IBI", self._read(end - 9, 9))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("the file does not end with a seek table with checksums")
        table_at = end - 9 - count * ENTRY.itemsize
        self.entries = np.frombuffer(self._read(table_at, count * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["compressed"], dtype=np.int64)])
        self.index_at = int(self.starts[-1])
        self.decompressor = zstandard.ZstdDecompressor()

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def __len__(self) -> int:
        return len(self.entries)

    def index(self) -> bytes:
        _, size = struct.unpack("<II", self._read(self.index_at, 8))
        return self.decompressor.decompress(self._read(self.index_at + 8, size))

    def frame(self, number: int) -> bytes:
        """The content of one frame, checked against its checksum."""
        entry = self.entries[number]
        content = self.decompressor.decompress(self._read(int(self.starts[number]), int(entry["compressed"])),
                                               max_output_size=int(entry["size"]))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"frame {number} does not match its checksum")
        return content
