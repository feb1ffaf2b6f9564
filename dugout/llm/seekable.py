"""Read and write the Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file sequentially. The seek table lists frame sizes, allowing random access by frame.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers, and struct formats for the seek table's header, entries (without checksums) and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"


class BundleWriter:
    """Groups records into frames of about ``frame_bytes``. A record is never split, however long it is."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int, level: int):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frame = bytearray()
        self._entries = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        self._frame += record
        return len(self._entries), len(self._frame) - len(record)

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._sink.write(compressed)
            self._entries.append(struct.pack(_ENTRY, len(compressed), len(self._frame)))
            self._frame.clear()


def frame_offsets(bundle: pa.NativeFile) -> list[int]:
    """Read the seek table and return each frame's file offset, followed by the end offset of the last frame."""
    footer_offset = bundle.size() - struct.calcsize(_FOOTER)
    num_frames, flags, magic = struct.unpack(
        _FOOTER, bundle.read_at(struct.calcsize(_FOOTER), footer_offset)
    )
    if magic != _SEEKABLE_MAGIC or flags:
        raise ValueError("the bundle doesn't end in a seek table of the expected kind")
    table_bytes = num_frames * struct.calcsize(_ENTRY)
    entries = struct.iter_unpack(
        _ENTRY, bundle.read_at(table_bytes, footer_offset - table_bytes)
    )
    return list(
        accumulate((compressed_size for compressed_size, _ in entries), initial=0)
    )


def read_frame(bundle: pa.NativeFile, offsets: list[int], frame_index: int) -> bytes:
    """Read and decompress one frame, verifying its checksum."""
    return zstandard.decompress(
        bundle.read_at(
            offsets[frame_index + 1] - offsets[frame_index], offsets[frame_index]
        )
    )
