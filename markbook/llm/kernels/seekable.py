"""Token files in the Zstandard seekable format, with one frame per document.

::

    frame of document 1 | ... | frame of document n | document table | seek table

Both tables are skippable frames, so any zstd tool decompresses a file to raw token ids. The
document table stores the token id width and each frame's ``doc_id``; frames past the end of the
table have none. The seek table stores each frame's compressed and decompressed sizes and the low
32 bits of the XXH64 of its content.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from markbook.llm.kernels.batches import sizes_to_offsets

# Magic numbers and struct layouts from the format specification.
_DOCUMENT_TABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _HEADER_BYTES = "<II", 8
_ENTRY, _ENTRY_BYTES = "<III", 12
_FOOTER, _FOOTER_BYTES = "<IBI", 9


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


class TokenFileWriter:
    """Appends documents to a stream. Documents without a ``doc_id`` must be written last."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self._document_table = bytearray([id_bytes])

    def add(self, doc_id: int | None, token_ids: bytes) -> None:
        """Write one document as a separate frame."""
        self._write_frame(self._compressor.compress(token_ids), token_ids)
        if doc_id is not None:
            self._document_table += doc_id.to_bytes(8, "little", signed=True)

    def finish(self) -> None:
        """Write the document table and the seek table."""
        table = (
            _checksum(self._document_table).to_bytes(4, "little") + self._document_table
        )
        self._write_frame(_skippable_frame(_DOCUMENT_TABLE_MAGIC, table), b"")
        frame_count = len(self._entries) // _ENTRY_BYTES
        footer = struct.pack(_FOOTER, frame_count, _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer))

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class TokenFileReader:
    """Loads the tables at the end of a token file, then reads frames on demand.

    Raises `ValueError` if any data it reads is corrupt.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, self._sizes, self._checksums = self._read_seek_table().T
        self._frame_offsets = sizes_to_offsets(compressed_sizes)
        self.documents = len(compressed_sizes) - 1
        table = self._frame(self.documents)[_HEADER_BYTES:]
        if int.from_bytes(table[:4], "little") != _checksum(table[4:]):
            raise ValueError("the document table is damaged")
        self._id_type = np.dtype(f"<u{table[4]}")
        stored_doc_ids = np.frombuffer(table[5:], "<i8").tolist()
        self.doc_ids = stored_doc_ids + [None] * (self.documents - len(stored_doc_ids))
        self.token_offsets = (
            sizes_to_offsets(self._sizes[:-1]) // self._id_type.itemsize
        )

    def read(self, frame_index: int) -> np.ndarray:
        """Return the token ids of one document."""
        try:
            content = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {frame_index} is damaged") from error
        if (len(content), _checksum(content)) != (
            self._sizes[frame_index],
            self._checksums[frame_index],
        ):
            raise ValueError(f"frame {frame_index} is damaged")
        return np.frombuffer(content, self._id_type)

    def _frame(self, frame_index: int) -> bytes:
        return self._bytes(*self._frame_offsets[frame_index : frame_index + 2].tolist())

    def _bytes(self, start: int, end: int) -> bytes:
        if start < 0:
            raise ValueError("the seek table is damaged")
        self._stream.seek(start)
        return self._stream.read(end - start)

    def _read_seek_table(self) -> np.ndarray:
        end = self._stream.seek(0, 2) - _FOOTER_BYTES
        frame_count, flags, magic = struct.unpack(
            _FOOTER, self._bytes(end, end + _FOOTER_BYTES)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise ValueError("the seek table is damaged")
        start = end - frame_count * _ENTRY_BYTES
        entries = np.frombuffer(self._bytes(start, end), "<u4").reshape(frame_count, 3)
        if entries[:, 0].sum() != start - _HEADER_BYTES:
            raise ValueError("the seek table is damaged")
        return entries
