"""Zstandard framing for ``.warc.zst`` files.

A file starts with a skippable frame containing the compression dictionary. Each record is a
separate frame, which allows random access given only the dictionary and the record's offset.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from typing import BinaryIO

import zstandard

# Magic number of the dictionary frame, as defined by the WARC Zstandard specification.
DICTIONARY_MAGIC = 0x184D2A5D

# Dictionary training fails with too few samples, so small inputs are repeated up to this count.
_MIN_DICTIONARY_SAMPLES = 32
_SKIPPABLE_HEADER_FORMAT = "<II"
_READ_CHUNK_BYTES = 16 * 1024


def train_dictionary(samples: Sequence[bytes], max_bytes: int, level: int) -> bytes:
    """Train a compression dictionary of at most ``max_bytes`` on the sample records."""
    padded_samples = list(
        islice(cycle(samples), max(len(samples), _MIN_DICTIONARY_SAMPLES))
    )
    return zstandard.train_dictionary(
        max_bytes, padded_samples, k=256, d=8, level=level
    ).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the file's leading skippable frame, which contains the compressed dictionary."""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        struct.pack(_SKIPPABLE_HEADER_FORMAT, DICTIONARY_MAGIC, len(content)) + content
    )


def create_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level, dict_data=compression_dict, write_checksum=True
    )


class FrameReader:
    """Reads records from a seekable file, with or without a compression dictionary."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._first_offset = 0
        dictionary = None
        header = stream.read(struct.calcsize(_SKIPPABLE_HEADER_FORMAT))
        if header[:4] == DICTIONARY_MAGIC.to_bytes(4, "little"):
            content = stream.read(struct.unpack(_SKIPPABLE_HEADER_FORMAT, header)[1])
            if content.startswith(zstandard.FRAME_HEADER):
                content = (
                    zstandard.ZstdDecompressor().decompressobj().decompress(content)
                )
            dictionary = zstandard.ZstdCompressionDict(content)
            self._first_offset = stream.tell()
        self._decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)

    def records(self, offset: int | None = None) -> Iterator[tuple[int, bytes]]:
        """Yield each record's offset and content, starting at ``offset`` or the first record."""
        offset = self._first_offset if offset is None else offset
        self._stream.seek(offset)
        buffer = b""
        while buffer := buffer or self._stream.read(_READ_CHUNK_BYTES):
            frame_decoder = self._decompressor.decompressobj()
            chunks = [frame_decoder.decompress(buffer)]
            while not frame_decoder.eof:
                if not (buffer := self._stream.read(_READ_CHUNK_BYTES)):
                    raise ValueError(
                        f"the archive ends within the record at offset {offset}"
                    )
                chunks.append(frame_decoder.decompress(buffer))
            if any(chunks):
                yield offset, b"".join(chunks)
            buffer = frame_decoder.unused_data
            offset = self._stream.tell() - len(buffer)
