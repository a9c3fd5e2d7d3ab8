"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into chunks, least significant bits first, and its k-th chunk is stored in level k.
Every level except the last has a continuation bitmap and a rank directory that counts its set bits. The
number of set bits before a value's bit is its index in the next level, so random access takes a few
small reads per level and does not decode neighbouring values.

Layout, little-endian: the number of levels (1 byte); each level's chunk width (1 byte) and length
(8 bytes); then each level's packed chunks, its bitmap, and a 32-bit count for every 512 bitmap bits.
"""

import struct
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Tuned for frequency ranks: the 256 most frequent values fit in one level, and the top 4,096 in two.
CHUNK_WIDTHS = (8, 4, 4, 8, 8)

_LEVEL_HEADER_FORMAT = "<BQ"
_BLOCK_BITS = 512
_RANK_DTYPE = np.dtype("<u4")


def encode(values: np.ndarray, widths: Sequence[int] = CHUNK_WIDTHS) -> bytes:
    """Encode fewer than 2^32 unsigned integers in chunks of 1, 2, 4 or 8 bits. Unused levels are omitted."""
    if not set(widths) <= {1, 2, 4, 8} or int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"Chunks of {widths} bits cannot hold these numbers")
    headers, sections = [], []
    for width in widths:
        headers.append(struct.pack(_LEVEL_HEADER_FORMAT, width, len(values)))
        sections.append(
            _pack_chunks(values.astype(np.uint8) & ((1 << width) - 1), width)
        )
        has_next_chunk = values >= 1 << width
        if not has_next_chunk.any():
            break
        full_blocks = has_next_chunk[
            : len(values) // _BLOCK_BITS * _BLOCK_BITS
        ].reshape(-1, _BLOCK_BITS)
        rank_directory = np.append(0, full_blocks.sum(axis=1).cumsum()).astype(
            _RANK_DTYPE
        )
        sections += [np.packbits(has_next_chunk, bitorder="little"), rank_directory]
        values = values[np.flatnonzero(has_next_chunk)] >> width
    return b"".join([bytes([len(headers)]), *headers, *sections])


class _Level(NamedTuple):
    width: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class DacReader:
    """Random-access reader for encoded values stored at ``base_offset`` and fetched with ``read(size, offset)``."""

    def __init__(self, read: Callable[[int, int], bytes], base_offset: int = 0):
        self._read = read
        header = read(
            read(1, base_offset)[0] * struct.calcsize(_LEVEL_HEADER_FORMAT),
            base_offset + 1,
        )
        _, self.count = struct.unpack_from(_LEVEL_HEADER_FORMAT, header)
        self._levels = []
        offset = base_offset + 1 + len(header)
        for width, length in struct.iter_unpack(_LEVEL_HEADER_FORMAT, header):
            bitmap_offset = offset + _bits_to_bytes(length * width)
            self._levels.append(
                _Level(
                    width, offset, bitmap_offset, bitmap_offset + _bits_to_bytes(length)
                )
            )
            offset = (
                self._levels[-1].directory_at
                + (length // _BLOCK_BITS + 1) * _RANK_DTYPE.itemsize
            )

    def values(self, start: int, end: int) -> np.ndarray:
        """Decode the values in ``[start, end)``. Read cost depends on the range's length, not its position."""
        if not 0 <= start <= end <= self.count:
            raise IndexError(f"{start} to {end} is outside of {self.count} numbers")
        return self._from_level(0, start, end)

    def _from_level(self, depth: int, start: int, end: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._unpack(level.chunks_at, level.width, start, end).astype(
            np.uint32
        )
        if depth + 1 < len(self._levels):
            continued = np.flatnonzero(
                self._unpack(level.bitmap_at, 1, start, end).view(bool)
            )
            if len(continued):
                next_start = self._rank(level, start)
                values[continued] |= (
                    self._from_level(depth + 1, next_start, next_start + len(continued))
                    << level.width
                )
        return values

    def _rank(self, level: _Level, position: int) -> int:
        block = position // _BLOCK_BITS
        block_rank = int.from_bytes(
            self._read(
                _RANK_DTYPE.itemsize, level.directory_at + block * _RANK_DTYPE.itemsize
            ),
            "little",
        )
        return block_rank + int(
            self._unpack(level.bitmap_at, 1, block * _BLOCK_BITS, position).sum()
        )

    def _unpack(
        self, section_offset: int, width: int, start: int, end: int
    ) -> np.ndarray:
        first_byte, skipped = divmod(start, 8 // width)
        data = np.frombuffer(
            self._read(
                _bits_to_bytes(end * width) - first_byte, section_offset + first_byte
            ),
            np.uint8,
        )
        if width == 1:
            chunks = np.unpackbits(data, bitorder="little")
        else:
            chunks = np.column_stack(
                [data >> shift & ((1 << width) - 1) for shift in range(0, 8, width)]
            ).ravel()
        return chunks[skipped : skipped + end - start]


def _bits_to_bytes(bits: int) -> int:
    return -(-bits // 8)


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_byte = 8 // width
    packed = np.zeros(_bits_to_bytes(len(chunks) * width), np.uint8)
    for slot in range(chunks_per_byte):
        slot_chunks = chunks[slot::chunks_per_byte]
        packed[: len(slot_chunks)] |= slot_chunks << slot * width
    return packed
