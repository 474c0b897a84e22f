"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Level 0 stores the low bits of every value, level 1 the next bits of values that need more, and so
on. Each level has a bitmap of continuation flags, and the rank of a set bit is the value's index in
the next level (Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length
codes", 2013).

Layout, little-endian: the number of levels (u32); each level's width and count (u32 each); then for
each level its packed chunks and, except on the last, its bitmap in blocks of 256 bits and the
number of set bits before each block (u32).
"""

import struct
from typing import NamedTuple

import numpy as np

from keyrelay.llm import bits

_BLOCK_BITS = 256
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)
_LOW_BITS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)
_BITS_PER_FLAG = 1 + 32 / _BLOCK_BITS


def optimal_widths(values: np.ndarray) -> list[int]:
    """Return chunk widths that minimize encoded size, including bitmaps and rank directories."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    best: dict[int, tuple[float, list[int]]] = {}
    for low in reversed(range(max_bits)):
        count = np.count_nonzero(values >= 1 << low) if low else len(values)
        candidates = [(count * (max_bits - low), [max_bits - low])]
        for high, (size, widths) in best.items():
            candidates.append(
                (count * (high - low + _BITS_PER_FLAG) + size, [high - low, *widths])
            )
        best[low] = min(candidates, key=lambda candidate: candidate[0])
    return best[0][1]


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned integers of up to 32 bits."""
    widths = optimal_widths(values)
    header = [struct.pack("<I", len(widths))]
    body = []
    for level, width in enumerate(widths, 1):
        header.append(struct.pack("<II", width, len(values)))
        body.append(bits.pack_fields(values, width))
        if level < len(widths):
            values = values >> width
            has_more = values != 0
            bitmap = bits.pack_flags(np.pad(has_more, (0, -len(values) % _BLOCK_BITS)))
            popcounts = np.bitwise_count(_as_blocks(bitmap)).sum(axis=1)
            body += [bitmap, (popcounts.cumsum() - popcounts).astype("<u4").tobytes()]
            values = values.compress(has_more)
    return b"".join(header + body)


class _Level(NamedTuple):
    width: int
    count: int
    chunks: memoryview
    bitmap: np.ndarray
    ranks: np.ndarray


class DacView:
    """Zero-copy view of DAC-encoded values that decodes on demand."""

    def __init__(self, code: bytes | memoryview):
        code = memoryview(code)
        (num_levels,) = struct.unpack_from("<I", code)
        self._levels: list[_Level] = []
        offset = 4 + 8 * num_levels
        for level, (width, count) in enumerate(
            struct.iter_unpack("<II", code[4:offset]), 1
        ):
            num_blocks = -(-count // _BLOCK_BITS) if level < num_levels else 0
            bitmap_offset = offset + bits.packed_size(count, width)
            ranks_offset = bitmap_offset + num_blocks * _BLOCK_BITS // 8
            bitmap = _as_blocks(code[bitmap_offset:ranks_offset])
            ranks = np.frombuffer(code[ranks_offset:], "<u4", num_blocks)
            self._levels.append(
                _Level(width, count, code[offset:bitmap_offset], bitmap, ranks)
            )
            offset = ranks_offset + ranks.nbytes

    def __len__(self) -> int:
        return self._levels[0].count

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at ``positions``, each with one chunk read and rank query per level."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"positions must lie between 0 and {len(self) - 1}")
        values = np.zeros(len(indices), np.int64)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            values[pending] |= (
                bits.read_fields(level.chunks, level.width, indices) << shift
            )
            shift += level.width
            if len(level.ranks):
                block, bit = np.divmod(indices, _BLOCK_BITS)
                word = level.bitmap[block, bit // 64]
                has_more = (word >> (bit % 64).astype(np.uint64)) & 1 == 1
                block = block[has_more]
                bit = bit[has_more]
                pending = pending[has_more]
                prefix = (
                    level.bitmap[block]
                    & _LOW_BITS[(bit[:, None] - _WORD_STARTS).clip(0, 64)]
                )
                indices = level.ranks[block] + np.bitwise_count(prefix).sum(
                    axis=1, dtype=np.int64
                )
        return values.astype("<u4")

    def all(self) -> np.ndarray:
        """Decode all values in order, without rank queries."""
        values = np.empty(0, "<u4")
        for level in reversed(self._levels):
            low = bits.read_fields(
                level.chunks, level.width, np.arange(level.count)
            ).astype("<u4")
            if len(level.ranks):
                low[np.flatnonzero(bits.unpack_flags(level.bitmap))] |= (
                    values << level.width
                )
            values = low
        return values


def _as_blocks(bitmap: bytes | memoryview) -> np.ndarray:
    return np.frombuffer(bitmap, "<u8").reshape(-1, len(_WORD_STARTS))
