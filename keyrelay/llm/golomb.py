"""Golomb-Rice coding for sorted hashes, whose gaps are approximately geometrically distributed."""

import numpy as np

from keyrelay.llm import bits

_COUNT_BYTES = 4


def encode(sorted_values: np.ndarray) -> bytes:
    """Encode ascending non-negative integers in about ``log2(mean gap) + 1.5`` bits each.

    The layout is the remainder width, the count, all remainders, then all quotients in unary.
    Storing remainders and quotients separately allows vectorized decoding of both.
    """
    gaps = np.diff(sorted_values, prepend=0)
    mean_gap = int(gaps.sum()) // max(1, len(gaps))
    width = min(max(0, mean_gap.bit_length() - 1), bits.MAX_WIDTH)
    unary_lengths = (gaps >> width) + 1
    unary_bits = np.zeros(unary_lengths.sum(), bool)
    unary_bits[unary_lengths.cumsum() - 1] = True
    header = bytes([width]) + len(gaps).to_bytes(_COUNT_BYTES, "little")
    return header + bits.pack_fields(gaps, width) + bits.pack_flags(unary_bits)


def decode(encoded: bytes) -> np.ndarray:
    width = encoded[0]
    count = int.from_bytes(encoded[1 : 1 + _COUNT_BYTES], "little")
    body = encoded[1 + _COUNT_BYTES :]
    unary_offset = bits.packed_size(count, width)
    remainders = bits.read_fields(body[:unary_offset], width, np.arange(count))
    quotients = (
        np.diff(np.flatnonzero(bits.unpack_flags(body[unary_offset:])), prepend=-1) - 1
    )
    return np.cumsum((quotients << width) | remainders)
