"""Bit packing for arrays of fixed-width fields, least significant bit first."""

import numpy as np

MAX_WIDTH = 56

# Each field is read with a single 8-byte load, so packed data needs trailing padding.
_PADDING_BYTES = 8


def packed_size(count: int, width: int) -> int:
    return (count * width + 7) // 8 + _PADDING_BYTES


def pack_fields(values: np.ndarray, width: int) -> bytes:
    """Pack the low ``width`` bits of each value contiguously, followed by padding."""
    dtype = np.min_scalar_type((1 << width) - 1).newbyteorder("<")
    bits = np.unpackbits(values.astype(dtype).view(np.uint8), bitorder="little")
    return pack_flags(bits.reshape(len(values), 8 * dtype.itemsize)[:, :width]) + bytes(
        _PADDING_BYTES
    )


def read_fields(
    packed: bytes | memoryview, width: int, indices: np.ndarray
) -> np.ndarray:
    """Read the fields at ``indices`` without unpacking the rest of the buffer."""
    words = np.ndarray(len(packed) - _PADDING_BYTES + 1, "<i8", packed, strides=(1,))
    bit_offsets = indices * width
    return (words[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << width) - 1)


def pack_flags(flags: np.ndarray) -> bytes:
    return np.packbits(flags, bitorder="little").tobytes()


def unpack_flags(
    packed: bytes | memoryview | np.ndarray, count: int | None = None
) -> np.ndarray:
    return np.unpackbits(
        np.frombuffer(packed, np.uint8), count=count, bitorder="little"
    ).view(bool)
