"""Compact encoding of sorted integer arrays to reduce shuffle size."""

import struct

import numpy as np

_HEADER_FORMAT = "<QIB"


def pack_ascending(values: np.ndarray) -> bytes:
    """Elias-Fano encode non-negative, non-decreasing values, using about 2 + log2(mean gap) bits per value."""
    if not len(values):
        return b""
    offsets = (values - values[0]).astype("<u8")
    num_low_bits = max(int(offsets[-1]) // len(values), 1).bit_length() - 1
    low_bits = np.unpackbits(
        offsets.view(np.uint8).reshape(-1, 8),
        axis=1,
        count=num_low_bits,
        bitorder="little",
    )
    set_positions = (offsets >> num_low_bits).astype(np.int64) + np.arange(len(values))
    high_bits = np.zeros(set_positions[-1] + 1, np.uint8)
    high_bits[set_positions] = 1
    return (
        struct.pack(_HEADER_FORMAT, values[0], len(values), num_low_bits)
        + np.packbits(np.append(low_bits, high_bits)).tobytes()
    )


def unpack_ascending(encoded: bytes) -> np.ndarray:
    """Decode the output of ``pack_ascending`` into unsigned 64-bit integers."""
    if not encoded:
        return np.empty(0, np.uint64)
    first, size, num_low_bits = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    low_bits = np.zeros((size, 64), np.uint8)
    low_bits[:, :num_low_bits] = bits[: size * num_low_bits].reshape(size, num_low_bits)
    high_bits = (
        np.flatnonzero(bits[size * num_low_bits :].view(bool)) - np.arange(size)
    ).astype(np.uint64)
    return (
        high_bits << num_low_bits | np.packbits(low_bits, bitorder="little").view("<u8")
    ) + np.uint64(first)
