"""Pack arrays of non-negative integers into binary values, for use inside tasks.

Spark treats a binary value as an opaque blob, whereas it would convert an array element by element.
"""

import numpy as np
import pyarrow as pa
import zstandard

#: Parquet options that keep row groups small for tables with rows of up to a few megabytes.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
    "parquet.enable.dictionary": False,
}
# Integers per chunk, sized to fit in the CPU cache.
_CACHED_NUMBERS = 1 << 14


def pack_varints(numbers: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode each run of ``numbers`` as a binary value of 7-bit varints. Runs may be very short."""
    starts = range(0, max(len(numbers), 1), _CACHED_NUMBERS)
    packed = np.concatenate(
        [_encode_varints(numbers[i : i + _CACHED_NUMBERS]) for i in starts]
    )
    offsets = np.flatnonzero(np.append(True, packed < 128))
    return from_bytes(packed, offsets[np.cumulative_sum(lengths, include_initial=True)])


def unpack_varints(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed values into a flat integer array and the number of integers per value."""
    packed, offsets = to_buffer(values)
    end_indices = np.flatnonzero(packed < 128)
    numbers = np.empty(len(end_indices), np.int64)
    for i in range(0, len(end_indices), _CACHED_NUMBERS):
        numbers[i : i + _CACHED_NUMBERS] = _decode_varints(
            packed, end_indices[i : i + _CACHED_NUMBERS]
        )
    return numbers, np.diff(np.searchsorted(end_indices, offsets))


def compress(numbers: np.ndarray) -> bytes:
    """Split a long integer array into byte planes, least significant first, and compress them."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = (
        np.ascontiguousarray(numbers, "<i8")
        .view(np.uint8)
        .reshape(-1, 8)
        .T[:width]
        .copy()
    )
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def decompress(content: bytes) -> np.ndarray:
    """Restore the integer array encoded by ``compress``."""
    planes = np.frombuffer(zstandard.decompress(content[1:]), np.uint8).reshape(
        content[0], -1
    )
    numbers = planes[-1].astype(np.uint32 if len(planes) <= 4 else np.int64)
    for plane in planes[-2::-1]:
        numbers <<= 8
        numbers |= plane
    return numbers.astype(np.int64, copy=False)


def delta_encode(numbers: np.ndarray) -> np.ndarray:
    """Return zigzag-encoded deltas, which are small when consecutive values are close."""
    deltas = np.diff(numbers, prepend=0)
    return (deltas << 1) ^ (deltas >> 63)


def delta_decode(deltas: np.ndarray) -> np.ndarray:
    """Restore the integer array encoded by ``delta_encode``."""
    return ((deltas >> 1) ^ -(deltas & 1)).cumsum()


def from_bytes(content: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Split a buffer into binary values at ``offsets``, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary array that contains no nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, content = values.buffers()
    dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(offset_buffer, dtype, values.offset + len(values) + 1)[
        values.offset :
    ]
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _encode_varints(numbers: np.ndarray) -> np.ndarray:
    """Encode big-endian varints, setting the continuation bit on all but each one's last byte."""
    widths = np.ones(len(numbers), np.int64)
    leading_bytes = []
    indices = np.flatnonzero(numbers > 127)
    high_bits = numbers[indices] >> 7
    while len(indices):
        leading_bytes.append((indices, high_bits.astype(np.uint8) | 128))
        widths[indices] = len(leading_bytes) + 1
        overflow = np.flatnonzero(high_bits > 127)
        indices = indices[overflow]
        high_bits = high_bits[overflow] >> 7
    end_indices = widths.cumsum() - 1
    packed = np.empty(widths.sum(), np.uint8)
    packed[end_indices] = numbers.astype(np.uint8) & 127
    for offset, (indices, digits) in enumerate(leading_bytes, start=1):
        packed[end_indices[indices] - offset] = digits
    return packed


def _decode_varints(packed: np.ndarray, end_indices: np.ndarray) -> np.ndarray:
    numbers = (packed[end_indices] & 127).astype(np.int64)
    multibyte = np.flatnonzero(packed[end_indices - 1] > 127)
    if len(multibyte):
        numbers[multibyte] |= _decode_varints(packed, end_indices[multibyte] - 1) << 7
    return numbers
