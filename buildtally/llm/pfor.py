"""Patched frame-of-reference (PFOR) compression for unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 128 values as deltas from the block minimum. All fields are little-endian:

    4 bytes           block minimum
    1 byte            width: bits needed for the chosen percentile of the deltas
    1 byte            number of exceptions (deltas that need more than `width` bits)
    1 byte            bytes needed for the largest exception's high bits (those beyond `width`)
    16 * width bytes  low `width` bits of every delta
    per exception     position in the block (1 byte), followed by the high bits

The index of block offsets allows random access: decoding a range reads only the blocks that contain it.
"""

from math import ceil

import numpy as np

from buildtally.llm.arrays import lengths_to_offsets, ranges

BLOCK_VALUES = 128
WIDTH_PERCENTILE = 90
_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def pack(
    values: np.ndarray, percentile: float = WIDTH_PERCENTILE
) -> tuple[bytes, np.ndarray]:
    """Encode `values` and return the blocks and their byte offsets. The last block is padded with its last value."""
    if not 0 < percentile <= 100:
        raise ValueError(
            f"percentile must be above 0 and at most 100, not {percentile}"
        )
    blocks = (
        np.append(values, values[-1:].repeat(-len(values) % BLOCK_VALUES))
        .astype("<u4")
        .reshape(-1, BLOCK_VALUES)
    )
    sorted_values = np.sort(blocks)
    deltas = blocks - sorted_values[:, :1]
    sorted_deltas = sorted_values - sorted_values[:, :1]

    headers = np.empty(len(blocks), _HEADER)
    headers["minimum"] = sorted_values[:, 0]
    headers["width"] = _bit_length(
        sorted_deltas[:, ceil(BLOCK_VALUES * percentile / 100) - 1]
    )
    headers["high_bytes"] = (
        _bit_length(sorted_deltas[:, -1]) - headers["width"] + 7
    ) // 8
    high_bits = deltas >> headers["width"][:, None]
    block_indexes, positions = np.nonzero(high_bits)
    headers["exceptions"] = np.bincount(block_indexes, minlength=len(blocks))

    offsets = lengths_to_offsets(
        _exception_offsets(headers) + headers["exceptions"] * _exception_bytes(headers)
    )
    starts = offsets[:-1]
    data = np.zeros(offsets[-1], np.uint8)
    _sliding_windows(data, _HEADER.itemsize)[starts] = headers.view(np.uint8).reshape(
        -1, _HEADER.itemsize
    )
    for width, rows in _group_by_width(headers):
        low_bits = deltas[rows].astype(_lane_dtype(width))
        bits = np.unpackbits(low_bits.view(np.uint8), bitorder="little").reshape(
            low_bits.size, -1
        )[:, :width]
        packed = np.packbits(bits, bitorder="little").reshape(len(rows), -1)
        _sliding_windows(data, packed.shape[1])[
            starts[rows] + _HEADER.itemsize
        ] = packed
    _, exception_starts = _locate_exceptions(headers, starts)
    data[exception_starts] = positions
    high_bytes = headers["high_bytes"][block_indexes]
    high_parts = (
        high_bits[block_indexes, positions].astype("<u4").view(np.uint8).reshape(-1, 4)
    )
    data[ranges(exception_starts + 1, high_bytes)] = high_parts[
        np.arange(4) < high_bytes[:, None]
    ]
    return data.tobytes(), starts


def unpack(
    blocks: bytes, block_starts: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Decode the values in `[start, stop)`, reading only the blocks that overlap that range."""
    data = np.frombuffer(blocks, np.uint8)
    starts = block_starts[start // BLOCK_VALUES : ceil(stop / BLOCK_VALUES)]
    headers = _sliding_windows(data, _HEADER.itemsize)[starts].ravel().view(_HEADER)

    deltas = np.zeros((len(starts), BLOCK_VALUES), "<u4")
    for width, rows in _group_by_width(headers):
        packed = _sliding_windows(data, width * BLOCK_VALUES // 8)[
            starts[rows] + _HEADER.itemsize
        ]
        bits = np.zeros(
            (len(rows) * BLOCK_VALUES, 8 * _lane_dtype(width).itemsize), np.uint8
        )
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
        deltas[rows] = (
            np.packbits(bits, bitorder="little")
            .view(_lane_dtype(width))
            .reshape(-1, BLOCK_VALUES)
        )
    block_indexes, exception_starts = _locate_exceptions(headers, starts)
    high_bytes = headers["high_bytes"][block_indexes]
    high_parts = np.zeros((len(block_indexes), 4), np.uint8)
    high_parts[np.arange(4) < high_bytes[:, None]] = data[
        ranges(exception_starts + 1, high_bytes)
    ]
    deltas[block_indexes, data[exception_starts]] |= (
        high_parts.ravel().view("<u4") << headers["width"][block_indexes]
    )
    return (deltas + headers["minimum"][:, None]).ravel()[start % BLOCK_VALUES :][
        : stop - start
    ]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _lane_dtype(width: int) -> np.dtype:
    return np.dtype("<u2" if width <= 16 else "<u4")


def _group_by_width(headers: np.ndarray) -> list[tuple[int, np.ndarray]]:
    widths = headers["width"]
    return [
        (width, np.flatnonzero(widths == width))
        for width in np.unique(widths).tolist()
        if width
    ]


def _sliding_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose row `i` is `data[i : i + length]`."""
    return np.ndarray(
        (max(len(data) - length + 1, 0), length), np.uint8, data, strides=(1, 1)
    )


def _exception_offsets(headers: np.ndarray) -> np.ndarray:
    return _HEADER.itemsize + headers["width"].astype(np.int64) * BLOCK_VALUES // 8


def _exception_bytes(headers: np.ndarray) -> np.ndarray:
    return 1 + headers["high_bytes"].astype(np.int64)


def _locate_exceptions(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception."""
    block_indexes = np.repeat(np.arange(len(headers)), headers["exceptions"])
    ordinals = ranges(np.zeros(len(headers), np.int64), headers["exceptions"])
    return (
        block_indexes,
        (starts + _exception_offsets(headers))[block_indexes]
        + ordinals * _exception_bytes(headers)[block_indexes],
    )
