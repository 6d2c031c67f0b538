"""Vectorized patched frame-of-reference (PFOR) codec for unsigned 32-bit values (Zukowski et al. 2006).

Each block of 128 values has the following layout, in little-endian byte order:

- header: the block minimum (4 bytes), the bit width, the exception count, and the number of bytes per exception;
- one 16-byte bit plane per bit of the width, least significant first, holding that bit of each delta from the minimum;
- for each exception (a delta that overflows the bit width): its position (1 byte) and its high bits.
"""

import math

import numpy as np

BLOCK_VALUES = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_EXCEPTION_DTYPE = np.dtype([("position", "u1"), ("high", "<u4")])
_PLANE_BYTES = BLOCK_VALUES // 8


def pack_blocks(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode full blocks of values and return the packed bytes and the size of each block.

    Each block's bit width is chosen to fit ``percentile`` percent of its values.
    """
    blocks = values.astype(np.uint32).reshape(-1, BLOCK_VALUES)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    rank = math.ceil(BLOCK_VALUES * percentile / 100) - 1
    headers["width"] = _bit_lengths(np.sort(deltas, axis=1)[:, rank])
    high_bits = deltas >> headers["width"][:, None]
    headers["exceptions"] = np.count_nonzero(high_bits, axis=1)
    headers["high_bytes"] = (_bit_lengths(high_bits.max(axis=1)) + 7) // 8

    layout = _BlockLayout(headers)
    layout.headers[:] = headers.view(np.uint8).reshape(-1, _HEADER_DTYPE.itemsize)
    for shift in range(0, layout.width, 8):
        octets = (deltas >> shift).astype(np.uint8)
        for bit in range(shift, min(shift + 8, layout.width)):
            layout.plane(bit)[:] = np.packbits(
                octets & (1 << bit - shift), bitorder="little"
            ).reshape(-1, _PLANE_BYTES)
    block_indices, positions = np.nonzero(high_bits)
    layout.exceptions["position"][layout.listed] = positions
    layout.exceptions["high"][layout.listed] = high_bits[block_indices, positions]
    return layout.padded[layout.stored], np.count_nonzero(layout.stored, axis=1)


def unpack_blocks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the consecutive blocks that make up ``data``, given their start ``offsets``."""
    headers = data[offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)].view(
        _HEADER_DTYPE
    )[:, 0]
    layout = _BlockLayout(headers)
    layout.padded[layout.stored] = data
    deltas = np.zeros((len(offsets), BLOCK_VALUES), np.uint32)
    for shift in range(0, layout.width, 8):
        octets = np.zeros(deltas.size, np.uint8)
        for bit in range(shift, min(shift + 8, layout.width)):
            octets |= np.unpackbits(layout.plane(bit), bitorder="little") << (
                bit - shift
            )
        deltas |= octets.reshape(deltas.shape).astype(np.uint32) << shift
    block_indices = np.nonzero(layout.listed)[0]
    patches = layout.exceptions[layout.listed]
    deltas[block_indices, patches["position"]] |= (
        patches["high"] << headers["width"][block_indices]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


class _BlockLayout:
    """A matrix of blocks padded to equal size, one per row, with a mask of the bytes that are actually stored."""

    def __init__(self, headers: np.ndarray) -> None:
        widths = headers["width"].astype(int)[:, None]
        exception_counts = headers["exceptions"][:, None]
        self.width = int(widths.max(initial=0))
        max_exceptions = int(exception_counts.max(initial=0))
        self.listed = np.arange(max_exceptions) < exception_counts
        packed_bytes = _HEADER_DTYPE.itemsize + self.width * _PLANE_BYTES
        packed_mask = (
            np.arange(packed_bytes) < _HEADER_DTYPE.itemsize + widths * _PLANE_BYTES
        )
        patch_mask = self.listed[:, :, None] & (
            np.arange(_EXCEPTION_DTYPE.itemsize) <= headers["high_bytes"][:, None, None]
        )
        self.stored = np.hstack(
            [
                packed_mask,
                patch_mask.reshape(
                    len(headers), max_exceptions * _EXCEPTION_DTYPE.itemsize
                ),
            ]
        )
        self.padded = np.zeros(self.stored.shape, np.uint8)
        self.headers = self.padded[:, : _HEADER_DTYPE.itemsize]
        self.exceptions = self.padded[:, packed_bytes:].view(_EXCEPTION_DTYPE)

    def plane(self, bit: int) -> np.ndarray:
        start = _HEADER_DTYPE.itemsize + bit * _PLANE_BYTES
        return self.padded[:, start : start + _PLANE_BYTES]
