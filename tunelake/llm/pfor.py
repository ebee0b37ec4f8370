"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 128 integers as deltas from the block minimum. It consists of

- a header: the minimum (4 bytes, little-endian), then one byte each for the bit width, the number
  of exceptions and the byte size of an exception's high bits;
- the low `width` bits of all deltas, as one 16-byte plane per bit, least significant first;
- for each exception (a delta that needs more bits), its block position (1 byte) and its high bits.
"""

import math

import numpy as np

BLOCK_SIZE = 128
_BIT_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("upper_bytes", "u1")]
)
_PATCH = np.dtype([("place", "u1"), ("upper", "<u4")])


def pack(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode one or more full blocks and return the bytes and each block's encoded size.

    Each block uses the smallest bit width that fits `percentile` percent of its deltas.
    """
    blocks = values.reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), _HEADER)
    headers["base"] = blocks.min(axis=1)
    deltas = blocks - headers["base"][:, None]
    sorted_deltas = np.sort(deltas, axis=1)
    headers["width"] = _bit_length(
        sorted_deltas[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1]
    )
    high_bits = deltas >> headers["width"][:, None]
    is_exception = high_bits != 0
    headers["exceptions"] = np.count_nonzero(is_exception, axis=1)
    headers["upper_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    patch_mask = _exception_mask(headers)
    exception_indices = np.flatnonzero(is_exception)
    patches = np.zeros(patch_mask.shape, _PATCH)
    patches["place"][patch_mask] = exception_indices % BLOCK_SIZE
    patches["upper"][patch_mask] = high_bits.ravel()[exception_indices]
    planes = [
        np.packbits(deltas & np.uint32(1 << bit) != 0).reshape(-1, _BIT_PLANE_BYTES)
        for bit in range(headers["width"].max())
    ]
    padded = np.hstack(
        [headers[:, None].view(np.uint8), *planes, patches.view(np.uint8)]
    )
    byte_mask = _stored_byte_mask(headers)
    return padded[byte_mask], np.count_nonzero(byte_mask, axis=1)


def unpack(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode one or more consecutive blocks, given the byte offsets of their boundaries."""
    headers = data[block_offsets[:-1, None] + np.arange(_HEADER.itemsize)].view(
        _HEADER
    )[:, 0]
    byte_mask = _stored_byte_mask(headers)
    padded = np.zeros(byte_mask.shape, np.uint8)
    padded[byte_mask] = data[block_offsets[0] : block_offsets[-1]]

    values = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    offset = _HEADER.itemsize
    for bit in range(headers["width"].max()):
        plane = np.unpackbits(
            padded[:, offset : offset + _BIT_PLANE_BYTES].ravel()
        ).reshape(values.shape)
        values |= plane * np.uint32(1 << bit)
        offset += _BIT_PLANE_BYTES
    patch_mask = _exception_mask(headers)
    patches = padded[:, offset:].copy().view(_PATCH)[patch_mask]
    block_indices = np.nonzero(patch_mask)[0]
    values[block_indices, patches["place"]] |= (
        patches["upper"] << headers["width"][block_indices]
    )
    return (values + headers["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _exception_mask(headers: np.ndarray) -> np.ndarray:
    """Return a mask of the used slots in exception lists padded to equal length."""
    return (
        np.arange(max(1, headers["exceptions"].max())) < headers["exceptions"][:, None]
    )


def _stored_byte_mask(headers: np.ndarray) -> np.ndarray:
    """Return a mask of the stored bytes in blocks padded to equal bit width and exception count."""
    plane_mask = np.arange(headers["width"].max()) < headers["width"][:, None]
    patch_byte_mask = np.arange(_PATCH.itemsize) <= headers["upper_bytes"][:, None]
    patch_mask = _exception_mask(headers)[:, :, None] & patch_byte_mask[:, None, :]
    header_mask = np.ones((len(headers), _HEADER.itemsize), bool)
    return np.hstack(
        [
            header_mask,
            np.repeat(plane_mask, _BIT_PLANE_BYTES, axis=1),
            patch_mask.reshape(len(headers), -1),
        ]
    )
