"""Serialize integer arrays to compact binary values, so one row can store many integers."""

import numpy as np
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Encode non-negative integers as compressed byte planes, omitting all-zero high planes."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack``."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Pack ascending integers using delta encoding, which needs fewer bytes."""
    return pack(np.diff(values.astype(np.uint64, copy=False), prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_sorted`` as unsigned integers."""
    return np.cumsum(unpack(packed).view(np.uint64))
