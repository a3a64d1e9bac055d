"""Compact binary values for what one task hands to another."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa


def pack(value) -> bytes:
    """``value`` (lists, strings, Arrow and numpy arrays) as compressed bytes.

    Integer arrays are stored byte plane by byte plane: the high bytes are
    mostly zero, so they almost vanish when compressed.
    """

    def planes(x):
        if isinstance(x, np.ndarray) and x.dtype.kind in "iu":
            x = np.ascontiguousarray(x)
            return ("planes", x.dtype.str, x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes())
        return x

    raw = pickle.dumps([planes(x) for x in value], protocol=5)
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", 3).compress(raw, asbytes=True)


def unpack(blob: bytes) -> list:
    """The value that ``pack`` was given."""
    size = int.from_bytes(blob[:8], "little")
    raw = pa.Codec("zstd").decompress(blob[8:], decompressed_size=size, asbytes=True)

    def restore(x):
        if isinstance(x, tuple) and x and x[0] == "planes":
            dtype = np.dtype(x[1])
            flat = np.frombuffer(x[2], np.uint8).reshape(dtype.itemsize, -1)
            return np.ascontiguousarray(flat.T).view(dtype).reshape(-1)
        return x

    return [restore(x) for x in pickle.loads(raw)]
