"""Token ID representations: an integer array, or binary packed as little-endian unsigned 32-bit integers.

The packed form is used for file storage and checksums, and Spark can transfer it without per-element processing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_BYTES = 4


def ids_type(packed: bool) -> str:
    """Return the Spark SQL type of a token ID column."""
    return "binary" if packed else "array<int>"


def packed_lengths(packed: pa.Array) -> np.ndarray:
    """Return the number of token IDs in each packed value, or 0 for nulls."""
    byte_lengths = pc.binary_length(packed).fill_null(0).to_numpy().astype(np.int64)
    if (byte_lengths % ID_BYTES).any():
        raise ValueError(f"packed ids take {ID_BYTES} bytes each")
    return byte_lengths // ID_BYTES


def unpack(packed: pa.Array) -> pa.ListArray:
    """Convert packed values to arrays of token IDs. Nulls become empty arrays."""
    offsets = np.append(0, np.cumsum(packed_lengths(packed)))
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(packed.drop_null().to_pylist()), "<i4")
    )
