"""Serialize named NumPy arrays into one binary value, so Spark can handle a block of work as a single row."""

from io import BytesIO

import numpy as np
import pyarrow as pa


def pack(**arrays: np.ndarray) -> bytes:
    """Serialize the arrays to bytes in `.npz` format."""
    np.savez(buffer := BytesIO(), **arrays)
    return buffer.getvalue()


def unpack(packed: pa.BinaryScalar) -> dict[str, np.ndarray]:
    """Deserialize a packed value into a dict of arrays keyed by name."""
    return dict(np.load(BytesIO(packed.as_py())))
