"""Serialize the NumPy arrays for a batch of training examples into a single packed row.

Training scans the examples repeatedly. With packed rows cached, each task loads a few arrays per
scan instead of decoding and converting millions of rows.
"""

from collections.abc import Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa

PACK_SCHEMA = "arrays array<binary>"


def pack_arrays(*arrays: np.ndarray) -> pa.RecordBatch:
    """Serialize the arrays into a single-row batch matching `PACK_SCHEMA`."""
    payloads = []
    for array in arrays:
        np.save(buffer := BytesIO(), array, allow_pickle=False)
        payloads.append(buffer.getvalue())
    return pa.record_batch({"arrays": [payloads]})


def unpack_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield the deserialized arrays of each packed row."""
    for batch in batches:
        for packed_row in batch["arrays"]:
            yield [np.load(BytesIO(payload)) for payload in packed_row.as_py()]
