"""Pack many small key-value pairs into one row (a parcel) per bucket for efficient shuffling.

Spark's shuffle cost is per row, and the per-row overhead is as large as a single pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

from stepwell.llm.kernels.arrays import from_binary, mix64, run_offsets, to_binary
from stepwell.llm.tasks import batch_from_columns

PARCEL_SCHEMA = "bucket INT, kind INT, keys BINARY, values BINARY"


def pack(
    kind: int, num_buckets: int, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition pairs by 64-bit key into rows tagged ``kind``, preserving order per bucket."""
    bucket_ids = (mix64(keys.view(np.uint64)) >> 32) * np.uint64(num_buckets) >> 32
    bucket_ids = bucket_ids.astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    non_empty_buckets = bucket_ids[order[offsets[:-1]]].astype(np.int32)
    payload = (to_binary(keys[order], offsets), to_binary(values[order], offsets))
    return batch_from_columns(
        PARCEL_SCHEMA,
        non_empty_buckets,
        np.full_like(non_empty_buckets, kind),
        *payload,
    )


def unpack(
    kind: int, batch: pa.RecordBatch, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated keys and values of the packed rows tagged ``kind``."""
    batch = batch.filter(pc.equal(batch["kind"], kind))
    return (
        from_binary(batch["keys"], np.int64)[0],
        from_binary(batch["values"], dtype)[0],
    )
