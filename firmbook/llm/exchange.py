"""Pack small integer records into binary rows to reduce shuffle overhead.

With one Spark row per corpus byte, row overhead far exceeds the cost of the computation. Instead,
each task packs all its records for a bucket into one row, and Spark groups those rows by bucket.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from firmbook.frames import register_module_by_value
from firmbook.llm.arrays import find_runs

register_module_by_value(__name__)

PACKED_RECORDS_SCHEMA = "bucket bigint, records binary"

# Target bucket size, which callers use to choose the number of buckets.
RECORDS_PER_BUCKET = 1_000_000


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress 64-bit columns, splitting them into byte planes so zero bytes compress well."""
    planes = np.stack(
        [column.view(np.uint8).reshape(-1, 8).T for column in columns]
    ).tobytes()
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes, num_columns: int) -> np.ndarray:
    """Decode the output of `pack` into an int64 array with one row per packed column."""
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd")
    planes = np.frombuffer(planes, np.uint8).reshape(num_columns, 8, -1)
    values = np.empty((num_columns, planes.shape[2], 8), np.uint8)
    for byte in range(8):
        values[:, :, byte] = planes[:, byte]
    return values.view(np.int64)[:, :, 0]


def pack_by_bucket(bucket_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one `PACKED_RECORDS_SCHEMA` row per bucket. Bucket ids must be >= 0."""
    downcast_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(downcast_ids, kind="stable")
    starts, lengths = find_runs(downcast_ids[order])
    packed = [
        pack([column[order[start : start + length]] for column in columns])
        for start, length in zip(starts, lengths, strict=True)
    ]
    buckets = bucket_ids[order[starts]].astype(np.int64)
    return pa.record_batch(
        {"bucket": buckets, "records": pa.array(packed, pa.binary())}
    )


def unpack_records(packed_rows: pa.Table, num_columns: int) -> np.ndarray:
    """Unpack all rows and concatenate their records into one array with a row per column."""
    parts = [
        unpack(records, num_columns) for records in packed_rows["records"].to_pylist()
    ]
    return np.concatenate([np.empty((num_columns, 0), np.int64), *parts], axis=1)
