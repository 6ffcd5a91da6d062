"""Shuffle narrow integer rows as one compressed payload (a "parcel") per sender and bucket.

All values must be non-negative. A row's bucket is its key modulo the bucket count. Keys are sorted
and delta-encoded within each payload, which reduces a row from a few dozen bytes to just a few.
"""

from collections.abc import Iterator
from itertools import count, pairwise
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.batches import (
    Batches,
    find_sorted,
    batch_by_size,
    map_batches,
    lengths_to_offsets,
)

PARCEL_SCHEMA = "bucket long, n_rows long, parcel binary"

_ROWS_PER_BUCKET = 2_000_000
_INT64_DTYPE = np.dtype("<i8")


def choose_bucket_count(num_rows: int, min_buckets: int, stride: int = 1) -> int:
    """Return a bucket count large enough for each bucket to fit in a task's memory.

    The count is coprime with ``stride``, so keys spaced ``stride`` apart cover all buckets.
    """
    required = max(min_buckets, num_rows // _ROWS_PER_BUCKET + 1)
    return next(
        num_buckets for num_buckets in count(required) if gcd(num_buckets, stride) == 1
    )


def compress(values: np.ndarray) -> bytes:
    """Compress integers with zstd, grouping bytes by significance for a better ratio."""
    byte_width = int(values.max(initial=0)).bit_length() // 8 + 1
    planes = (
        np.ascontiguousarray(values, _INT64_DTYPE)
        .reshape(-1, 1)
        .view(np.uint8)
        .T[:byte_width]
    )
    return bytes([byte_width]) + pa.compress(planes.flatten(), "zstd", asbytes=True)


def decompress(data: bytes, *shape: int) -> np.ndarray:
    """Decode the output of ``compress`` into an array of the given shape."""
    values = np.zeros(shape, _INT64_DTYPE)
    byte_width = data[0]
    planes = np.frombuffer(
        pa.decompress(data[1:], byte_width * values.size, "zstd"), np.uint8
    )
    byte_view = values.reshape(-1, 1).view(np.uint8).T
    for index, plane in enumerate(planes.reshape(byte_width, values.size)):
        byte_view[index] = plane
    return values


def argsort_by_bucket(num_buckets: int, keys: np.ndarray) -> np.ndarray:
    """Return indices that stably sort keys by bucket, matching payload and lookup result order."""
    return np.argsort(
        (keys % num_buckets).astype(np.min_scalar_type(num_buckets)), kind="stable"
    )


def pack_by_bucket(
    num_buckets: int, keys: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Build one payload per non-empty bucket. Keys must be ascending within each bucket."""
    order = argsort_by_bucket(num_buckets, keys)
    sizes = np.bincount(keys % num_buckets)
    rows = np.array(
        [column[order] for column in (keys // num_buckets, *columns)], _INT64_DTYPE
    )
    buckets, payloads = np.flatnonzero(sizes), []
    for start, stop in pairwise(lengths_to_offsets(sizes[buckets])):
        rows[0, start + 1 : stop] = np.diff(rows[0, start:stop])
        payloads.append(compress(rows[:, start:stop]))
    return pa.record_batch(
        {
            "bucket": buckets,
            "n_rows": sizes[buckets],
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def unpack_rows(num_buckets: int, payloads: pa.Table, num_columns: int) -> np.ndarray:
    """Decode payloads into ``num_columns`` arrays: the keys followed by the other columns."""
    return np.hstack(
        [
            np.zeros((num_columns, 0), _INT64_DTYPE),
            *_decode_payloads(num_buckets, payloads, num_columns),
        ]
    )


def look_up_packed_keys(
    requests: DataFrame, lookup_df: DataFrame, num_buckets: int
) -> DataFrame:
    """Replace each payload of keys with a payload of their values, keeping other request columns.

    The first column of ``lookup_df`` is its unique key. Missing keys get zero for every value.
    """
    num_columns = len(lookup_df.columns)

    def pack_lookup(batches: Batches) -> Batches:
        for batch_group in batch_by_size(batches, _ROWS_PER_BUCKET):
            columns = [
                column.to_numpy()
                for column in pa.Table.from_batches(batch_group).columns
            ]
            order = np.argsort(columns[0])
            yield pack_by_bucket(num_buckets, *[column[order] for column in columns])

    def look_up_bucket(queries: pa.Table, lookup: pa.Table) -> pa.Table:
        rows = unpack_rows(num_buckets, lookup, num_columns)
        rows = rows.take(np.argsort(rows[0]), axis=1)
        values = np.pad(rows[1:], [(0, 0), (0, 1)])
        matches = (
            find_sorted(rows[0], keys)
            for (keys,) in _decode_payloads(num_buckets, queries, 1)
        )
        results = pa.array(
            [compress(values.take(idx, axis=1)) for idx in matches], pa.binary()
        )
        return queries.set_column(
            queries.column_names.index("parcel"), "parcel", results
        )

    packed_lookup = map_batches(lookup_df, pack_lookup, PARCEL_SCHEMA)
    cogrouped = requests.groupBy("bucket").cogroup(packed_lookup.groupBy("bucket"))
    return cogrouped.applyInArrow(look_up_bucket, requests.schema)


def unpack_lookup_results(results: pa.Table, num_columns: int) -> np.ndarray:
    """Decode the value arrays for keys that were packed together, in ``argsort_by_bucket`` order."""
    records = results.sort_by("bucket").to_pylist()
    values = (
        decompress(record["parcel"], num_columns, record["n_rows"])
        for record in records
    )
    return np.hstack([np.zeros((num_columns, 0), _INT64_DTYPE), *values])


def _decode_payloads(
    num_buckets: int, payloads: pa.Table, num_columns: int
) -> Iterator[np.ndarray]:
    for record in payloads.select(["bucket", "n_rows", "parcel"]).to_pylist():
        rows = decompress(record["parcel"], num_columns, record["n_rows"])
        rows[0] = np.cumsum(rows[0]) * num_buckets + record["bucket"]
        yield rows
