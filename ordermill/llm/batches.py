"""Utilities for processing Arrow batches with NumPy inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.files import Files
from ordermill.sources.scratch import scratch_folder

Batches = Iterator[pa.RecordBatch]
T = TypeVar("T")

# Process text in chunks of this size, since its index arrays use many times as much memory.
CHUNK_BYTES = 6 << 20
# A batch includes the row that exceeds this limit, so the limit is set below the chunk size.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_ship_code_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and limit the Arrow batch size unless already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(CHUNK_BYTES // 4 * 3))
    with _ship_code_lock:
        _ship_code(spark)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, ensuring that executors can import the library."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(function, schema)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches so that each holds at most ``max_bytes`` of ``text``, or one oversized row."""
    for batch in batches:
        _, offsets = get_byte_view(batch["text"])
        start = 0
        while start < len(batch):
            stop_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
            )
            stop = max(start + 1, int(stop_within_limit))
            yield batch.slice(start, stop - start)
            start = stop


def batch_by_size(
    items: Iterable[T], target_size: int, size_fn: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Batch items, flushing when their total size reaches ``target_size`` or the input ends."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def get_byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array and the row offsets into it."""
    _, offsets, data = values.buffers()
    if not len(values) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    is_large = values.type in (pa.large_string(), pa.large_binary())
    count = values.offset + len(values) + 1
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32, count)[
        values.offset :
    ]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array where row i holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def take_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select rows from a ragged array and return their values and new offsets."""
    starts = offsets.take(row_indices)
    lengths = offsets[1:].take(row_indices) - starts
    new_offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - new_offsets[:-1], lengths)
    positions += np.arange(new_offsets[-1])
    return values.take(positions), new_offsets


def find_sorted(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in the sorted ``keys``, or ``len(keys)`` if not found."""
    if not len(keys):
        return np.zeros(len(lookup_keys), np.int64)
    positions = np.searchsorted(keys, lookup_keys)
    return np.where(
        keys.take(positions, mode="clip") == lookup_keys, positions, len(keys)
    )


def _ship_code(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    path = f"{scratch_folder(spark, 'code', lasting=True)}.zip"
    files = Files(spark, path)
    files.create(path, zip_buffer.getvalue())
    sc.addPyFile(files.absolute(path))
    _shipped_app_ids.add(sc.applicationId)
