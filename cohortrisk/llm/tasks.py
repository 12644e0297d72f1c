"""Utilities for running this package's Python code in Spark tasks on size-limited Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Hashable, Iterator
from functools import wraps
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortrisk.sources import filesystem
from cohortrisk.workspace import new_folder_path

BLOCK_BYTES = 2**21
BATCH_BYTES = 2**23

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHIPPING_LOCK = threading.Lock()
_shipped_app_ids: set[str] = set()
_worker_cache: dict = {}


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed.

    Also limits Arrow batches to ``BATCH_BYTES`` unless the session already sets a limit. Spark's
    default suits small rows; document batches reach it, and each task holds several copies.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(files("cohortrisk"), "cohortrisk"):
                archive.writestr(name, source)
        path = filesystem.qualify_path(
            spark, f"{new_folder_path(spark, 'library')}.zip"
        )
        filesystem.write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def per_worker[T](make: Callable[[Hashable], T]) -> Callable[[Hashable], T]:
    """Cache a factory's result across tasks. All factories share one cache entry per worker."""

    @wraps(make)
    def wrapper(arg: Hashable) -> T:
        if (make, arg) not in _worker_cache:
            _worker_cache.clear()
            _worker_cache[make, arg] = make(arg)
        return _worker_cache[make, arg]

    return wrapper


def with_memory_cleanup[T](results: Iterator[T]) -> Iterator[T]:
    """Yield a task's results, then release the worker's unused memory.

    Workers are reused across tasks, and each allocator retains its peak allocation. Arrow
    therefore shares NumPy's allocator during the task, and free memory is then returned to the OS.
    """
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield from results
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        pa.system_memory_pool().release_unused()


def map_batches(
    rows: DataFrame, map_fn: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that depends on this package."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(lambda batches: with_memory_cleanup(map_fn(batches)), schema)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its value offsets."""
    _, offsets, data = values.buffers()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = values.type in (pa.large_string(), pa.large_binary())
    bounds = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )
    bounds = bounds[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array over ``data``, using ``bounds`` as byte offsets."""
    offsets = pa.array(bounds).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def iter_values(values: pa.Array) -> Iterator[bytes]:
    """Yield each value of a string or binary array as bytes."""
    data, bounds = raw_bytes(values)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield data[start:end].tobytes()


def iter_bounded_slices(bounds: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. Oversized values get their own slice."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def split_batches_by_bytes(
    batches: Batches, column: str, limit: int = BLOCK_BYTES
) -> Batches:
    """Split batches so that each has at most ``limit`` bytes in ``column``, or a single row."""
    for batch in batches:
        for row_slice in iter_bounded_slices(raw_bytes(batch[column])[1], limit):
            yield batch[row_slice]
