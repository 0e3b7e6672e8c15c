"""Utilities for code that runs in Python workers: package distribution and ragged array operations."""

from __future__ import annotations

import io
import os
import threading
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

from sensorlake.session import make_work_path
from sensorlake.store.folder import Folder

_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()
_SHIP_PACKAGE_LOCK = threading.Lock()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so it does not have to be installed on them."""
    with _SHIP_PACKAGE_LOCK:
        if spark.sparkContext not in _CONTEXTS_WITH_PACKAGE:
            folder = Folder(spark, make_work_path(spark, "code"))
            folder.publish("sensorlake-workers.zip", _zip_package())
            spark.sparkContext.addPyFile(f"{folder.path}/sensorlake-workers.zip")
            _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


def _zip_package() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int, max_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about `block_bytes` of text each. The `text` column must not contain nulls."""
    release_memory()
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + block_bytes)),
                start + max_rows,
                batch.num_rows,
            )
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def release_memory() -> None:
    """Release unused memory to the operating system.

    Workers are reused across tasks, and the Arrow and NumPy allocators would otherwise each retain their peak usage.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges [start, start + size) of all runs."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def encode_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode the slices of `values` between `offsets` as binary blobs, avoiding per-element overhead in Spark."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize).cast(
        pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def decode_blobs(
    column: pa.ChunkedArray, dtype: type[np.generic]
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by `encode_blobs` back into values and offsets."""
    blobs = column.to_pylist()
    sizes = (
        np.fromiter(map(len, blobs), np.int64, len(blobs)) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(blobs), dtype), sizes_to_offsets(sizes)
