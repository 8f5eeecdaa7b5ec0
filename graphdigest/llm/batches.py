"""Helpers for running Python functions as Arrow UDFs with bounded memory usage."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from graphdigest.runtime.workers import add_library_to_worker_path

SLICE_BYTES = 1 << 20


def slice_by_bytes(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split an array into contiguous slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if len(values) > 1 and values.nbytes > max_bytes:
        mid = len(values) // 2
        yield from slice_by_bytes(values[:mid], max_bytes)
        yield from slice_by_bytes(values[mid:], max_bytes)
    elif len(values):
        yield values


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Wrap a length-preserving array function as an Arrow UDF.

    The function is broadcast along with its model, so each worker deserializes it once for all its tasks.
    The model's size must not depend on the corpus.
    """
    add_library_to_worker_path(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_func.value, slice_by_bytes(batch, max_bytes))
        # Workers are reused across tasks and would otherwise retain the memory allocated for their largest batch.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, along with the value offsets."""
    _, offsets_buffer, data_buffer = (
        binary_array := values.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from concatenated bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class BroadcastableModel:
    """Base class for models whose cached properties are excluded from pickling and recomputed on each worker."""

    def __getstate__(self) -> dict[str, Any]:
        cls = type(self)
        return {
            k: v
            for k, v in vars(self).items()
            if not isinstance(getattr(cls, k, None), cached_property)
        }


class BoundedCache(dict):
    """Memoizes a function for short string keys. The cache is cleared when full to bound memory usage."""

    MOST_BYTES = 32 << 20
    LONGEST_KEY = 48

    def __init__(self, func: Callable[[str], Any]) -> None:
        super().__init__()
        self._function, self._bytes = func, 0

    def __missing__(self, key: str) -> Any:
        value = self._function(key)
        if len(key) <= self.LONGEST_KEY:
            if self._bytes >= self.MOST_BYTES:
                self.clear()
                self._bytes = 0
            self[key] = value
            self._bytes += sys.getsizeof(key) + sys.getsizeof(value)
        return value
