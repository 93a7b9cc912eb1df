"""Helpers around Python tasks: shipped models, chunk caches and list columns."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vecloom.session import ship_package

_made: dict[str, object] = {}


def made_once(make: Callable, key: str, *args):
    """``make(*args)``, kept by this Python worker for later batches and tasks."""
    if key not in _made:
        _made.clear()
        _made[key] = make(*args)
    return _made[key]


def release_memory() -> None:
    """Return the freed memory of this process to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_arrow(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package available to the Python workers.

    Spark keeps workers for later tasks. Each gives back what its task has freed, so
    that idle ones do not fill the executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def ship_file(spark: SparkSession, path: str):
    """The bytes of a model file as a broadcast; such files have a fixed size of a few MB."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


class ChunkIds:
    """Token ids of text chunks, each distinct chunk tokenised once while it is kept.

    ``encode`` takes a list of chunks and returns the uint32 ids of each as bytes. The
    cache starts anew at ``most`` chunks, which bounds its memory.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], most: int = 200_000):
        self.encode, self.most, self.have = encode, most, {}

    def __call__(self, chunks: list[str]) -> np.ndarray:
        new = list(set(chunks).difference(self.have))
        if new:
            if len(self.have) + len(new) > self.most:
                self.have, new = {}, list(set(chunks))
            self.have.update(zip(new, self.encode(new)))
        return np.frombuffer(b"".join(map(self.have.__getitem__, chunks)), np.uint32)


def lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column with one array per row."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(kind.to_pandas_dtype(), copy=False)))
