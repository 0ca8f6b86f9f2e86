"""Helpers that several operators of this package use."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorlake.session import fresh_dir

#: Text bytes that a Python worker handles at once.
SLICE_BYTES = 2 << 20

#: Rows of a merged array that travel together.
PART_BYTES = 1 << 18


def release_memory() -> None:
    """Give back memory that earlier tasks of this Python worker freed; Spark keeps workers between stages."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later jobs start from the stored rows, so a lost executor costs only the
    tasks it ran, not the whole history of the table.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about `SLICE_BYTES` of text, at least one row."""
    release_memory()
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 50_000) -> Iterator[pa.Table]:
    """Join Arrow batches sorted by `key` into tables of about `rows` rows that hold each group whole."""
    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += batch.num_rows
        if held >= rows:
            table = pa.Table.from_batches(waiting).combine_chunks()
            cut = pa.compute.index(table[key], table[key][-1]).as_py()  # the last group may go on
            if cut:
                yield table.slice(0, cut)
            waiting, held = table.slice(cut).to_batches(), table.num_rows - cut
    if held:
        yield pa.Table.from_batches(waiting).combine_chunks()


def array_parts(cells: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The non-zero stretches of an array as rows (part, cells), for `merged`."""
    data = cells.view(np.uint8)
    for part, at in enumerate(range(0, len(data), PART_BYTES)):
        piece = data[at:at + PART_BYTES]
        if piece.any():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "cells": [piece.tobytes()]})


def merged(parts: DataFrame, size: int, dtype, merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Merge the arrays that tasks made with `array_parts` into one of `size` cells.

    Parts merge on the executors, first within each task.  The driver gets one
    array of a fixed size, however many rows or tasks there were.
    """
    def join(a: bytes, b: bytes) -> bytes:
        return merge(np.frombuffer(a, dtype), np.frombuffer(b, dtype)).astype(dtype, copy=False).tobytes()

    cells = np.zeros(size, dtype)
    n = -(-cells.nbytes // PART_BYTES)
    rows = parts.rdd.map(lambda row: (row[0], bytes(row[1]))).reduceByKey(join, n)
    for part, data in rows.toLocalIterator():
        cells.view(np.uint8)[part * PART_BYTES:part * PART_BYTES + len(data)] = np.frombuffer(data, np.uint8)
    return cells
