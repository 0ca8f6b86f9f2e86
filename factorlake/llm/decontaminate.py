"""Detection and removal of benchmark passages in documents.

The benchmark's word windows are a hash table of bounded size that every task
holds.  One scan of the documents looks up all their windows, so documents are
never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from factorlake.llm.shared import saved, text_slices
from factorlake.llm.words import ALPHANUMERIC, hash_buffer, mix, text_buffer, window_hashes, word_bounds, word_hashes

#: Benchmark windows that tasks hold at once (about 100 MB).  A larger
#: benchmark takes several scans, each with its share of the windows.
WINDOWS_PER_SCAN = 2_000_000

RESULT = ("n_words", "n_hit", "items")


def _checks(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A second hash of the windows at `starts`, independent of the one that found them."""
    out = np.zeros(len(starts), np.uint64)
    for k in range(size):
        out = mix(out ^ words[starts + k])
    return out


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct windows of all items: (item, words, window, verifier)."""
    def windows(batches):
        for batch in text_slices(batches):
            words, bounds = word_hashes(batch["text"], ALPHANUMERIC)
            for item, a, b in zip(batch["item"], bounds[:-1], bounds[1:]):
                length = min(size, int(b - a))
                if length:
                    found = window_hashes(words[a:b], length)
                    check = _checks(words[a:b], np.arange(len(found)), length)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item.as_py()] * len(found), pa.string()), pa.array(np.full(len(found), length, np.int32)),
                         pa.array(found.view(np.int64)), pa.array(check.view(np.int64))], ["item", "words", "window", "verifier"])

    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    return rows.mapInArrow(windows, "item string, words int, window long, verifier long").distinct()


def find_passages(documents: DataFrame, benchmark: DataFrame, size: int = 13, cut: bool = False) -> DataFrame:
    """Count the words of each document that lie in a passage of a benchmark item.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; A-Z counts as a-z.  A window is `size` consecutive words of an item
    (item_id, text); an item with fewer words is one window, one without words
    has none.  A document word is hit if it lies in any occurrence of a window.

    Returns the columns of `documents` with n_words, n_hit and items (ids of
    the items found, as strings in order), which replace columns of these
    names.  With `cut`, hit words and what stands between them are removed from
    `text`.  A null or empty text has no words.  Repeated rows count on their own.
    """
    columns = [c for c in documents.columns if c.lower() not in RESULT]
    schema = StructType([documents.schema[c] for c in columns] + [
        StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("items", ArrayType(StringType()))])
    windows = saved(benchmark_windows(benchmark, size), "benchmark")
    scans = max(1, -(-windows.count() // WINDOWS_PER_SCAN))
    found = documents.select(columns)
    if scans == 1:
        return found.mapInArrow(_scanner(documents.sparkSession, windows, columns, cut), schema)
    raise_to = StructType(schema.fields + [StructField("hit_words", ArrayType(LongType()))])
    found = found.withColumns({"items": F.array().cast("array<string>"), "hit_words": F.array().cast("array<long>")})
    for k in range(scans):
        part = windows.where(F.pmod("window", F.lit(scans)) == k)
        found = saved(found.mapInArrow(_scanner(documents.sparkSession, part, columns, False, True), raise_to), "passages")
    if cut:  # only now are the hits of all scans known
        found = found.mapInArrow(_cut_hits, found.schema)
    return found.drop("hit_words")


def _cut_hits(batches):
    """Remove the words listed in `hit_words` from the texts."""
    for batch in text_slices(batches):
        data, offsets = text_buffer(batch["text"])
        bounds = hash_buffer(data, offsets, ALPHANUMERIC)[1]
        hit = np.zeros(bounds[-1], bool)
        for start, places in zip(bounds, batch["hit_words"].to_pylist()):
            hit[np.array(places, np.int64) + start] = True
        yield batch.set_column(batch.schema.get_field_index("text"), "text", _without(batch["text"], data, offsets, bounds, hit))


def _scanner(spark, windows: DataFrame, columns: list[str], cut: bool, carry: bool = False):
    """The function that scans batches for `windows`; with `carry` it adds to the hits of earlier scans."""
    table = windows.orderBy("words", "window").toPandas()
    by_length = {}
    for length, rows in table.groupby("words"):
        keys = rows["window"].to_numpy().view(np.uint64)
        order = np.argsort(keys, kind="stable")
        by_length[int(length)] = (keys[order], rows["verifier"].to_numpy().view(np.uint64)[order], rows["item"].to_numpy()[order])
    shared = spark.sparkContext.broadcast(by_length)

    def scan(batches):
        likely = {}
        for length, (keys, _, _) in shared.value.items():
            likely[length] = np.zeros(1 << 20, bool)
            likely[length][(keys >> np.uint64(44)).astype(np.int64)] = True
        for batch in text_slices(batches):
            data, offsets = text_buffer(batch["text"])
            words, bounds = hash_buffer(data, offsets, ALPHANUMERIC)
            cover = np.zeros(len(words) + 1, np.int64)
            items = [set() for _ in range(batch.num_rows)]
            for length, (keys, checks, owners) in shared.value.items():
                hashes = window_hashes(words, length)
                starts = np.flatnonzero(likely[length][(hashes >> np.uint64(44)).astype(np.int64)])
                row = np.searchsorted(bounds, starts, "right") - 1
                first = np.searchsorted(keys, hashes[starts])
                first[first == len(keys)] = 0
                good = (keys[first] == hashes[starts]) & (starts + length <= bounds[row + 1])
                starts, row, first = starts[good], row[good], first[good]
                good = checks[first] == _checks(words, starts, length)
                starts, row, first = starts[good], row[good], first[good]
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + length, -1)
                for r, f in set(zip(row.tolist(), first.tolist())):
                    items[r].update(owners[f:np.searchsorted(keys, keys[f], "right")])
            hit = np.cumsum(cover)[:-1] > 0
            if carry:
                for r, (old, places) in enumerate(zip(batch["items"].to_pylist(), batch["hit_words"].to_pylist())):
                    items[r].update(old)
                    hit[np.array(places, np.int64) + bounds[r]] = True
            total = np.concatenate([[0], np.cumsum(hit)])
            arrays = [batch[c] for c in columns]
            if cut and hit.any():
                arrays[columns.index("text")] = _without(batch["text"], data, offsets, bounds, hit)
            arrays += [pa.array(np.diff(bounds), pa.int64()), pa.array(total[bounds[1:]] - total[bounds[:-1]], pa.int64()),
                       pa.array([sorted(i) for i in items], pa.list_(pa.string()))]
            if carry:
                arrays.append(pa.array([np.flatnonzero(hit[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(arrays, [*columns, *RESULT, *["hit_words"] * carry])

    return scan


def _without(texts: pa.Array, data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray, hit: np.ndarray) -> pa.Array:
    """The texts without their runs of hit words."""
    starts, ends = word_bounds(data, offsets, ALPHANUMERIC[0])
    out = texts.to_pylist()
    for r in np.unique(np.searchsorted(bounds, np.flatnonzero(hit), "right") - 1):
        a, b = bounds[r], bounds[r + 1]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]])))
        text, kept, at = data[offsets[r]:offsets[r + 1]].tobytes(), [], 0
        for first, last in edges.reshape(-1, 2):
            kept.append(text[at:starts[a + first] - offsets[r]])
            at = ends[a + last - 1] - offsets[r]
        out[r] = b"".join([*kept, text[at:]]).decode()
    return pa.array(out, texts.type)


def contaminated() -> Column:
    """True where at least a twentieth of the words, and at least one, is hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = 13) -> DataFrame:
    """The documents that `contaminated` does not reject, with their own columns."""
    found = find_passages(documents, benchmark, size)
    return found.where(~contaminated()).select([c for c in documents.columns if c.lower() not in RESULT])
