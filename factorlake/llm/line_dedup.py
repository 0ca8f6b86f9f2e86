"""Removal of lines that occur in several documents.

Two Bloom filters gather what one scan of all texts has seen once and seen
twice.  Only lines in the second filter, suspected repeats, are shuffled; their
digests confirm real repeats exactly and pick the document that keeps the line.
"""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from factorlake.llm.shared import PART_BYTES, array_parts, merged, saved, text_slices

#: Bits of each filter (4 MB).  With more lines than bits, more lines are
#: suspected and shuffled; the result stays the same.
FILTER_BITS = 25

BLANKS = b" \t\n\v\f\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer blanks and with A-Z in lower case; None if it is too short to count."""
    key = line.strip(BLANKS)
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return md5(key.lower()).digest()


def _document_keys(texts: pa.Array, min_chars: int):
    """Distinct line digests of each text, as an array of int64 pairs."""
    for text in texts:
        lines = text.as_buffer().to_pybytes().split(b"\n") if text.is_valid else ()
        keys = {key for key in (line_key(line, min_chars) for line in lines) if key}
        yield np.frombuffer(b"".join(sorted(keys)), np.int64).reshape(-1, 2)


def _positions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unsigned = keys.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return unsigned[:, 0].astype(np.int64), unsigned[:, 1].astype(np.int64)


def _pack(once: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """Both filters as bytes, in alternating halves of a part so that parts merge alone."""
    half = PART_BYTES // 2
    return np.stack([np.packbits(once).reshape(-1, half), np.packbits(twice).reshape(-1, half)], 1).reshape(-1)


def _merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    (once_a, twice_a), (once_b, twice_b) = a.reshape(2, -1), b.reshape(2, -1)
    return np.concatenate([once_a | once_b, twice_a | twice_b | (once_a & once_b)])


def seen_twice(documents: DataFrame, min_chars: int) -> np.ndarray:
    """Bits of the filter of lines that at least two documents (may) hold."""
    def scan(batches):
        once, twice = np.zeros(1 << FILTER_BITS, bool), np.zeros(1 << FILTER_BITS, bool)
        for batch in text_slices(batches):
            for keys in _document_keys(batch["text"], min_chars):
                p, q = _positions(keys)
                again = once[p] & once[q]
                twice[p[again]] = twice[q[again]] = True
                once[p] = once[q] = True
        yield from array_parts(_pack(once, twice))

    parts = documents.select("text").mapInArrow(scan, "part int, cells binary")
    both = merged(parts, 1 << (FILTER_BITS - 2), np.uint8, _merge)
    return both.reshape(-1, 2, PART_BYTES // 2)[:, 1].reshape(-1).copy()


def repeated_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Lines each document has to drop: (doc_id, lines), digests of 16 bytes joined."""
    bits = documents.sparkSession.sparkContext.broadcast(seen_twice(documents, min_chars))

    def suspects(batches):
        for batch in text_slices(batches):
            keys = list(_document_keys(batch["text"], min_chars))
            owner = np.repeat(batch["doc_id"].cast(pa.int64()).to_numpy(zero_copy_only=False), [len(k) for k in keys])
            keys = np.concatenate(keys)
            found = np.ones(len(keys), bool)
            for p in _positions(keys):
                found &= (bits.value[p >> 3] >> (7 - (p & 7))) & 1 == 1
            yield pa.RecordBatch.from_arrays([pa.array(owner[found]), pa.array(keys[found, 0]), pa.array(keys[found, 1])],
                                             ["doc_id", "key", "key2"])

    held = saved(documents.where("doc_id is not null").select("doc_id", "text")
                 .mapInArrow(suspects, "doc_id long, key long, key2 long"), "suspects")
    # Stored, so that the join shuffles both sides anew and can split the rows of a very common line.
    kept = saved(held.groupBy("key", "key2").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
                 .where("keeper < last").drop("last"), "keepers")
    dropped = held.join(kept, ["key", "key2"]).where("doc_id <> keeper")
    return dropped.groupBy("doc_id").agg(F.collect_set(F.struct("key", "key2")).alias("lines")).select(
        "doc_id", F.col("lines.key").alias("dropped_keys"), F.col("lines.key2").alias("dropped_keys2"))


def drop_repeated_lines(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """Keep each repeated line only in the document with the smallest doc_id that holds it.

    Lines end at line feeds.  They count as equal when they differ only in
    outer ASCII white space and in the case of A-Z; lines of fewer than
    `min_chars` characters always stay.  Within the keeping document all
    copies of the line stay.  `documents` has doc_id, text and any other
    columns; they come back with `text` shortened, and with n_lines (before)
    and n_dropped, which replace columns of these names.  A null text is one
    empty line and becomes an empty text.  Rows that share a doc_id are one
    document.  Rows without a doc_id keep all their lines and claim none.
    """
    columns = [c for c in documents.columns if c.lower() not in ("n_lines", "n_dropped", "dropped_keys", "dropped_keys2")]
    schema = StructType([documents.schema[c] for c in columns] + [StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    at = columns.index("text")

    def cut(batches):
        for batch in text_slices(batches):
            texts, before, dropped = [], [], []
            for text, key, key2 in zip(batch["text"], batch["dropped_keys"], batch["dropped_keys2"]):
                lines = text.as_buffer().to_pybytes().split(b"\n") if text.is_valid else [b""]
                before.append(len(lines))
                if key.is_valid:
                    drop = np.stack([key.values.to_numpy(), key2.values.to_numpy()], 1).tobytes()
                    drop = {drop[i:i + 16] for i in range(0, len(drop), 16)}
                    lines = [line for line in lines if line_key(line, min_chars) not in drop]
                dropped.append(before[-1] - len(lines))
                texts.append(b"\n".join(lines))
            arrays = [batch[c] for c in columns]
            arrays[at] = pa.array(texts, pa.binary()).cast(batch["text"].type)
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                                             [*columns, "n_lines", "n_dropped"])

    return documents.select(columns).join(repeated_lines(documents, min_chars), "doc_id", "left").select(
        *columns, "dropped_keys", "dropped_keys2").mapInArrow(cut, schema)
