"""Importance resampling of documents towards the word distribution of a target corpus.

Words and pairs of neighbouring words fall into buckets by their CRC-32.  A
bucket that the target uses more often than the corpus gains, one that it uses
less loses, and documents are drawn by the mean gain of their features with
Gumbel noise, which samples without replacement in proportion to it.

Checksums are computed for whole sets of distinct features at once: features
of equal length form a matrix of bytes, and every column updates all of them.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlake.llm.shared import array_parts, merged, saved, text_slices
from factorlake.llm.words import ALPHANUMERIC, hash_words, text_buffer, window_hashes, word_bounds

BUCKETS = 10_000

#: Longer features are too few to fill matrices; each has its checksum computed alone.
LONGEST_COLUMN = 96


def _crc_table() -> np.ndarray:
    """CRC-32 remainders of the 256 bytes (reversed polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table


CRC_TABLE = _crc_table()


def bucketed_crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each slice data[start:end], by matrices of slices of equal length."""
    out = np.empty(len(starts), np.uint32)
    lengths = ends - starts
    order = np.argsort(lengths, kind="stable")
    bounds = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        rows = order[a:b]
        length = int(lengths[rows[0]])
        if length > LONGEST_COLUMN:
            out[rows] = [zlib.crc32(data[s:s + length]) for s in starts[rows].tolist()]
            continue
        matrix = data[starts[rows] + np.arange(length)[:, None]]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = CRC_TABLE[(crc ^ column) & np.uint32(255)] ^ (crc >> np.uint32(8))
        out[rows] = ~crc
    return out


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of the texts, repeats included, and the text that each belongs to.

    Features are the words, with A-Z in lower case, and the pairs of
    neighbouring words joined by one space.
    """
    data, offsets = text_buffer(texts)
    starts, ends = word_bounds(data, offsets, ALPHANUMERIC[0])
    owner = np.searchsorted(offsets, starts, "right") - 1
    words = hash_words(data, starts, ends, ALPHANUMERIC)
    # Words in a row, lower-cased and with one space after each, so that a pair is one slice.
    places = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    taken = np.repeat(starts - places[:-1], np.diff(places)) + np.arange(places[-1])
    taken[places[1:] - 1] = 0
    tidy = data[taken]
    tidy[(tidy >= 65) & (tidy <= 90)] += 32
    tidy[places[1:] - 1] = ord(" ")

    together = np.flatnonzero(owner[1:] == owner[:-1])
    hashes = np.concatenate([words, window_hashes(words, 2)[together]])
    _, first, again = np.unique(hashes, return_index=True, return_inverse=True)
    begin = np.concatenate([places[:-1], places[:-1][together]])[first]
    end = np.concatenate([places[1:] - 1, places[2:][together] - 1])[first]
    found = (bucketed_crc32(tidy, begin, end) % np.uint32(buckets)).astype(np.int64)
    return found[again], np.concatenate([owner, owner[together]])


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in text_slices(batches):
            counts += np.bincount(feature_buckets(batch["text"], buckets)[0], minlength=buckets)
        yield from array_parts(counts)

    return merged(texts.select("text").mapInArrow(count, "part int, cells binary"), buckets, np.int64, np.add)


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    n = float(len(corpus))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def weigh_documents(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """Number of words and features and mean gain of every document (doc_id, n_words, n_features, weight)."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches):
        for batch in text_slices(batches):
            found, owner = feature_buckets(batch["text"], len(shared.value))
            n = np.bincount(owner, minlength=batch.num_rows)
            total = np.zeros(batch.num_rows, np.int64)
            np.add.at(total, owner, shared.value[found])
            # A text of w words, but not none, has w words and w - 1 pairs.
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array((n + 1) // 2), pa.array(n), pa.array(total // np.maximum(n, 1))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """Thousandths of standard Gumbel noise, rounded down, drawn from a hash of the seed and doc_id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             buckets: int = BUCKETS) -> DataFrame:
    """Draw `percent` of the documents with at least `min_words` words, those most like the target texts first.

    Both tables need a column text, documents also doc_id; other columns are
    ignored.  Returns (doc_id, n_features, weight, score, rank) for every
    row of `documents`: the number of its features, their mean gain, the gain
    with noise, and its place among the drawn documents, null if not drawn.

    A null or empty text has no features and weight 0.  Of equal scores the
    smaller doc_id comes first, and rows without a doc_id before all others;
    repeated rows are drawn one by one.  An empty target favours rare features.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    scored = weigh_documents(documents, gains).withColumn("score", F.col("weight") + gumbel_noise(seed))
    scored = saved(scored, "scored-documents")
    able = F.col("n_words") >= min_words
    # Scores are whole numbers in a narrow range: at most some 100,000 rows, however many documents.
    ahead = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    drawn = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    places = (scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
              .select("score", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("before"), drawn.alias("drawn")))
    columns = ["doc_id", "n_features", "weight", "score"]
    reached = scored.where(able).join(places.where("before < drawn"), "score", "left")
    within = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = reached.where("before is not null").withColumn("rank", F.col("before") + within)
    ranked = ranked.select(*columns, F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).alias("rank"))
    rest = reached.where("before is null").select(columns).union(scored.where(~able).select(columns))
    return ranked.union(rest.withColumn("rank", F.lit(None).cast("long")))
