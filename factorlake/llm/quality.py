"""Text quality by a vote of the nearest labelled documents in a latent space."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from factorlake.llm.shared import text_slices
from factorlake.llm.words import SPACED, hash_buffer, mix, text_buffer, window_hashes

#: Labelled documents of each class that vote, on average.
VOTERS_PER_CLASS = 2000
#: Cells for the shapes of a text, and as many for its words.
CELLS = 2048
FEATURES = 2 * CELLS
DIMENSIONS = 64
NEIGHBOURS = 25
#: Documents whose similarities are computed at once.
BLOCK = 512


def _letters() -> np.ndarray:
    """Maps a byte to its kind: one for small letters and all beyond ASCII, one for capitals, one for digits."""
    kinds = np.arange(256, dtype=np.uint8)
    kinds[97:123] = kinds[128:] = ord("a")
    kinds[65:91] = 1
    kinds[48:58] = 2
    return kinds


KINDS = _letters()


def text_features(texts: pa.Array) -> np.ndarray:
    """Counts of hashed features, one row per text.

    The first half are word shapes (letters, capitals, digits and marks in
    order, runs counted once), pairs of neighbouring shapes, and words that
    repeat the word before.  An empty text has a feature of its own there.  The
    second half are the words themselves.
    """
    data, offsets = text_buffer(texts)
    words, bounds = hash_buffer(data, offsets, SPACED)
    kinds = KINDS[data]
    keep = np.ones(len(kinds), bool)
    keep[1:] = kinds[1:] != kinds[:-1]
    keep[offsets[:-1][offsets[:-1] < len(kinds)]] = True
    shape_offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    shapes, shape_bounds = hash_buffer(kinds[keep], shape_offsets, SPACED)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pairs = window_hashes(shapes, 2)
    same = owner[1:] == owner[:-1]
    again = same & (words[1:] == words[:-1])
    cells = [(owner, shapes), (owner[1:][same], pairs[same]), (owner[1:][again], np.full(int(again.sum()), mix(np.uint64([1]))[0]))]
    empty = np.flatnonzero(np.diff(shape_bounds) == 0)
    cells.append((empty, np.full(len(empty), mix(np.uint64([2]))[0])))
    place = [o * FEATURES + (h >> np.uint64(53)).astype(np.int64) for o, h in cells]
    place = np.concatenate([*place, owner * FEATURES + CELLS + (words >> np.uint64(53)).astype(np.int64)])
    return np.bincount(place, minlength=len(texts) * FEATURES).reshape(-1, FEATURES).astype(np.float32)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Square roots of the features' counts, weighted, with shapes and words scaled to the same length."""
    rows = (np.sqrt(counts) * weights).reshape(len(counts), 2, CELLS)
    rows /= np.maximum(np.linalg.norm(rows, axis=2, keepdims=True), 1e-12)
    return rows.reshape(len(counts), FEATURES)


def _main_directions(vectors: np.ndarray) -> np.ndarray:
    """The first right singular vectors, by repeated projection, which needs no square matrix of all features."""
    basis = np.random.default_rng(0).normal(size=(FEATURES, 2 * DIMENSIONS)).astype(np.float32)
    for _ in range(12):
        basis = np.linalg.qr(vectors.T @ (vectors @ basis))[0]
    turn = np.linalg.svd(vectors @ basis, full_matrices=False)[2]
    return basis @ turn[:DIMENSIONS].T


def train(documents: DataFrame, labels: DataFrame) -> dict:
    """Fit the latent space and place the voters, from texts (doc_id, text) and labels (doc_id, quality).

    About `VOTERS_PER_CLASS` labels of each class (quality 0 or 1) are picked by
    a hash of their ids before any text is read, so this small table goes to the
    texts, and no text is shuffled.  Spark counts the features; the driver
    gets the counts of the voters only and decomposes them.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", "quality")
    share = labels.groupBy("quality").agg((F.lit(VOTERS_PER_CLASS) / F.count("*")).alias("share"))
    voters = labels.join(F.broadcast(share), "quality").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    sample = documents.select("doc_id", "text").join(F.broadcast(voters), "doc_id")

    def count(batches):
        for batch in text_slices(batches):
            counts = text_features(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["quality"].cast(pa.int32()), pa.array([c.tobytes() for c in counts.astype(np.uint32)], pa.binary())],
                                             ["quality", "features"])

    rows = sample.select("quality", "text").mapInArrow(count, "quality int, features binary").toPandas()
    rows = rows.sort_values(["quality", "features"], ignore_index=True)
    counts = np.array([np.frombuffer(f, np.uint32) for f in rows["features"]], np.float32).reshape(-1, FEATURES)
    weights = np.log((len(counts) + 1) / ((counts > 0).sum(0) + 1)).astype(np.float32) + np.float32(0.1)
    vectors = _weighted(counts, weights)
    basis = _main_directions(vectors)
    return {"weights": weights, "basis": basis, "voters": _latent(vectors, basis), "good": rows["quality"].to_numpy(np.float32)}


def _latent(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    found = vectors @ basis
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)


def vote(counts: np.ndarray, model: dict) -> np.ndarray:
    """Share of quality 1 among the most similar voters, weighted by the cosine; 0.5 without any."""
    if not len(model["voters"]):
        return np.full(len(counts), 0.5)
    cosines = _latent(_weighted(counts, model["weights"]), model["basis"]) @ model["voters"].T
    k = min(NEIGHBOURS, cosines.shape[1])
    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosines, near, 1), 0).astype(float) ** 8
    total = weight.sum(1)
    return np.where(total > 0, (weight * model["good"][near]).sum(1) / np.maximum(total, 1e-300), 0.5).clip(0, 1)


def score_quality(documents: DataFrame, model: dict) -> DataFrame:
    """Add score, 0 to 1 and higher for better text, to the documents.

    Every whole text is compared with every voter; nothing but the text counts.
    Null and empty texts are scored like the empty voters, or those most like
    them.  A column named score is replaced.
    """
    columns = [c for c in documents.columns if c.lower() != "score"]
    schema = StructType([documents.schema[c] for c in columns] + [StructField("score", DoubleType())])
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in text_slices(batches):
            scores = [vote(text_features(batch["text"].slice(at, BLOCK)), shared.value) for at in range(0, batch.num_rows, BLOCK)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(np.concatenate(scores), pa.float64())], [*columns, "score"])

    return documents.select(columns).mapInArrow(score, schema)
