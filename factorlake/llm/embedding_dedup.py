"""Exact near-duplicate search among embeddings by tiled cosines in principal-component order."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.components import connected_components
from factorlake.llm.shared import array_parts, merged, saved

#: Vectors that a tile holds at most, and tiles there are at least.
TILE_ROWS = 8192
FEWEST_TILES = 8
#: Rows of a tile compared at once.
STRIP = 1024
#: Room for rounding in bounds taken in single precision.
SLACK = 1e-4


def unit_vectors(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, raw vectors and unit vectors (double) of the rows that have a direction."""
    usable, rows = [], []
    for i, vector in enumerate(batch["embedding"]):
        if vector.is_valid and len(vector) and not vector.values.null_count:
            row = np.zeros(width)
            row[:len(vector)] = vector.values.to_numpy()
            usable.append(i)
            rows.append(row)
    raw = np.array(rows, float).reshape(-1, width)
    size = np.abs(raw).max(1, initial=0)
    good = np.isfinite(size) & (size > 0)
    ids = batch["vec_id"].to_numpy(zero_copy_only=False)[usable][good]
    raw = raw[good]
    scaled = raw / size[good, None]
    return ids, raw, scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Axes of all unit vectors, those with the most energy first."""
    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            unit = unit_vectors(batch, width)[2]
            total += unit.T @ unit
        yield from array_parts(total.reshape(-1))

    sums = merged(vectors.mapInArrow(products, "part int, cells binary"), width * width, np.float64, np.add)
    return np.linalg.eigh(sums.reshape(width, width))[1][:, ::-1].copy()


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Boolean matrix of the pairs of rows with a cosine of `threshold` or more.

    Products accumulate over the leading dimensions first.  The rest of a
    product is at most the product of the two suffix norms; a pair stops as
    soon as even that cannot lift it to the threshold.
    """
    width = a.shape[1]
    lead = -(-3 * width // 8)
    partial = a[:, :lead].astype(np.float32) @ b[:, :lead].astype(np.float32).T
    rest = np.linalg.norm(a[:, lead:], axis=1).astype(np.float32)[:, None] * np.linalg.norm(b[:, lead:], axis=1).astype(np.float32)
    open_pairs = partial + rest >= threshold - SLACK
    if open_pairs.mean() > 0.02:
        return a @ b.T >= threshold
    i, j = np.nonzero(open_pairs)
    cosine, at = partial[i, j].astype(float), lead
    while at < width and len(i):
        to = min(width, at + max(8, width // 8))
        cosine += np.einsum("ij,ij->i", a[i, at:to], b[j, at:to])
        rest = np.linalg.norm(a[:, to:], axis=1)[i] * np.linalg.norm(b[:, to:], axis=1)[j]
        near = cosine + rest >= threshold - SLACK
        i, j, cosine, at = i[near], j[near], cosine[near], to
    linked = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    found = np.zeros(open_pairs.shape, bool)
    found[i[linked], j[linked]] = True
    return found


def compare_tiles(first: pa.Table, second: pa.Table | None, threshold: float) -> pa.Table:
    """Links between two tiles, or within one: per vector the linked copies and its smallest connected vector."""
    def columns(tile):
        return (tile["vec"].to_numpy(), tile["copies"].to_numpy(),
                np.frombuffer(b"".join(tile["axes"].to_pylist()), float).reshape(tile.num_rows, -1))

    ids, copies, a = columns(first)
    own = second is None
    ids2, copies2, b = (ids, copies, a) if own else columns(second)
    links, links2 = np.zeros(len(ids), np.int64), np.zeros(len(ids2), np.int64)
    nodes = ids if own else np.concatenate([ids, ids2])
    shift = 0 if own else len(ids)
    group = np.arange(len(nodes))
    for at in range(0, len(ids), STRIP):
        near = close_pairs(a[at:at + STRIP], b, threshold)
        if own:
            near[np.arange(len(near)), at + np.arange(len(near))] = False
        links[at:at + STRIP] += near @ copies2
        if not own:
            links2 += copies[at:at + STRIP] @ near
        for row in np.flatnonzero(near.any(1)):
            joined = np.unique(group[np.append(np.flatnonzero(near[row]) + shift, at + row)])
            if len(joined) > 1:
                group[np.isin(group, joined[1:])] = joined[0]
    least = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(least, group, nodes)
    total = links if own else np.concatenate([links, links2])
    found = total > 0
    return pa.table({"vec": nodes[found], "links": total[found], "near": least[group][found]})


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link all vectors (vec_id, embedding) with a cosine of `threshold` or more, computed in double precision.

    Returns (vec_id, n_links, component_id, kept) for every row: how many other
    vectors it links with directly, the smallest vec_id that links reach,
    itself included, and whether it is that one.  Other columns are ignored.

    Equal vectors are compared once and counted as often as they occur.  A
    vector that is null, empty or zero, or has a null or non-finite component,
    links with nothing; a shorter vector counts as if zeros followed.  A row
    without vec_id links with nothing and has no component.  Rows that share a
    vec_id are one node; each counts the other as a link if they are close.

    Every tile meets every other, so the work grows with the square of the
    number of distinct vectors; no link is lost.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = max(width, 1)
    named = vectors.where("vec_id is not null and embedding is not null")
    axes = embeddings.sparkSession.sparkContext.broadcast(principal_axes(named, width))

    def rotate(batches):
        for batch in batches:
            ids, raw, unit = unit_vectors(batch, width)
            rotated = unit @ axes.value
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([hashlib.md5(r.tobytes()).digest() for r in raw + 0.0], pa.binary()),
                 pa.array([r.tobytes() for r in rotated], pa.binary()), pa.array(rotated[:, 0])], ["vec_id", "digest", "axes", "lead"])

    rotated = saved(named.mapInArrow(rotate, "vec_id long, digest binary, axes binary, lead double"), "vectors")
    classes = saved(rotated.groupBy("digest").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies"), F.min("lead").alias("lead")), "classes")
    n = classes.count()
    tiles = max(FEWEST_TILES, -(-n // TILE_ROWS))
    cuts = sorted(set(classes.approxQuantile("lead", [k / tiles for k in range(1, tiles)], 0.1 / tiles))) if n else []
    tile = F.aggregate(F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<double>"), F.lit(0),
                       lambda place, cut: place + (F.col("lead") >= cut).cast("int"))
    first = rotated.join(classes.select("digest", "vec", "copies"), "digest").where("vec_id = vec").dropDuplicates(["digest"])
    last = len(cuts)
    placed = first.select("vec", "copies", "axes", tile.alias("tile")).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(last))))
    placed = placed.select(F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "vec", "copies", "axes")

    def compare(key, table):
        low, high = (k.as_py() for k in key)
        if low == high:
            return compare_tiles(table, None, threshold)
        side = table["tile"].to_numpy() == low
        return compare_tiles(table.filter(pa.array(side)), table.filter(pa.array(~side)), threshold)

    close = saved(placed.groupBy("low", "high").applyInArrow(compare, "vec long, links long, near long"), "close")
    links = close.groupBy("vec").agg(F.sum("links").alias("links"))
    members = rotated.select("vec_id", "digest").join(classes, "digest").select("vec_id", "vec", "copies")
    groups = connected_components(close.select(F.col("vec").alias("a"), F.col("near").alias("b")).union(members.select("vec_id", "vec")))
    counted = members.join(links, "vec", "left").groupBy("vec_id").agg(
        F.max(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (vectors.select("vec_id").join(counted, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
