"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.shared import saved

#: Links that a task contracts at once; about 100 MB.
TASK_LINKS = 1 << 20


def stars(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """The nodes that the links (a, b) connect with a smaller one, and the smallest node each is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    least = np.arange(len(nodes))
    while (apart := least[x] != least[y]).any():
        x, y = x[apart], y[apart]
        lower = np.minimum(least[x], least[y])
        np.minimum.at(least, least[x], lower)
        np.minimum.at(least, least[y], lower)
        while not np.array_equal(further := least[least], least):
            least = further
    moved = least != np.arange(len(nodes))
    return [nodes[moved], nodes[least[moved]]]


def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links that one task reads by stars around the smallest nodes."""
    waiting, held = [], 0

    def contracted():
        return pa.RecordBatch.from_arrays(stars(*(np.concatenate(side) for side in zip(*waiting))), ["a", "b"])

    for batch in batches:
        waiting.append((batch["a"].to_numpy(), batch["b"].to_numpy()))
        held += batch.num_rows
        if held >= TASK_LINKS:
            yield contracted()
            waiting, held = [], 0
    if waiting:
        yield contracted()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns (node, component) for every linked node; component is its smallest reachable node.

    `links` has long columns a and b.  Each step first contracts the links of
    every task on their own.  Then it hangs the neighbours of every node on the
    smallest of them, first the larger ones, then the smaller ones, so long
    chains shorten by a factor each time.  Only minima are taken per node, never
    neighbour lists, so a node with very many links is no obstacle.  Links with
    a null end, loops and repeated links change nothing.
    """
    edges = saved(links.select("a", "b").where("a <> b").mapInArrow(contract, "a long, b long"), "links")
    while True:
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs")),
                                              F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs")))).alias("e")).select("e.*")
        open_nodes = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.min("hangs").alias("least"))
        if open_nodes.where("hangs > 1 or hangs = 1 and least = 0").isEmpty():  # every node hangs on one root
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        near = edges.mapInArrow(contract, "a long, b long")
        both = near.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        hung = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = saved(hung.select("e.*").where("a <> b").distinct(), "links")
