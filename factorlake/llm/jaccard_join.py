"""Exact near-duplicate join of documents under the Jaccard distance of their shingle sets.

The first pivots are shingles.  Two documents within the distance share all but
a bounded number of shingles, so each document meets every linked one at one of
its first n - ceil(t * n) + 1 shingles, rare ones first.  One document stands
for each shared shingle, and all that meet it form its region; near copies thus
fall into few regions, however many shingles they share.

Outlines, bit maps of a few bits per shingle, bound the distance from below.  On
them each region falls apart into groups of documents that may be close.

The groups then join recursively.  One that fits a task is compared there on whole
shingle sets, leaving out pairs that are connected already.  A larger one is
measured against a pivot document, and the triangle inequality splits it into an
inner part (distance up to 2r) and an outer part (beyond r), with the documents
between the two in both.  Where that separates little, blocks of the region meet;
blocks of documents that all link with the pivot need not meet each other.
"""

from __future__ import annotations

import hashlib
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.llm.components import connected_components
from factorlake.llm.shared import array_parts, merged, release_memory, saved, text_slices
from factorlake.llm.words import mix, shingle_sets

#: Cells of the table of shingle frequencies, which only orders the pivots; 4 MB for each task.
FREQUENCY_BITS = 20

#: Bits of the filter that finds the documents to compare in the text scan; 4 MB.
MEMBER_BITS = 25

#: A region of up to so many documents is compared by one task ...
SMALL_REGION = 4096

#: ... if their sets hold so many shingles at most (16 MB), or it has very few documents.
REGION_SHINGLES = 1 << 21

#: Outlines of so many bytes are compared by one task; a region with more goes on whole.
OUTLINE_BYTES = 1 << 24
FEW = 8


def _cells(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def outline(shingles: np.ndarray) -> bytes:
    """Parity of the number of shingles in each cell of a bit map with at least two cells per shingle.

    Two outlines differ in at most as many bits as the sets differ in shingles.
    """
    cells = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def shingle_frequencies(documents: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of each hash cell occur in all documents (a uint32 array)."""
    def count_cells(batches):
        cells, waiting = np.zeros(1 << FREQUENCY_BITS, np.uint32), []
        for batch in text_slices(batches):
            waiting.extend(_cells(s, FREQUENCY_BITS).astype(np.int32) for s in shingle_sets(batch["text"], size))
            if sum(map(len, waiting)) > 1 << 21:
                cells += np.bincount(np.concatenate(waiting), minlength=len(cells)).astype(np.uint32)
                waiting = []
        if waiting:
            cells += np.bincount(np.concatenate(waiting), minlength=len(cells)).astype(np.uint32)
        yield from array_parts(cells)

    parts = documents.select("text").mapInArrow(count_cells, "part int, cells binary")
    return merged(parts, 1 << FREQUENCY_BITS, np.uint32, np.add)


def document_pivots(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Set size, set digest and region pivots of every document (doc_id, n_shingles, digest, digest2, outline, pivots).

    Of equal sets in one task only the first with a doc_id carries pivots.
    """
    order = np.log2(shingle_frequencies(documents, size).astype(np.float32) + 1) * 2000
    order = documents.sparkSession.sparkContext.broadcast(order.astype(np.uint16))

    def pivots(batches):
        seen = set()
        for batch in text_slices(batches):
            sizes, digests, outlines, keys = [], [], [], []
            for named, shingles in zip(batch["doc_id"].is_valid().to_pylist(), shingle_sets(batch["text"], size)):
                n = len(shingles)
                digest = hashlib.md5(shingles.tobytes()).digest()
                sizes.append(n)
                digests.append(digest)
                outlines.append(outline(shingles) if n else None)
                if not named or digest in seen or not n:
                    keys.append(shingles[:0].view(np.int64))
                    continue
                seen.add(digest)
                near = n - -(-percent * n // 100) + 1
                ranked = order.value[_cells(shingles, FREQUENCY_BITS)].astype(np.uint64) << np.uint64(48)
                ranked |= shingles >> np.uint64(16)
                keys.append((np.partition(ranked, near - 1)[:near] if near < n else ranked).view(np.int64))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                 pa.array(outlines, pa.binary()), pa.ListArray.from_arrays(ends, np.concatenate(keys))],
                ["doc_id", "n_shingles", "digest", "digest2", "outline", "pivots"])

    return documents.select("doc_id", "text").mapInArrow(
        pivots, "doc_id long, n_shingles long, digest long, digest2 long, outline binary, pivots array<long>")


def first_regions(placed: DataFrame, percent: int) -> DataFrame:
    """Regions (region, doc_id, n) of the documents that may link at a shared pivot (shingle, doc_id, n).

    One document stands for each shared shingle.  Near copies share many shingles
    but few such documents, so the documents it meets form one region, whatever
    shingles they share with it.  Sets that link are of similar size, so a document
    stays only where the next smaller or larger set at the shingle is close enough.
    """
    by_size = Window.partitionBy("shingle").orderBy("n")
    all_sizes = by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    chosen = F.min(F.struct(F.xxhash64("doc_id").alias("order"), "doc_id")).over(all_sizes)
    similar = (100 * F.lag("n").over(by_size) >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.lead("n").over(by_size))
    return (placed.select("doc_id", "n", chosen.getField("doc_id").alias("region"), F.min("doc_id").over(all_sizes).alias("lo"),
                          F.max("doc_id").over(all_sizes).alias("hi"), similar.alias("similar"))
            .where("lo < hi and similar").select("region", "doc_id", "n").distinct())


def possible_groups(docs: np.ndarray, sizes: np.ndarray, outlines: list[np.ndarray], percent: int) -> np.ndarray:
    """For each document of a region the smallest one that a chain of possible links reaches.

    The documents are in the order of their set sizes; outlines are 64-bit words.
    """
    groups = docs.copy()
    widths = np.array([len(o) for o in outlines])
    ends = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for width in np.unique(widths):
        first, last = np.searchsorted(widths, [width, width + 1])
        end = int(ends[last - 1])
        rows = np.array([np.bitwise_xor.reduce(o.reshape(-1, width), axis=0) for o in outlines[first:end]])
        for i in range(first, last):
            near = np.flatnonzero(groups[i + 1:ends[i]] != groups[i]) + i + 1
            if not len(near):
                continue
            apart = np.bitwise_count(rows[near - first] ^ rows[i - first]).sum(1, dtype=np.int64)
            both = sizes[near] + sizes[i]
            near = near[100 * (both - apart) >= percent * (both + apart)]
            if len(near):
                joined = np.append(groups[near], groups[i])
                groups[np.isin(groups, joined)] = joined.min()
    return groups


def split_by_outlines(regions: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """Split regions (region, doc, n) into the groups that their outlines (doc, n, outline) leave possible."""
    def grouped(rows):
        if len(rows) < 2:
            return
        rows.sort(key=lambda row: row[1])
        docs, sizes = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        groups = possible_groups(docs, sizes, [r[2] for r in rows], percent)
        _, at, members = np.unique(groups, return_inverse=True, return_counts=True)
        some = members[at] > 1
        if some.any():
            yield pa.RecordBatch.from_arrays([groups[some], docs[some], sizes[some]], ["region", "doc", "n"])

    def split(batches):
        release_memory()
        region, rows, held, whole = None, [], 0, False
        for batch in batches:
            for key, doc, n, bits in zip(*(batch[c].to_pylist() for c in ("region", "doc", "n")), batch["outline"]):
                if key != region:
                    if not whole:
                        yield from grouped(rows)
                    region, rows, held, whole = key, [], 0, False
                rows.append((doc, n, np.frombuffer(bits.as_buffer(), np.uint64)))
                held += 8 * len(rows[-1][2])
                if whole or held > OUTLINE_BYTES or len(rows) > 4 * SMALL_REGION:
                    whole = True
                    docs, sizes = ([r[k] for r in rows] for k in (0, 1))
                    yield pa.RecordBatch.from_pydict({"region": [region] * len(rows), "doc": docs, "n": sizes})
                    rows = []
        if not whole:
            yield from grouped(rows)

    return (regions.join(outlines, ["doc", "n"]).repartition("region").sortWithinPartitions("region")
            .select("region", "doc", "n", "outline").mapInArrow(split, "region long, doc long, n long").distinct())


def member_sets(documents: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """Shingle sets (doc, shingles) of the documents listed in members.doc.

    A filter of fixed size picks them during the text scan, so other texts are
    neither hashed nor shuffled; the join then drops what passed by chance.
    """
    def mark(batches):
        bits = np.zeros(1 << MEMBER_BITS, bool)
        for batch in batches:
            bits[_cells(mix(batch["doc"].to_numpy().view(np.uint64)), MEMBER_BITS)] = True
        yield from array_parts(np.packbits(bits))

    context = documents.sparkSession.sparkContext
    marks = members.select("doc").coalesce(context.defaultParallelism).mapInArrow(mark, "part int, cells binary")
    wanted = context.broadcast(merged(marks, 1 << (MEMBER_BITS - 3), np.uint8, np.bitwise_or))

    def listed(batch):
        cells = _cells(mix(batch["doc_id"].cast(pa.int64()).to_numpy(zero_copy_only=False).view(np.uint64)), MEMBER_BITS)
        return batch.filter(pa.array((wanted.value[cells >> 3] >> (7 - (cells & 7))) & 1 == 1))

    def sets(batches):
        for piece in text_slices(map(listed, batches)):
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"].cast(pa.int64()), pa.array([s.tobytes() for s in shingle_sets(piece["text"], size)], pa.binary())],
                ["doc", "shingles"])

    found = documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(sets, "doc long, shingles binary")
    return found.join(members.select("doc").distinct(), "doc", "left_semi")


def measure(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Jaccard distance of each pair (a, b), whether it is a link, and whether all their texts link.

    A document may have several sets; the least distance counts: (a, b, distance, linked, whole).
    """
    def compare(batches):
        for batch in batches:
            distances, linked = [], []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                distances.append(1 - shared / (len(both) - shared))
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(distances, pa.float64()), pa.array(linked, pa.bool_())],
                                             ["a", "b", "distance", "linked"])

    joined = (pairs.join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("y")), "b")
              .join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("x")), "a"))
    measured = joined.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long, distance double, linked boolean")
    return measured.groupBy("a", "b").agg(
        F.min("distance").alias("distance"), F.max("linked").alias("linked"), F.min("linked").alias("whole"))


def link_region(docs: np.ndarray, components: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a region that its links connect with a smaller one, and the smallest they are connected with.

    `components` tells which are connected already.  Each document is compared with
    all larger ones that are not too large and not connected with it yet.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, docs, components = [sets[k] for k in order], docs[order], components[order]
    sizes = np.array([len(s) for s in sets], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    shingles, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(len(shingles), np.uint8)
    ends = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for i in range(len(docs) - 1):
        near = np.flatnonzero(components[i + 1:ends[i]] != components[i]) + i + 1
        if not len(near):
            continue
        if len(near) == ends[i] - i - 1:
            others = numbers[starts[i + 1]:starts[ends[i]]]
        else:
            others = np.concatenate([numbers[starts[k]:starts[k + 1]] for k in near])
        own = numbers[starts[i]:starts[i + 1]]
        present[own] = 1
        shared = np.add.reduceat(present[others], np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
        present[own] = 0
        linked = near[100 * shared >= percent * (sizes[near] + sizes[i] - shared)]
        if len(linked):
            joined = np.append(components[linked], components[i])
            components[np.isin(components, joined)] = joined.min()
    apart = components != docs
    return docs[apart], components[apart]


def compare_regions(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what is connected within each region (region, doc, n, component) of a task's size."""
    def regions(batches):
        region, docs, components, shingles = None, [], [], []
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("region", "doc", "component")), batch["shingles"])
            for key, doc, component, held in rows:
                if key != region:
                    yield docs, components, shingles
                    region, docs, components, shingles = key, [], [], []
                docs.append(doc)
                components.append(component)
                shingles.append(np.frombuffer(held.as_buffer(), np.uint64))
        yield docs, components, shingles

    def compare(batches):
        release_memory()
        found, held = [], 0
        for docs, components, shingles in regions(batches):
            if len(docs) > 1:
                found.append(link_region(np.array(docs), np.array(components), shingles, percent))
                held += len(docs)
            if held > 10_000:
                yield pa.RecordBatch.from_arrays([np.concatenate(side) for side in zip(*found)], ["a", "b"])
                found, held = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([np.concatenate(side) for side in zip(*found)], ["a", "b"])

    return (members.select("region", "doc", "component").join(sets, "doc").repartition("region")
            .sortWithinPartitions("region").mapInArrow(compare, "a long, b long"))


def join_regions(regions: DataFrame, sets: DataFrame, percent: int, small_region: int = SMALL_REGION) -> DataFrame:
    """Links (a, b) that connect all documents which links within the regions (region, doc, n) connect."""
    reach = 1 - percent / 100 + 1e-9
    members, links = regions.withColumn("component", F.col("doc")), None
    for level in count():
        sized = members.groupBy("region").agg(
            F.count("*").alias("size"), F.sum("n").alias("shingles"),
            F.min(F.struct(F.xxhash64("doc", F.lit(level)), "doc")).getField("doc").alias("pivot"))
        small = (F.col("size") <= small_region) & ((F.col("shingles") <= REGION_SHINGLES) | (F.col("size") <= FEW))
        large = saved(sized.where(~small), "large-regions")
        found = saved(compare_regions(members.join(large, "region", "left_anti"), sets, percent), "region-links")
        links = found if links is None else links.union(found)
        if large.isEmpty():
            return links

        split = saved(members.join(large, "region"), "split-regions")
        spokes = split.select(F.col("doc").alias("a"), F.col("pivot").alias("b")).distinct()
        measured = saved(measure(spokes, sets, percent), "distances")
        links = links.union(measured.where("linked").select("a", "b"))
        placed = split.join(measured.withColumnsRenamed({"a": "doc", "b": "pivot"}), ["doc", "pivot"])
        placed = placed.withColumn("component", F.when(F.col("linked"), F.col("pivot")).otherwise(F.col("component")))

        # The triangle inequality splits a region; documents between the two sides are in both.
        # Where all documents inside link with the pivot, nothing is left to compare there.
        inner, outer = F.col("distance") <= 2 * reach, ~F.col("whole")
        sides = placed.groupBy("region").agg(F.count_if(inner).alias("inside"), F.count_if(outer).alias("outside"),
                                             F.max(inner & outer).alias("shell"))
        sides = sides.withColumn("inside", F.when(F.col("shell"), F.col("inside")).otherwise(0))
        placed = saved(placed.join(sides, "region"), "placed")
        splits = (F.greatest("inside", "outside") <= 0.8 * F.col("size")) & (F.col("inside") + F.col("outside") <= 1.25 * F.col("size"))
        side = F.explode(F.array_compact(F.array(F.when(inner & F.col("shell"), F.lit(0)), F.when(outer, F.lit(1)))))
        parts = placed.where(splits).select("region", "doc", "n", "component", side.alias("side"))
        parts = parts.select(F.xxhash64("region", "side").alias("region"), "doc", "n", "component")

        # Where it separates little, blocks meet: those that link with the pivot only meet the others.
        blocks = F.ceil(3 * F.greatest(F.col("size") / small_region, F.col("shingles") / REGION_SHINGLES)).cast("int")
        block = F.pmod(F.xxhash64("doc", F.lit(level)), blocks).cast("int")
        own = F.when(F.col("whole"), -1 - block).otherwise(block)
        others = F.sequence(F.lit(0), blocks - 1)
        others = F.when(F.col("whole"), others).otherwise(F.concat(others, F.transform(others, lambda k: -1 - k)))
        cells = placed.where(~splits).select("region", "doc", "n", "component", own.alias("own"), F.explode(others).alias("other"))
        cells = cells.select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "doc", "n", "component")
        members = saved(parts.union(cells), "parts")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80, small_region: int = SMALL_REGION) -> DataFrame:
    """Group documents whose `size`-word shingle sets have a Jaccard similarity of `percent` or more.

    Returns (doc_id, n_shingles, component_id) for every row of `documents`
    (doc_id, text; other columns are ignored): the size of its shingle set and
    the smallest doc_id that a chain of links reaches, itself included.  Words
    are separated by ASCII white space and A-Z counts as a-z; a text with fewer
    words than a shingle is one shingle.  Null, empty and blank texts have no
    shingles and link with nothing.  Rows that share a doc_id count as one
    document, linked where any of its texts is.  A row without doc_id belongs
    to no group: its component_id is null.
    """
    profile = saved(document_pivots(documents, size, percent), "pivots")
    known = profile.where("doc_id is not null")
    same = known.where("n_shingles > 0").groupBy("digest", "digest2").agg(F.min("doc_id").alias("first"))
    classes = saved(known.where("n_shingles > 0").join(same, ["digest", "digest2"]).select("doc_id", "first").distinct(), "classes")

    placed = known.select(F.explode("pivots").alias("shingle"), "doc_id", F.col("n_shingles").alias("n"))
    met = first_regions(placed, percent)
    outlines = known.where("outline is not null").select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "outline")
    regions = met.join(classes, "doc_id").select("region", F.col("first").alias("doc"), "n").distinct()
    regions = saved(split_by_outlines(regions, outlines, percent), "regions")
    sets = saved(member_sets(documents, regions, size), "sets")
    links = join_regions(regions, sets, percent, small_region)

    # Ids whose rows hold different texts join the groups of all of them.
    repeated = classes.groupBy("doc_id").agg(F.min("first").alias("lo"), F.max("first").alias("hi")).where("lo < hi")
    texts = classes.join(repeated, "doc_id", "left_semi").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    labels = connected_components(links.union(texts))
    first = classes.groupBy("doc_id").agg(F.min("first").alias("first"))
    grouped = first.join(labels, first["first"] == labels["node"], "left").select(
        "doc_id", F.coalesce("component", "first").alias("component"))
    return profile.select("doc_id", "n_shingles").join(grouped, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
