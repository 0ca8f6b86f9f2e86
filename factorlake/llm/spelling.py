"""Grouping of spelling variants: words of a corpus that are one edit apart.

Two words one edit apart agree in their first or in their last half, so words
meet in groups that share a half.  Each group is a sorted list, and the
remaining halves are compared by dynamic programming over it: words that share
a prefix share the rows of their edit matrices, kept to the band of one edit,
and a range of words is left as soon as its common prefix is two edits away.
All words of a task walk their lists together, one letter at a time.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.llm.shared import saved

#: Words are runs of these letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"

#: A larger group is split again by the halves of what its words do not share yet.
LARGEST_GROUP = 20_000

#: Words of one length that a task compares at once, and the ranges it holds in each step.
BLOCK, MOST_RANGES = 200_000, 1_000_000


def with_typos(word: Column, doc_id: Column, every: int) -> Column:
    """The word, or in one of `every` cases by the checksum of document and word, the word without one letter."""
    h = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word).cast("binary"))
    at = (h % F.length(word)).cast("int")
    return F.when(h % every == 0, F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))).otherwise(word)


def count_words(documents: DataFrame, min_length: int, min_count: int, typos: int | None) -> DataFrame:
    """Words of at least `min_length` letters that occur `min_count` times or more (word, n)."""
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = documents.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))
    words = words.where(F.length("word") >= min_length)
    if typos:
        words = words.select(with_typos(F.col("word"), F.col("doc_id"), typos).alias("word")).where(F.length("word") >= min_length)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def share_halves(members: DataFrame) -> DataFrame:
    """Place words in groups (region, size, word, n, rest) by the halves of `rest`, what they do not share yet.

    `size` is the length of the longer word of a pair, counted within rest.  A
    word takes part as the longer or equal one and as the shorter one.  The new
    rest is what follows or precedes the shared half.
    """
    length = F.length("rest")
    sized = members.select("region", "word", "n", "rest", F.explode(F.array(length, length + 1)).alias("size"))
    half, last = F.floor(F.col("size") / 2).cast("int"), F.ceil(F.col("size") / 2).cast("int")
    cut = length - last
    head = F.struct(F.lit("head").alias("side"), F.substring("rest", F.lit(1), half).alias("shared"),
                    F.substring("rest", half + 1, length).alias("left"))
    tail = F.struct(F.lit("tail").alias("side"), F.substring("rest", cut + 1, last).alias("shared"),
                    F.substring("rest", F.lit(1), cut).alias("left"))
    return (sized.select("region", "size", "word", "n", F.inline(F.array(head, tail)))
            .select(F.concat_ws(" ", "region", "size", "side", "shared").alias("region"),
                    "word", "n", F.col("left").alias("rest")))


def letters_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words as rows padded with zeros, and the words' lengths."""
    lengths = pa.compute.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    matrix = np.zeros((len(words), int(lengths.max(initial=0)) + 2), np.uint32)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = codes
    return matrix, lengths


def pairs_one_edit_apart(groups: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of all words of one group that are exactly one edit apart, both ways round.

    `groups` is sorted, and words are distinct and sorted by code points within a group.
    """
    letters, lengths = letters_of(words)
    n, width = letters.shape
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    differs = np.concatenate([[True], groups[1:] != groups[:-1]])
    edges = np.append(np.flatnonzero(differs), n)
    # Common prefix of each word with the one before; -1 where a group begins.
    common = np.full(n, -1)
    common[1:] = np.where(differs[1:], -1, (letters[1:] != letters[:-1]).argmax(1))
    found = []
    first, last = np.repeat(edges[:-1], np.diff(edges)), np.repeat(edges[1:], np.diff(edges))
    work = np.cumsum(last - first)
    at = 0
    while at < n:  # queries whose lists hold at most MOST_RANGES words together
        to = max(at + 1, int(np.searchsorted(work, (work[at - 1] if at else 0) + MOST_RANGES, "right")))
        found.append(_walk(letters, lengths, common, np.arange(at, to), first[at:to], last[at:to]))
        at = to
    a, b = (np.concatenate(x) for x in zip(*found))
    return a, b


def _walk(letters, lengths, common, query, low, high) -> tuple[np.ndarray, np.ndarray]:
    """Walk every query through the words low..high of its list; see `pairs_one_edit_apart`.

    A state is a query, a range of words that share their first `depth` letters,
    and three cells of the edit matrix row of that prefix: against the query's
    first depth - 1, depth and depth + 1 letters.
    """
    far = np.int8(9)
    cells = np.tile(np.array([far, 0, 1], np.int8), (len(query), 1))
    a, b = [], []
    for depth in range(letters.shape[1]):
        # Split each range where the next letter changes, by the prefixes that neighbours share.
        splits = np.flatnonzero(common == depth)
        before, after = np.searchsorted(splits, low, "right"), np.searchsorted(splits, high, "left")
        parts = after - before + 1
        state = np.repeat(np.arange(len(query)), parts)
        which = np.arange(len(state)) - np.repeat(np.cumsum(parts) - parts, parts)
        inner = np.append(splits, 0)
        start = np.where(which == 0, low[state], inner[np.minimum(before[state] + which - 1, len(splits))])
        end = np.where(which == parts[state] - 1, high[state], inner[np.minimum(before[state] + which, len(splits))])
        query, low, high, cells = query[state], start, end, cells[state]

        letter, size = letters[low, depth], lengths[query]
        done = letter == 0  # the only word of the range ends here
        gap = size - depth + 1
        near = done & (gap >= 0) & (gap <= 2)
        near[near] = cells[near, gap[near]] == 1
        a.append(query[near])
        b.append(low[near])

        # Next row of the matrix; beyond the query's end there is nothing to compare with.
        wrong = [np.where(depth + k < 0, far, letter != letters[query, max(depth + k, 0)]).astype(np.int8) if depth + k < letters.shape[1]
                 else np.full(len(query), far) for k in (-1, 0, 1)]
        first = np.minimum(cells[:, 1] + 1, cells[:, 0] + wrong[0])
        second = np.minimum(np.minimum(cells[:, 2] + 1, cells[:, 1] + wrong[1]), first + 1)
        third = np.minimum(cells[:, 2] + wrong[2], second + 1)
        second = np.where(depth + 1 > size, far, second)
        third = np.where(depth + 2 > size, far, third)
        cells = np.minimum(np.stack([first, second, third], 1), far).astype(np.int8)
        alone = (high - low == 1) & (low == query)
        keep = ~done & ~alone & (cells.min(1) <= 1)
        query, low, high, cells = query[keep], low[keep], high[keep], cells[keep]
        if not len(query):
            break
    return np.concatenate(a), np.concatenate(b)


def near_words(words: DataFrame, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """All pairs of distinct words exactly one edit apart, both ways round (word, near, near_n)."""
    def compare(batches):
        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += batch.num_rows
            if held >= BLOCK:
                table = pa.Table.from_batches(waiting).combine_chunks()
                region = table["region"].combine_chunks()
                cut = pa.compute.index(region, region[-1]).as_py()  # the last group may go on
                if cut:
                    yield from pairs(table.slice(0, cut))
                waiting = table.slice(cut).to_batches()
                held = table.num_rows - cut
        if held:
            yield from pairs(pa.Table.from_batches(waiting))

    def pairs(table):
        table = table.combine_chunks()
        groups = table["region"].combine_chunks().dictionary_encode().indices.to_numpy()
        a, b = pairs_one_edit_apart(groups, table["rest"].combine_chunks())
        for at in range(0, len(a), BLOCK):
            x, y = table.take(a[at:at + BLOCK]), table.take(b[at:at + BLOCK])
            yield from pa.table([x["word"], y["word"], y["n"]], ["word", "near", "near_n"]).to_batches()

    members = words.select(F.lit("").alias("region"), "word", "n", F.col("word").alias("rest"))
    found = None
    while True:
        members = saved(share_halves(members), "spelling-groups")
        sizes = members.groupBy("region").agg(F.count("*").alias("size"), F.max(F.length("rest")).alias("open")).where("size > 1")
        # Groups whose words differ in one letter at most cannot grow beyond the alphabet.
        large = (F.col("size") > largest_group) & (F.col("open") > 1)
        small = members.join(sizes.where(~large).select("region"), "region", "left_semi")
        near = small.repartition("region").sortWithinPartitions("region", "rest").select("region", "rest", "word", "n").mapInArrow(
            compare, "word string, near string, near_n long")
        found = near if found is None else found.union(near)
        members = members.join(sizes.where(large).select("region"), "region", "left_semi")
        if members.isEmpty():
            return found.distinct()


def group_spellings(documents: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5, typos: int | None = None) -> DataFrame:
    """Find for every word of the corpus the spelling that it is probably a variant of.

    Words are runs of Latin letters with A-Z in lower case; those of at least
    `min_length` letters that occur `min_count` times or more take part.  Two
    words are near if one inserted, deleted or replaced letter turns one into
    the other.  The form of a word is its most frequent near word (of equally
    frequent ones, the first in code-point order), if it is at least `times` as
    frequent.  Returns one row per word (word, form, root, n, n_near, form_n):
    root is the end of the chain of forms, the word itself if it has none.

    `documents` has doc_id and text; other columns are ignored.  Null and empty
    texts have no words, repeated rows count each time, and an empty table gives
    no rows.  With `typos`, about one in so many words first loses a letter,
    chosen by a checksum of doc_id and word, to measure how many are found again.
    """
    words = saved(count_words(documents, min_length, min_count, typos), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    forms = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= times * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))).alias("best"))
    forms = saved(forms.select("word", "best.form", "n", "n_near", "best.form_n"), "spelling-forms")

    # Chains are short, as counts grow `times`-fold with each link; every step halves what is left of them.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.toDF("root", "next")
        roots = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return forms.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
