"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from factorlake.llm.shared import text_slices
from factorlake.llm.words import SPACED, hash_words, text_buffer, word_bounds

#: Tokens that a task gathers before it packs them.
SHARD_TOKENS = 2_000_000
#: Places, as a power of two, for words whose token ids a task remembers.
CACHE_BITS = 21
#: Token ids that it remembers at most.
CACHE_IDS = 4_000_000
#: Stands between words that are encoded together; a word that holds it is encoded alone.
BREAK = "\x1e"
#: Steps of the least-squares solver.
STEPS = 20

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


def _kinds() -> np.ndarray:
    """Kind of each byte: 1 for ASCII letters, 2 for digits and marks, 3 for the apostrophe, 0 for all others."""
    kinds = np.zeros(256, np.uint8)
    kinds[33:127] = 2
    kinds[65:91] = kinds[97:123] = 1
    kinds[ord("'")] = 3
    return kinds


KINDS = _kinds()


class WordEncoder:
    """Token ids of whole texts, for tokenizers that drop white space and case.

    Such a tokenizer treats what stands between white space on its own, and
    letters apart from marks and digits.  A run of either, here a word, is encoded when it is new and looked up by its hash
    afterwards; a newer word takes the place of an older one in the cache.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import AddedToken, Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.single = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.add_special_tokens([AddedToken(BREAK, normalized=False)])
        self.special = [t.content.encode() for t in self.single.get_added_tokens_decoder().values()]
        self.break_id = self.tokenizer.token_to_id(BREAK)
        self.clear()

    def clear(self) -> None:
        self.words = np.zeros(1 << CACHE_BITS, np.uint64)
        self.rows = np.zeros(1 << CACHE_BITS, np.int32)
        self.ends = np.zeros(1, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        ids, lengths = [], []
        for at in range(0, len(words), 2000):
            some = words[at:at + 2000]
            if any(BREAK in word for word in some):
                found = [self.single.encode(word, add_special_tokens=False).ids for word in some]
                ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
                lengths.append(np.array([len(f) for f in found]))
                continue
            found = self.tokenizer.encode_batch_fast([BREAK.join(some) + BREAK], add_special_tokens=False)[0]
            found = np.array(found.ids, np.uint32)
            breaks = np.flatnonzero(found == self.break_id)
            ids.append(np.delete(found, breaks))
            lengths.append(np.diff(breaks, prepend=-1) - 1)
        return np.concatenate(ids), np.concatenate(lengths)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by `end_id`, and the n + 1 bounds of the texts."""
        if len(self.ids) > CACHE_IDS:
            self.clear()
        data, offsets = text_buffer(texts)
        breaks = None
        if not any(token in data.tobytes() for token in self.special):  # these hold marks and letters
            kinds = KINDS[data]
            last, this = kinds[:-1], kinds[1:]
            breaks = np.flatnonzero(((last == 1) & (this > 1)) | ((last == 2) & (this == 1))) + 1
        starts, ends = word_bounds(data, offsets, SPACED[0], breaks)
        hashes = hash_words(data, starts, ends, SPACED)
        places = (hashes >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
        rows = self.rows[places]
        new = np.flatnonzero(self.words[places] != hashes)
        if len(new):
            _, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            words = [data[a:b].tobytes().decode() for a, b in zip(starts[new[first]].tolist(), ends[new[first]].tolist())]
            encoded, lengths = self.encode_words(words)
            rows[new] = which + len(self.ends) - 1
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths, dtype=np.int32)])
            self.ids = np.concatenate([self.ids, encoded])
            self.words[places[new]], self.rows[places[new]] = hashes[new], rows[new]
        begins = self.ends[rows]
        lengths = self.ends[1:][rows] - begins
        word_ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(begins - word_ends[:-1], lengths)
        places += np.arange(len(places))
        text_ends = word_ends[np.searchsorted(starts, offsets)]
        return np.insert(self.ids[places], text_ends[1:], np.uint32(end_id)), text_ends + np.arange(len(text_ends))


def length_combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """All pairs and triples of the given lengths that fill the window, as rows of three with 0 for none."""
    there = np.zeros(window + 1, bool)
    there[lengths] = True
    a = lengths[2 * lengths <= window]
    pairs = np.stack([a, window - a, np.zeros_like(a)], 1)[there[window - a]]
    x, y = np.meshgrid(lengths[3 * lengths <= window], a, indexing="ij")
    z = window - x - y
    good = (x <= y) & (y <= z)
    good[good] = there[z[good]]
    return np.concatenate([pairs, np.stack([x[good], y[good], z[good]], 1)])


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each combination: non-negative least squares against the histogram of lengths.

    Multiplicative steps keep the counts non-negative and lower the squared
    difference between used and present lengths each time.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0
    gain = wanted[combinations].sum(1)
    counts = np.full(len(combinations), wanted.sum() / max(1, 3 * len(combinations)))
    for _ in range(STEPS):
        used = np.bincount(combinations.ravel(), np.repeat(counts, 3), len(wanted))
        used[0] = 0
        counts *= gain / np.maximum(used[combinations].sum(1), 1e-12)
    return counts


def plan_sequences(lengths: np.ndarray, window: int) -> tuple[list[list[int]], list[int]]:
    """Pieces (by position in `lengths`) that fill windows exactly, and the pieces left over, longest first.

    Repeat counts of the combinations are rounded, those of the highest first,
    as far as there are pieces of these lengths.
    """
    histogram = np.bincount(lengths, minlength=window + 1)
    order = np.argsort(lengths, kind="stable")
    stacks = {int(n): group.tolist() for n, group in zip(np.unique(lengths), np.split(order, np.cumsum(histogram[histogram > 0])[:-1]))}
    combinations = length_combinations(np.flatnonzero(histogram), window)
    counts = solve_repeats(combinations, histogram)
    order = np.argsort(-counts, kind="stable")
    full, left = [], histogram.copy()
    left[0] = 3
    for at in range(0, len(order), 5000):
        some = order[at:at + 5000]
        some = some[(left[combinations[some]] > 0).all(1)]
        for parts, times in zip(combinations[some].tolist(), np.maximum(1, np.rint(counts[some])).astype(int).tolist()):
            parts = [n for n in parts if n]
            while times and all(left[n] >= parts.count(n) for n in parts):
                full.append([stacks[n].pop() for n in parts])
                left[parts] = [len(stacks[n]) for n in parts]
                times -= 1
    return full, [i for n in sorted(stacks, reverse=True) for i in stacks[n]]


def pack_documents(documents: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most `window` tokens.

    A document is the ids of its text and `end_id`.  Documents of a window or
    more are cut into full windows and a rest.  The rests of a shard are
    combined by `plan_sequences`; what is left over is packed greedily, and
    the piece that crosses a window's end is cut there.  So every sequence is
    full except at the end of a task, where the last tokens go into sequences
    whose lengths are powers of two and need no padding.

    Returns a row per piece: doc_id, start (ids of the document before it),
    length, doc_tokens, sequence_id, offset in the sequence, and tokens, the
    ids as little-endian unsigned 32-bit numbers.  Every id is in exactly one
    piece.  A null or empty text is `end_id` alone.  Repeated rows are packed
    as often as they occur; a null doc_id stays null.  Other columns are
    ignored.  `tokenizer_file` must be readable on all executors and name a
    tokenizer that drops white space and case (see `WordEncoder`).  `window` is a
    power of two.
    """
    def pack(batches):
        encoder = WordEncoder(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 32
        held, tokens, waiting = [], 0, []

        def emit(sequences):
            nonlocal sequence
            rows = []
            for pieces in sequences:
                offset = 0
                for doc_id, start, total, ids in pieces:
                    rows.append((doc_id, start, len(ids), total, sequence, offset, ids.tobytes()))
                    offset += len(ids)
                sequence += 1
            for at in range(0, len(rows), 5000):
                kinds = [pa.int64()] * 6 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[at:at + 5000]), kinds)],
                                                 [f.split()[0] for f in PIECES.split(", ")])

        def flush():
            """Pack the rests held; return the sequences filled, and keep the last tokens waiting."""
            nonlocal held, tokens, waiting
            full, left = plan_sequences(np.array([len(p[3]) for p in held]), window)
            sequences = [[held[i] for i in pieces] for pieces in full]
            room = window - sum(len(p[3]) for p in waiting)
            for i in left:
                doc_id, start, total, ids = held[i]
                while len(ids) >= room:
                    sequences.append([*waiting, (doc_id, start, total, ids[:room])])
                    start, ids, waiting, room = start + room, ids[room:], [], window
                if len(ids):
                    waiting.append((doc_id, start, total, ids))
                    room -= len(ids)
            held, tokens = [], 0
            return sequences

        for batch in text_slices(batches):
            ids, bounds = encoder.encode(batch["text"], end_id)
            whole = []
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                rest = b - (b - a) % window
                whole += [[(doc_id, at - a, b - a, ids[at:at + window])] for at in range(a, rest, window)]
                if rest < b:
                    held.append((doc_id, rest - a, b - a, ids[rest:b].copy()))
                    tokens += b - rest
            yield from emit(whole)
            if tokens >= SHARD_TOKENS:
                yield from emit(flush())
        if held:
            yield from emit(flush())
        yield from emit(_in_powers_of_two(waiting))

    return documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)


def _in_powers_of_two(pieces: list[tuple]) -> list[list[tuple]]:
    """Cut pieces that fill less than a window into sequences whose lengths are powers of two."""
    left, sequences = sum(len(p[3]) for p in pieces), []
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequences.append([])
        while room:
            doc_id, start, total, ids = pieces.pop()
            sequences[-1].append((doc_id, start, total, ids[:room]))
            if len(ids) > room:
                pieces.append((doc_id, start + room, total, ids[room:]))
            room -= min(room, len(ids))
    return sequences
