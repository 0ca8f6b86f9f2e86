"""Word and shingle hashes of whole text columns, computed on Arrow buffers.

A batch of texts is one byte buffer with offsets.  Words are maximal runs of
word bytes; every word gets a 64-bit hash from a few passes over the buffer,
so the cost per word does not depend on Python objects.  Hashes are the same
in every task, whatever batch or partition a text is in.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 16

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_classes(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(word byte?, value of the byte) for each of the 256 bytes; A-Z count as a-z."""
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    folded = np.arange(256)
    folded[65:91] += 32
    values = mix(folded.astype(np.uint64) + np.uint64(1))
    return is_word, np.where(is_word, values, np.uint64(0))


#: Words are runs of anything but ASCII white space.
SPACED = byte_classes(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and any character beyond ASCII.
ALPHANUMERIC = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, BLOCK_BYTES)
_INVERSES = _powers(_BASE_INVERSE, BLOCK_BYTES)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray,
                breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in the buffer; no word spans two texts or a position in `breaks`."""
    inside = is_word[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    if breaks is not None:
        firsts = np.concatenate([firsts, breaks])
    before[firsts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[firsts[firsts > 0] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def word_hashes(texts: pa.Array, classes: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 bounds of each text's words among them."""
    data, offsets = text_buffer(texts)
    return hash_buffer(data, offsets, classes)


def hash_buffer(data: np.ndarray, offsets: np.ndarray,
                classes: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """`word_hashes` of a byte buffer with text offsets."""
    starts, ends = word_bounds(data, offsets, classes[0])
    return hash_words(data, starts, ends, classes), np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, classes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Hashes of the words that `word_bounds` found."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        block = classes[1][data[base:ends[to - 1]]]
        if len(block) <= BLOCK_BYTES:
            powers, inverses = _POWERS, _INVERSES
        else:  # one word longer than a block
            powers, inverses = _powers(_BASE, len(block)), _INVERSES
        block *= powers[:len(block)]
        local = starts[at:to] - base
        hashes[at:to] = np.add.reduceat(block, local) * inverses[local]
        at = to
    return mix(hashes)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` consecutive words at every position where so many follow."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= _BASE
        out += words[k:k + n]
    return mix(out)


def shingle_sets(texts: pa.Array, size: int):
    """Yield for each text the sorted distinct hashes of its `size`-word shingles.

    A text with fewer words, but not none, has its whole word sequence as the
    only shingle.  Null, empty and blank texts have none.
    """
    words, bounds = word_hashes(texts, SPACED)
    windows = window_hashes(words, size)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            found = np.sort(windows[a:b - size + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        else:
            yield window_hashes(words[a:b], b - a) if b > a else windows[:0]
