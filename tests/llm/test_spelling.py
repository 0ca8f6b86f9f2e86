"""Spelling variants against plain Python, on made-up words."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from factorlake.llm import spelling


def one_edit(a, b):
    """Exactly one inserted, deleted or replaced letter, straight from the definition."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(documents, min_length=6, min_count=5, times=5, typos=None):
    counts = Counter()
    for doc_id, text in documents:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for word in re.findall("[A-Za-zÀ-ÿ]+", lowered):
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if typos and h % typos == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    form, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in counts if one_edit(word, w)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= times * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    return [(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()]


def random_words(seed, n, letters="abé", shortest=0, longest=7):
    rng = np.random.default_rng(seed)
    return sorted({"".join(rng.choice(list(letters), rng.integers(shortest, longest + 1))) for _ in range(n)})


def test_pairs_in_sorted_lists():
    lists = [random_words(i, 150) for i in range(4)] + [["abab"], ["", "a"], ["abcdefgh", "abcdefgi", "abdefgh", "zabcdefgh"]]
    groups = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    words = [w for x in lists for w in x]
    a, b = spelling.pairs_one_edit_apart(groups, pa.array(words))
    wanted = {(i, j) for i in range(len(words)) for j in range(len(words)) if groups[i] == groups[j] and one_edit(words[i], words[j])}
    assert sorted(zip(a.tolist(), b.tolist())) == sorted(wanted)


@pytest.mark.parametrize("largest_group", [20_000, 3])
def test_near_words_in_whole_and_in_split_groups(spark, largest_group):
    words = random_words(7, 900, shortest=2, longest=9) + ["x" * 200, "x" * 199 + "y"]
    found = spelling.near_words(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long"), largest_group)
    assert sorted(tuple(r)[:2] for r in found.collect()) == sorted((a, b) for a in words for b in words if one_edit(a, b))


@pytest.mark.parametrize("typos", [None, 7])
def test_forms_and_roots_match_plain_python(spark, typos):
    rng = np.random.default_rng(3)
    spellings = ["colour", "Color", "colours", "colouur", "coulour", "ÉTRANGER", "étranger", "etranger", "Étrangers", "straßen", "strassen", "strasen", "lonely", "longly"]
    weights = np.array([900, 9, 60, 5, 12, 1, 300, 40, 8, 200, 30, 6, 50, 50]) / 1671
    documents = [(i, " ".join(rng.choice(spellings, 30, p=weights)) + ",aé2bc_déf" * (i % 3)) for i in range(120)]
    documents += [(500, None), (501, ""), (502, "123 !"), (None, "colour " * 7), (3, documents[3][1]), (503, "Colour-" * 5000)]
    table = spark.createDataFrame([(*d, "w", 1) for d in documents], "doc_id long, text string, word string, n int").repartition(3)
    found = spelling.group_spellings(table, typos=typos)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(documents, typos=typos))


def test_no_words(spark):
    documents = spark.createDataFrame([(1, "short one"), (2, None)], "doc_id long, text string")
    assert spelling.group_spellings(documents).count() == spelling.group_spellings(documents.limit(0)).count() == 0
