"""Importance resampling against a plain Python version, on made-up texts."""

import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow as pa

from factorlake.llm import resampling


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    return words, words + [" ".join(p) for p in zip(words, words[1:])]


def buckets(text, n=10_000):
    return [zlib.crc32(f.encode()) % n for f in features(text)[1]]


def brute_force(documents, target, percent=25, min_words=20, seed=7, n=10_000):
    s, t = [0] * n, [0] * n
    for texts, counts in ((documents, s), (target, t)):
        for _, text in texts:
            for b in buckets(text):
                counts[b] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + n) / ((a + 1) * (sum(t) + n)))) for a, b in zip(s, t)]
    rows = []
    for i, text in documents:
        found = [gain[b] for b in buckets(text)]
        weight = math.floor(sum(found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(found), weight, score, len(features(text)[0]) >= min_words])
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = [(*r[:4], k + 1) for k, r in enumerate(able[:percent * len(able) // 100])]
    return drawn + [(*r[:4], None) for r in able[len(drawn):]] + [(*r[:4], None) for r in rows if not r[4]]


WORDS = ["Kabis", "lodor", "éÉn", "42", "mi", "x" * 300, "ßeta", "nu", "RA", "日本", "pe"]


def some_text(seed, n):
    rng = np.random.default_rng(seed)
    return "".join(w + s for w, s in zip(rng.choice(WORDS, n), rng.choice([" ", ", ", "\n", "--", "_"], n)))


def test_checksums_of_slices(spark):
    data = np.random.default_rng(0).integers(0, 256, 5000).astype(np.uint8)
    starts = np.random.default_rng(1).integers(0, 4000, 400)
    ends = starts + np.random.default_rng(2).integers(0, 200, 400)
    assert resampling.bucketed_crc32(data, starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]


def test_features_keep_to_their_text():
    texts = ["One two", None, "", "two", "...", " a-B "]
    found, owner = resampling.feature_buckets(pa.array(texts))
    for i, text in enumerate(texts):
        assert sorted(found[owner == i].tolist()) == sorted(buckets(text))
    assert all(len(x) == 0 for x in resampling.feature_buckets(pa.array([None, ""], pa.string())))


def test_drawn_documents_match_plain_python(spark):
    documents = [(i, some_text(i, 5 + i % 60)) for i in range(300)]
    documents += [(1000, None), (1001, ""), (1002, "?!"), (1003, some_text(5, 20_000)), (7, some_text(7, 12)), (9, documents[9][1]), (None, some_text(3, 40))]
    target = [(0, some_text(4, 50)), (1, None), (2, "Lodor mi"), (3, some_text(11, 30))]
    table = spark.createDataFrame([(*d, "s", 0) for d in documents], "doc_id long, text string, score string, rank int").repartition(5)
    found = resampling.resample(table, spark.createDataFrame(target, "item_id long, text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(brute_force(documents, target), key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, some_text(1, 30)), (2, some_text(2, 30))], "doc_id long, text string")
    assert resampling.resample(none, some).count() == 0
    assert sorted(map(tuple, resampling.resample(some, none, percent=50).collect())) == sorted(
        brute_force([tuple(r) for r in some.collect()], [], percent=50))
