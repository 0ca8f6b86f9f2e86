"""Every operator on small tables with odd rows, against plain Python.

All texts, pages and chat turns are made up for these tests.
"""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlake.llm import (chat, decontaminate, embedding_dedup, jaccard_join, language_id, license_scan, line_dedup,
                            packing, quality, warc)
from factorlake.llm.components import connected_components, stars

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ra") for b in ("bis", "dor", "fen", "gul", "hat")]


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def documents(spark):
    base, long = prose(1, 60), prose(2, 30_000)
    rows = [(1, base), (2, base), (3, base.upper() + " kabis"), (4, None), (5, ""), (6, " \n\t"), (7, "lone"), (8, "Lone"),
            (9, long), (10, prose(3, 40)), (10, prose(3, 40)), (None, base), (11, base + " " + prose(4, 60))]
    rows += [(20 + i, prose(5, 80) + f" extra{i}") for i in range(40)]
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n_hit int, score string")


def collected(df):
    return [tuple(r) for r in df.collect()]


def test_components_of_a_chain_and_of_no_links(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(31, 30), (30, 31), (7, 7), (None, 3)], "a long, b long")
    found = dict(collected(connected_components(links)))
    assert found == {**{i: 1 for i in range(1, 21)}, 30: 30, 31: 30}
    assert connected_components(links.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(documents):
    def shingles(text):
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    rows = [(r[0], shingles(r[1])) for r in documents.select("doc_id", "text").collect()]
    group = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if None not in (i, j) and a and b and 100 * len(a & b) >= 90 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = collected(jaccard_join.near_duplicates(documents, 3, 90))
    assert sorted(found, key=str) == sorted(((i, len(s), group[i]) for i, s in rows), key=str)
    assert jaccard_join.near_duplicates(documents.limit(0)).count() == 0


def test_only_sets_of_similar_size_meet_at_a_shared_shingle(spark):
    placed = [(7, 1, 100), (7, 2, 300), (7, 3, 90), (8, 1, 100), (8, 4, 89), (9, 2, 300), (9, 5, 301), (9, 6, 1000)]
    met = jaccard_join.first_regions(spark.createDataFrame(placed, "shingle long, doc_id long, n long"), 90).collect()
    assert sorted((r["doc_id"], r["n"]) for r in met) == [(1, 100), (2, 300), (3, 90), (5, 301)]
    region = {r["doc_id"]: r["region"] for r in met}
    assert region[1] == region[3] and region[2] == region[5]


def test_copy_without_id_hides_no_near_duplicate(spark):
    base = prose(1, 60)
    rows = spark.createDataFrame([(None, base), (1, base), (2, base + " kabis")], "doc_id long, text string").coalesce(1)
    assert {r[0]: r[2] for r in collected(jaccard_join.near_duplicates(rows, 3, 90))} == {None: None, 1: 1, 2: 1}


def test_texts_that_share_an_id_are_deduplicated_apart(spark):
    import corpus_pipeline
    texts = [prose(i, 60) for i in range(3)]
    rows = [(1, texts[0]), (2, texts[0] + " kabis"), (2, texts[1]), (2, texts[1]), (3, texts[2]), (3, texts[1] + " kabis"), (None, texts[0])]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(collected(kept), key=str) == sorted([rows[0], rows[2], rows[4], rows[6]], key=str)


def test_links_of_one_region_and_of_one_task():
    """Random sets against plain Python, some of them connected already."""
    rng = np.random.default_rng(0)
    docs = rng.permutation(60) + 100
    base = rng.integers(0, 1 << 63, 90, dtype=np.uint64)
    sets = [np.unique(np.append(rng.choice(base, rng.integers(78, 91), replace=False), np.uint64(i))) for i in range(60)]
    known = np.where(docs < 110, 100, docs)
    links = [(a, b) for a, b in zip(docs, known)]
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            shared = len(np.intersect1d(x, y))
            if 100 * shared >= 90 * (len(x) + len(y) - shared):
                links.append((docs[i], docs[j]))
    group = {d: d for d in docs}
    for _ in docs:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert 3 < len(set(group.values())) < 50
    moved = {d: g for d, g in group.items() if d != g}
    assert dict(zip(*jaccard_join.link_region(docs, known, sets, 90))) == moved
    assert dict(zip(*stars(*np.array(links).T))) == moved


def test_repeated_lines_stay_in_the_first_document(spark):
    rows = [(2, "A shared line here\nown words of two"), (1, " a SHARED line here\t\na shared line here\nshort"), (3, "short\na shared line here"), (4, None),
            (None, "a shared line here")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, N_lines int"))
    assert sorted(collected(found.select("doc_id", "text", "n_lines", "n_dropped")), key=str) == sorted([
        (1, rows[1][1], 3, 0), (2, "own words of two", 2, 1), (3, "short", 2, 1), (4, "", 1, 0), (None, "a shared line here", 1, 0)], key=str)


def test_benchmark_passages_are_found_and_cut(spark, monkeypatch):
    item = prose(7, 20)
    documents = spark.createDataFrame([(1, "before " + item.upper().replace(" ", ", ") + " after"), (2, item[:30]), (3, None), (4, "two words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "two, words")], "item_id long, text string")
    counts = [(1, 22, 20, ["5"]), (2, len(item[:30].split()), 0, []), (3, 0, 0, []), (4, 2, 2, ["7"])]
    found = decontaminate.find_passages(documents, benchmark).select("doc_id", "n_words", "n_hit", "items")
    assert sorted(collected(found)) == counts
    assert [r[0] for r in collected(decontaminate.remove_contaminated(documents, benchmark).orderBy("doc_id"))] == [2, 3]
    assert collected(decontaminate.find_passages(documents, benchmark, cut=True).where("doc_id = 1").select("text")) == [("before  after",)]
    monkeypatch.setattr(decontaminate, "WINDOWS_PER_SCAN", 3)
    assert sorted(collected(decontaminate.find_passages(documents, benchmark).select("doc_id", "n_words", "n_hit", "items"))) == counts
    cut = decontaminate.find_passages(documents, benchmark, cut=True).select("doc_id", "text", "n_hit")
    assert sorted(collected(cut)) == [(1, "before  after", 20), (2, item[:30], 0), (3, None, 0), (4, "", 2)]


def test_license_notices_are_found_by_containment(spark):
    texts = [prose(i, 50) + " " + notice.upper() + " " + prose(i + 1, 9) for i, (_, notice) in enumerate(license_scan.NOTICES)]
    documents = spark.createDataFrame([*enumerate(texts), (90, None), (91, ""), (92, "the MIT License"), (93, prose(8, 500))], "doc_id long, text string")
    found = collected(license_scan.scan_licenses(documents).select("doc_id", "license_id"))
    assert sorted(found) == [(i, name) for i, (name, _) in enumerate(license_scan.NOTICES)]


def test_whole_licences_and_headers_are_told_apart(spark):
    texts = {file.name: file.read_text() for file in license_scan.TEXTS.glob("*.txt")}
    texts["both.txt"] = texts["BSD-2-Clause.txt"] + prose(1, 50) + " " + texts["MIT.txt"]
    documents = spark.createDataFrame([(name, f"{prose(2, 30)} {text} {prose(3, 30)}") for name, text in texts.items()], "doc_id string, text string")
    found = {}
    for name, license_id in collected(license_scan.scan_licenses(documents).select("doc_id", "license_id")):
        found.setdefault(name, []).append(license_id)
    assert sorted(found.pop("both.txt")) == ["BSD-2-Clause", "MIT"]
    assert found == {name: [name.removesuffix(".txt").removesuffix(".header")] for name in texts if name != "both.txt"}


def test_edited_licence_is_found_by_what_is_left(spark):
    words = (license_scan.TEXTS / "MIT.txt").read_text().split()
    words[2::54] = ["edited"] * len(words[2::54])
    found = license_scan.scan_licenses(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string"))
    assert [r[:2] for r in collected(found)] == [(1, "MIT")]


def test_packing_keeps_every_token_once(documents):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [(100 + i, t) for i, t in enumerate(["it's don't 'S x.'t", "é. «a» b12c <|endoftext|> z", "a\x1eb c\x1cd e", "Ünḯ ΣΑΣ."])]
    documents = documents.select("doc_id", "text").union(documents.sparkSession.createDataFrame(odd, "doc_id long, text string"))
    pieces = packing.pack_documents(documents.where("doc_id <> 10"), path).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in documents.where("doc_id <> 10").collect():
        own = pieces[pieces["doc_id"] == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own["tokens"].map(bytes)), np.uint32)
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    fill = pieces.groupby("sequence_id")["length"].sum()
    assert all(n <= 2048 and n & (n - 1) == 0 for n in fill)


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(30, 16))
    vectors = np.repeat(centre, 5, 0) + rng.normal(size=(150, 16)) * 0.25
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, vectors[4].tolist()), (201, None), (202, [0.0] * 16), (203, [float("nan")] * 16), (204, [None, 1.0]), (205, [])]
    unit = np.array([r[1] for r in rows[:151]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    found = {r[0]: tuple(r)[1:] for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    ids = np.array([r[0] for r in rows[:151]])
    least = ids.copy()
    for _ in ids:
        least = np.array([least[row].min() for row in near])
    assert all(found[i] == (row.sum() - 1, c, i == c) for i, row, c in zip(ids, near, least))
    assert all(found[i] == (0, i, True) for i in range(201, 206))


def test_archives_give_back_every_page(spark):
    rows = [(1, "http://a", "x" * 1500), (2, None, "x" * 1500), (3, "http://c", "small"), (4, "http://d", "small"), (5, "http://e", None)]
    found = warc.archive_round_trip(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [(r.page_id, r.url, r.payload and r.payload.decode(), r.payload_bytes, r.record_type, r.refers_to) for r in found] == [
        (1, "http://a", None, 1500, "revisit", 2), (2, None, "x" * 1500, 1500, "response", None), (3, "http://c", "small", 5, "response", None),
        (4, "http://d", "small", 5, "response", None), (5, "http://e", b"", 0, "response", None)]


def test_each_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "rules"), (1, 1, "ann", "hi <|im_end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (2, 0, "system", "alone"), (None, 0, "ann", "lost")]
    found = {r.perspective: r for r in chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {"ann", "bob"}
    assert found["ann"].text == "<|im_start|>system\nrules<|im_end|>\n<|im_start|>assistant\nhi < |im_end|><|im_end|>\n<|im_start|>user name=bob\n<|im_end|>\n"
    assert [found["ann"].text[m.begin:m.begin + m.length] for m in found["ann"].masks] == ["hi < |im_end|><|im_end|>\n"]


def test_languages_and_quality_on_held_out_documents(spark, data_dir):
    from factorlake.llm import jobs
    tables = os.path.join(data_dir, "sf0.01")
    found = jobs.document_languages(spark, tables).join(jobs.table(spark, tables, "documents").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    found = jobs.document_quality(spark, tables).join(jobs.table(spark, tables, "labels"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_few_entries_leave_the_rest_to_ngrams(spark, data_dir):
    from factorlake.llm import jobs
    documents = jobs.table(spark, os.path.join(data_dir, "sf0.001"), "documents").select("doc_id", "text", "lang")
    for entries in (50, 1000):
        model = language_id.train(documents.where(~jobs.held_out()), entries)
        assert max(len(known) for known, _ in model["tables"]) <= entries * len(model["langs"])
        found = language_id.predict_language(documents.where(jobs.held_out() & F.col("lang").isNotNull()), model)
        assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9


def test_quality_depends_on_the_words(spark):
    # Made-up prose and keyword spam of the same shape.
    good, bad = "river stone morning walked slowly garden letter window".split(), "casino bonus cheap pills winner credit loans discount".split()
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice((bad, good)[i % 2], 60)), i % 2) for i in range(80)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality.score_quality(documents.where("doc_id >= 60"), quality.train(*[documents.where("doc_id < 60")] * 2))
    assert all((r.score > 0.9) == (r.quality == 1) and (r.score < 0.1) == (r.quality == 0) for r in scored.collect())


def test_a_word_counts_however_often_a_labelled_text_repeats_it(spark):
    known = spark.createDataFrame([(1, "kabis " * 65_536, 1), (2, "12 34", 0)], "doc_id long, text string, quality int")
    scored = quality.score_quality(spark.createDataFrame([(3, "kabis")], "doc_id long, text string"), quality.train(known, known))
    assert scored.first()["score"] > 0.5


def test_models_take_texts_without_words(spark):
    known = spark.createDataFrame([(1, "one two", "en", 1), (2, "eins zwei", "de", 0), (3, None, None, None)], "doc_id long, text string, lang string, quality int")
    model = language_id.train(known)
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "zwei"), (4, "漢字")], "doc_id long, text string")
    assert [r[0] for r in collected(language_id.predict_language(odd, model).orderBy("doc_id").select("lang_pred"))] == ["und", "und", "de", "de"]
    assert {r[0] for r in collected(language_id.predict_language(odd, language_id.train(known.limit(0))).select("lang_pred"))} == {"und"}
    assert all(0 <= r[0] <= 1 for r in collected(quality.score_quality(odd, quality.train(known, known)).select("score")))
    assert {r[0] for r in collected(quality.score_quality(odd, quality.train(known.limit(0), known)).select("score"))} == {0.5}


def test_regions_of_any_size_keep_every_link(spark):
    """Near copies just within and just beyond the threshold, in regions that fit a task and in split ones."""
    rng = np.random.default_rng(9)
    base = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(60):
        words = list(base)
        for at in rng.choice(300, rng.integers(2, 9), replace=False):
            words[at] = f"x{rng.integers(1 << 30)}"
        texts.append(words)
    sets = [{tuple(w[i:i + 3]) for i in range(298)} for w in texts]
    group = list(range(60))
    for _ in range(60):
        for i in range(60):
            for j in range(60):
                if 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    assert 5 < len(set(group)) < 55
    documents = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    for small in (jaccard_join.SMALL_REGION, 4):
        found = jaccard_join.near_duplicates(documents, 3, 90, small_region=small)
        assert [r.component_id for r in found.orderBy("doc_id").collect()] == group
