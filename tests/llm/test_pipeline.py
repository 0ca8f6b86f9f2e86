"""The corpus pipeline on small made-up tables."""

import numpy as np

import corpus_pipeline
from factorlake.llm import chat

ENGLISH = "the house of and water people with time river over mountain winter small garden many".split()
GERMAN = "das haus von und wasser leute mit zeit fluss über berg winter klein garten viele".split()


def prose(words, seed, n=80):
    return " ".join(np.random.default_rng(seed).choice(words, n))


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    line, question = prose(ENGLISH, 99, 12), prose(GERMAN, 98, 30)
    texts = {i: prose(ENGLISH if i % 2 else GERMAN, i) for i in range(40)}
    texts |= {40: texts[1], 41: texts[2] + " garten", 42: None, 43: "", 44: "12 34 --", 45: prose(ENGLISH, 45) + "\n" + line,
              46: prose(ENGLISH, 46) + "\n" + line, 47: prose(GERMAN, 47, 40) + " " + question}
    rows = [(i, t, "en" if i % 2 else "de", 10 * i, f"s{i}", [i], i / 7, i) for i, t in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, document long, score string, items array<int>, n_hit double, n_lines int")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.schema.fieldNames() == documents.schema.fieldNames(), name
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == set(texts) - {40, 41, 42, 43, 44, 47}
    assert kept[45].text.endswith(line) and not kept[46].text.endswith(line)
    assert all(tuple(r)[2:] == rows[i][2:] for i, r in kept.items())
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {p.doc_id for p in pieces} == set(kept)
    assert all(sum(p.length for p in pieces if p.doc_id == i) == next(p.doc_tokens for p in pieces if p.doc_id == i) for i in kept)


def test_empty_table_passes_all_stages(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    spark.createDataFrame([("q", "one two")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0


def test_speakers_with_similar_names_stay_apart(spark):
    """The turns are made up for the test."""
    turns = [(1, 0, "a b", "one"), (1, 1, "a_b", "two"), (1, 2, None, "three"), (1, 3, "unknown", "four"), (1, 4, "a%20b", "five"), (1, 5, "a|b", "six")]
    found = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    assert {r.perspective for r in found.collect()} == {"a%20b", "a_b", "%unknown", "unknown", "a%2520b", "a%7Cb"}
    assert all(len(r.masks) == 1 for r in found.collect())
