"""Language identification by words first, by character n-grams where a word is unknown."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from factorlake.llm.shared import text_slices

#: Labelled documents per language that a model learns from, on average.
DOCUMENTS_PER_LANGUAGE = 4000
LONGEST_NGRAM = 5
#: Scores of words met in texts that a task remembers.
REMEMBERED_WORDS = 200_000

LETTERS = re.compile(r"[^\W\d_]+")


def word_counts(labelled: DataFrame) -> DataFrame:
    """Word counts (lang, word, n) of a sample of the labelled documents (doc_id, text, lang).

    About `DOCUMENTS_PER_LANGUAGE` documents of each language take part, picked
    by a hash of their ids, so that rare languages are not outweighed.
    """
    labelled = labelled.where("lang is not null and text is not null")
    share = labelled.groupBy("lang").agg((F.lit(DOCUMENTS_PER_LANGUAGE) / F.count("*")).alias("share"))
    sample = labelled.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
    return words.groupBy("lang", "word").agg(F.count("*").alias("n"))


def train(labelled: DataFrame, entries_per_language: int = 20_000) -> dict:
    """Per-language log frequencies of words and of character n-grams of 1 to `LONGEST_NGRAM` letters.

    The model keeps the `entries_per_language` most frequent words, and as many
    n-grams of each length; a rarer word is scored by its n-grams.  This bounds
    the model's size whatever the number of documents.  Without labelled documents
    it knows no language.
    """
    words = word_counts(labelled)
    marked = F.concat(F.lit("^"), "word", F.lit("$"))

    def pieces(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(marked) - size + 1)
        cut = F.transform(starts, lambda i: F.struct(F.lit(size).alias("size"), F.substring(marked, i, F.lit(size)).alias("entry")))
        return F.when(F.length(marked) >= size, cut).otherwise(F.array().cast("array<struct<size:int,entry:string>>"))

    whole = F.array(F.struct(F.lit(0).alias("size"), F.col("word").alias("entry")))
    entries = words.select("lang", F.explode(F.concat(whole, *map(pieces, range(1, LONGEST_NGRAM + 1)))).alias("e"), "n")
    entries = entries.select("lang", "e.*", "n").groupBy("lang", "size", "entry").agg(F.sum("n").alias("n"))
    by_use = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "entry")
    top = entries.withColumn("place", F.row_number().over(by_use)).where(F.col("place") <= entries_per_language)
    rows = top.select("lang", "size", "entry", "n").toPandas()
    langs = sorted(rows["lang"].unique())
    model = {"langs": langs, "tables": []}
    for size in range(LONGEST_NGRAM + 1):
        table = rows[rows["size"] == size].pivot(index="entry", columns="lang", values="n").reindex(columns=langs).fillna(0.0)
        rates = np.log((table.to_numpy(float) + 0.1) / (table.to_numpy(float).sum(0) + 1)).astype(np.float32)
        model["tables"].append((dict(zip(table.index, range(len(table)))), rates))
    return model


class WordScores(dict):
    """Row of each word in `scores`, an array with a log frequency per language.

    Unknown words get the mean of their known n-grams of the longest length
    that has any, at most so many words at a time.
    """

    def __init__(self, model: dict):
        known, rates = model["tables"][0]
        super().__init__(known)
        self.model, self.fixed = model, len(known)
        self.scores = np.zeros((self.fixed + REMEMBERED_WORDS, rates.shape[1]), np.float32)
        self.scores[:self.fixed] = rates

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        marked = f"^{word}$"
        self.scores[row] = 0
        for size in range(min(LONGEST_NGRAM, len(marked)), 0, -1):
            known, rates = self.model["tables"][size]
            letters = marked if size > 1 else word  # the marks alone say nothing about the language
            found = [known[g] for g in (letters[i:i + size] for i in range(len(letters) - size + 1)) if g in known]
            if found:
                self.scores[row] = rates[found].mean(0)
                break
        return row

    def total(self, words: list[str]) -> np.ndarray:
        """Sum of the scores of a text's words."""
        out = np.zeros(self.scores.shape[1])
        for at in range(0, len(words), REMEMBERED_WORDS // 2):
            part = words[at:at + REMEMBERED_WORDS // 2]
            if len(self) + len(part) > len(self.scores):
                self.clear()
                self.update(self.model["tables"][0][0])
            out += self.scores[list(map(self.__getitem__, part))].sum(0, dtype=float)
        return out


def predict_language(documents: DataFrame, model: dict) -> DataFrame:
    """Add lang_pred and score, the probability of that language, to the documents.

    The whole text is read and nothing but the text.  A null text, and one
    without a letter, is `und` with score 0, as is every text when the model
    knows no language.  A text none of whose letters the model has seen gets
    the first language with the score of a guess.  Columns named lang_pred and
    score are replaced.
    """
    columns = [c for c in documents.columns if c.lower() not in ("lang_pred", "score")]
    schema = StructType([documents.schema[c] for c in columns] + [StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        langs = shared.value["langs"]
        scores = WordScores(shared.value) if langs else None
        for batch in text_slices(batches):
            names, chances = [], []
            for text in batch["text"]:
                words = LETTERS.findall((text.as_py() or "").lower()) if langs else ()
                if not any(c.isalpha() for word in words for c in word):
                    names.append("und")
                    chances.append(0.0)
                    continue
                total = scores.total(words)
                best = int(total.argmax())
                names.append(langs[best])
                chances.append(float(1 / np.exp(np.maximum(total - total[best], -700)).sum()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(names, pa.string()), pa.array(chances, pa.float64())],
                                             [*columns, "lang_pred", "score"])

    return documents.select(columns).mapInArrow(predict, schema)
