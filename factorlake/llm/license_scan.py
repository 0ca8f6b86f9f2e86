"""Search for licence notices in whole texts, with DataFrame functions only."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Standard file headers and whole texts, in files named after the SPDX
#: identifier (`MIT.txt`, `GPL-3.0.header.txt`), without copyright lines.
TEXTS = Path(__file__).with_name("licenses")

#: Common one-line notices, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

SHINGLE = 3
#: A template is retrieved by passages of ANCHOR words.  Text windows of WINDOW
#: words begin every WINDOW - ANCHOR + 1 words, so that each passage of a text
#: lies whole in one of them.  The two then share 3 of at most 4 shingles; with
#: a similarity of 3/4 and BANDS bands of one MinHash value, they collide with
#: a probability of 1 - (1/4) ** 8, over 99.998 %, for every passage.
ANCHOR, WINDOW, BANDS = 5, 6, 8
#: Passages of a template that has enough words.  Longer templates have more,
#: up to the root of their number of words: an edited word spoils 3 shingles and
#: 5 of the places where a passage may begin, so a text that keeps 4/5 of the
#: shingles keeps about 2/3 of the passages.
LEAST_ANCHORS = 4


def words_of(text: str) -> Column:
    """Words of a text column: runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles_of(words: str) -> Column:
    """Hashes of all runs of `SHINGLE` words."""
    n = F.size(words)
    return F.when(n >= SHINGLE, F.transform(F.sequence(F.lit(0), n - SHINGLE), lambda i: F.xxhash64(
        *(F.get(F.col(words), i + k) for k in range(SHINGLE))))).otherwise(F.array().cast("array<long>"))


def band_values(shingles: Column) -> Column:
    """MinHash values of a window's shingles, one for each band."""
    return F.array(*(F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(band)))) for band in range(BANDS)))


def template_passages(templates: DataFrame) -> DataFrame:
    """Shingles and band values of the passages that stand for each template: (license_id, passage, bands)."""
    anchors = F.greatest(F.lit(LEAST_ANCHORS), F.ceil(F.sqrt(F.size("words"))))
    step = F.greatest(F.lit(1), F.floor((F.size("words") - ANCHOR) / (anchors - 1))).cast("int")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - ANCHOR + 1), step)
    passages = templates.select("license_id", F.explode(starts).alias("start"), "shingles")
    passages = passages.select("license_id", F.slice("shingles", F.col("start"), F.lit(ANCHOR - SHINGLE + 1)).alias("passage"))
    return passages.select("license_id", "passage", band_values(F.col("passage")).alias("bands"))


def default_templates(documents: DataFrame) -> DataFrame:
    """`NOTICES` and the files in `TEXTS` as a table (license_id, text)."""
    texts = [(file.name.removesuffix(".txt").removesuffix(".header"), file.read_text("utf-8")) for file in sorted(TEXTS.glob("*.txt"))]
    return documents.sparkSession.createDataFrame(NOTICES + texts, "license_id string, text string")


def with_rivals(templates: DataFrame) -> DataFrame:
    """All templates of a licence in one row: (license_id, variants of (wanted, rivals)).

    Rivals are templates of other licences that share at least half of the
    shingles, such as another version's header, or that hold all of them, such
    as a whole text that names the other licence.  `own` are the shingles that
    only the template has, `other` those that only the rival has.
    """
    sets = templates.select("license_id", F.array_distinct("shingles").alias("wanted")).distinct()
    rivals = sets.toDF("rival_id", "rival")
    shared = F.size(F.array_intersect("wanted", "rival"))
    alike = (2 * shared >= F.greatest(F.size("wanted"), F.size("rival"))) | (shared == F.size("wanted"))
    close = (F.col("license_id") != F.col("rival_id")) & alike
    rival = F.struct(F.array_except("wanted", "rival").alias("own"), F.array_except("rival", "wanted").alias("other"), F.size("rival").alias("size"))
    paired = sets.join(F.broadcast(rivals), close, "left").select("license_id", "wanted", F.when(F.col("rival").isNotNull(), rival).alias("rival"))
    variants = paired.groupBy("license_id", "wanted").agg(F.collect_list("rival").alias("rivals"))
    return variants.groupBy("license_id").agg(F.collect_list(F.struct("wanted", "rivals")).alias("variants"))


def scan_licenses(documents: DataFrame, templates: DataFrame | None = None, containment: float = 0.8) -> DataFrame:
    """Find the licences whose templates each document contains.

    MinHash bands over overlapping windows of the whole text retrieve
    templates (license_id, text; by default `NOTICES` and `TEXTS`); a licence
    may have several.  A template counts as found if the document contains at
    least `containment` of its distinct 3-word shingles.  Where licences differ
    in a few words only, one gives way to another that the document matches in
    more shingles, unless the document also holds what sets it apart.  Words
    are runs of letters and digits; case and marks do not matter.

    Returns (doc_id, license_id, n_shingles, n_found, containment), one row per
    document row and licence found, for its best template, with doc_id null
    where the document has none.  Null and empty texts hold no licence.
    Templates of fewer than 5 words are too short to be told from ordinary text
    and are refused.  The templates are a fixed list of up to a few hundred;
    every task holds them.
    """
    templates = templates if templates is not None else default_templates(documents)
    templates = templates.withColumn("words", words_of("text")).withColumn("shingles", shingles_of("words"))
    short = [row[0] for row in templates.where(F.size("words") < ANCHOR).select("license_id").limit(5).collect()]
    if short:
        raise ValueError(f"templates of fewer than {ANCHOR} words: {short}")
    owners, hints = {}, {0}
    for license_id, passage, bands in template_passages(templates).collect():
        hints.update(passage)
        for value in bands:
            owners.setdefault(value, set()).add(license_id)
    names = sorted(set().union(*owners.values())) or [""]
    number = {name: i for i, name in enumerate(names)}
    owners = owners or {0: {""}}  # an empty list of templates finds nothing

    shingled = documents.select("doc_id", words_of("text").alias("words")).select("doc_id", shingles_of("words").alias("shingles"))

    # A window can only share a value with a passage if it holds one of the passage's shingles, so the others are left out.
    hinted = F.expr(f"filter(sequence(0, size(shingles)), i -> get(shingles, i) in ({', '.join(f'{hint}L' for hint in hints)}))")
    span, step = WINDOW - SHINGLE + 1, WINDOW - ANCHOR + 1
    starts = F.array_distinct(F.flatten(F.transform(hinted, lambda i: F.filter(
        F.sequence(F.greatest(F.lit(0), i - (span - 1)), i), lambda start: start % step == 0))))
    values = F.flatten(F.transform(starts, lambda start: band_values(F.slice("shingles", start + 1, F.lit(span)))))
    shingled = shingled.select("doc_id", "shingles", F.array_distinct(values).alias("minima"))
    known = F.expr(f"filter(minima, v -> v in ({', '.join(f'{value}L' for value in owners)}))")
    by_value = F.expr(f"map({', '.join(f'{value}L, array({str([number[i] for i in ids])[1:-1]})' for value, ids in owners.items())})")
    retrieved = F.array_distinct(F.flatten(F.transform(known, lambda value: by_value[value])))
    found = shingled.select("doc_id", "shingles", F.explode(retrieved).alias("number"))
    found = found.select("doc_id", "shingles", F.get(F.lit(names), F.col("number")).alias("license_id"))

    def held(wanted: Column) -> Column:
        return F.size(F.array_intersect(wanted, F.col("shingles")))

    def gives_way(template: Column, rival: Column) -> Column:
        own, other = held(rival["own"]), held(rival["other"])
        return ((own < other) & (own < F.greatest(F.lit(1), containment * F.size(rival["own"])))
                & (held(template["wanted"]) - own + other >= containment * rival["size"]))

    complete = F.filter("variants", lambda t: held(t["wanted"]) / F.size(t["wanted"]) >= containment)
    standing = F.filter(complete, lambda t: ~F.exists(t["rivals"], lambda rival: gives_way(t, rival)))
    results = F.transform(standing, lambda t: F.struct(
        (held(t["wanted"]) / F.size(t["wanted"])).alias("containment"), F.size(t["wanted"]).alias("n_shingles"), held(t["wanted"]).alias("n_found")))
    best = F.slice(F.sort_array(results, asc=False), 1, 1)
    return (found.join(F.broadcast(with_rivals(templates)), "license_id")
            .select("doc_id", "license_id", F.explode(best).alias("best"))
            .select("doc_id", "license_id", "best.n_shingles", "best.n_found", "best.containment"))
