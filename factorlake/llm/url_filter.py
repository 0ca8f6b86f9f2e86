"""URL filter: rules for known addresses, link-graph propagation for the hosts that no rule covers.

Hosts that rules allow are trusted and hosts that rules block are distrusted,
both in proportion to their pages.  Trust follows the links between hosts and
distrust runs against them, since good sites seldom link to bad ones; both are
personalised PageRanks over one table of weighted host edges.  A host is
blocked where most of the rank that reaches it comes from blocked pages.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.llm.shared import saved

#: (host, path, verdict): holds for the host and its subdomains where the path starts so.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

#: Share of its rank that a host passes on in each step, and the number of steps.
DAMPING, STEPS = 0.85, 10

#: A host is blocked where more than this share of its rank comes from blocked pages.
MOST_DISTRUST = 0.5

#: The host of an absolute link in a page.
LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'<>\s]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host and path of a url; both are empty without `://`."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return lower_ascii(part(1)), part(2)


def matching_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits the columns host and path, as a struct (rule, verdict), or null.

    Of fitting rules of equal length the one with the longer host wins; of
    equal rules, the one that blocks.
    """
    ranked = sorted(rules, key=lambda r: (-len(r[0] + r[1]), -len(r[0]), r[2] != "block"))
    fits = [F.when(((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path),
                   F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
            for host, path, verdict in ranked]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts (host, target, links), counted once for each page."""
    links = pages.select(url_parts()[0].alias("host"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINKED_HOST)))).alias("target"))
    return (links.withColumn("target", lower_ascii(F.col("target"))).where("host <> '' and host <> target")
            .groupBy("host", "target").agg(F.count("*").alias("links")))


def propagate(seeds: DataFrame, edges: DataFrame, damping: float = DAMPING, steps: int = STEPS) -> DataFrame:
    """Shares of trusted and blocked rank per host (host, trust, distrust).

    `seeds` has (host, pages, allowed, blocked), the counts of a host's pages;
    `edges` comes from `host_edges`.  Every step passes rank on along the links
    for trust and against them for distrust.  The rank from all pages runs beside
    the rank from marked ones, and each share is the quotient of what
    arrives of both, so large and small hosts are judged alike.  A host's own
    pages count for its neighbours, not for itself.  Hosts without links are
    left out.
    """
    ahead = edges.select(F.lit("trust").alias("kind"), F.col("host").alias("source"), "target", "links")
    back = edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("host").alias("target"), "links")
    arcs = ahead.union(back)
    total = arcs.groupBy("kind", "source").agg(F.sum("links").alias("total"))
    arcs = saved(arcs.join(total, ["kind", "source"]).select("kind", "source", "target", (F.col("links") / F.col("total")).alias("share")), "host-arcs")
    kinds = F.inline(F.array(F.struct(F.lit("trust").alias("kind"), F.col("allowed").cast("double").alias("marked")),
                             F.struct(F.lit("distrust").alias("kind"), F.col("blocked").cast("double").alias("marked"))))
    own = seeds.select("host", F.col("pages").cast("double").alias("every"), kinds).select(
        "kind", "host", *(F.col(c) * (1 - damping) for c in ("marked", "every"))).toDF("kind", "host", "marked", "every")

    def received(rank: DataFrame) -> DataFrame:
        moved = arcs.join(rank.withColumnRenamed("host", "source"), ["kind", "source"])
        return moved.groupBy("kind", F.col("target").alias("host")).agg(
            *(F.sum(F.col(c) * F.col("share") * damping).alias(c) for c in ("marked", "every")))

    if not arcs.isEmpty():
        own = rank = saved(own, "host-seeds")
        for _ in range(steps):
            rank = saved(received(rank).union(own).groupBy("kind", "host").agg(F.sum("marked").alias("marked"), F.sum("every").alias("every")), "host-rank")
        arrived = received(rank)
    else:
        arrived = own.limit(0)
    share = F.coalesce(F.try_divide("marked", "every"), F.lit(0.0))
    return arrived.groupBy("host").agg(
        *(F.coalesce(F.max(F.when(F.col("kind") == kind, share)), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, most_distrust: float = MOST_DISTRUST) -> DataFrame:
    """Judge the url of every row of `pages` (page_id, url, html; other columns are ignored).

    Returns (page_id, host, path, rule, verdict), one row per input row.  The
    verdict is that of the longest fitting rule.  Where none fits, a host is
    blocked if its distrust exceeds both `most_distrust` and its trust, and
    allowed otherwise, also when nothing is known of it.  A null url or one
    without `://` has an empty host and path, fits no rule and is allowed.  A
    null page has no links; repeated rows count as pages of their own.
    """
    host, path = url_parts()
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("found", matching_rule(RULES if rules is None else rules)))
    is_verdict = lambda verdict: F.count(F.when(F.col("found.verdict") == verdict, True))
    seeds = judged.where("host <> ''").groupBy("host").agg(
        F.count("*").alias("pages"), is_verdict("allow").alias("allowed"), is_verdict("block").alias("blocked"))
    shares = propagate(seeds, host_edges(pages))
    bad = shares.where(F.col("distrust") > F.greatest("trust", F.lit(most_distrust))).select("host", F.lit("block").alias("by_links"))
    return judged.join(bad, "host", "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", "by_links", F.lit("allow")).alias("verdict"))
