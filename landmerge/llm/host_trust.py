"""Judge pages by url rules, and hosts without a rule by trust that spreads over links.

Pages that a rule allows or blocks are seeds.  Trust walks along the links
between hosts from allowed seeds, as in personalised PageRank.  Distrust walks
against them from blocked seeds: who links to blocked hosts is suspect.  Both
are set against the same walks from all pages, so large hosts gain nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landmerge.llm.components import stored

DAMPING = 0.85
#: The walks end when no host's score changes by more than this share of it.
TOLERANCE = 1e-3
#: A host is blocked if at least this share of its score is distrust, and more than is trust.
BLOCKED_SHARE = 0.5


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"\A(?s:.*?)://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"\A(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def ruled(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``pages`` with host, path, and name and verdict of the longest rule that fits."""
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule = F.lit(None).cast("struct<name: string, verdict: string>")
    for r in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule = F.when(fits, F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))).otherwise(rule)
    return pages.withColumn("rule", rule)


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, n)``: links between different hosts.  Relative links stay on their host."""
    hrefs = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), F.lit(1))
    links = pages.select(host_of(F.col("url")).alias("source"), F.explode(hrefs).alias("href"))
    target = host_of(F.when(F.col("href").startswith("//"), F.concat(F.lit("http:"), "href")).otherwise(F.col("href")))
    links = links.select("source", target.alias("target")).filter("source <> '' AND target <> '' AND source <> target")
    return links.groupBy("source", "target").agg(F.count("*").alias("n"))


def walked(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Scores of four walks, ``(walk, host, score)``, that start anew at their seeds.

    ``seeds`` has ``(walk, host, seed)``.  Walks along links are named
    ``trust`` and ``forward``, walks against them ``distrust`` and ``backward``.
    A host without links keeps what it has.
    """
    ways = {"trust": ("source", "target"), "forward": ("source", "target"), "distrust": ("target", "source"), "backward": ("target", "source")}
    steps = None
    for walk, (a, b) in ways.items():
        step = links.select(F.lit(walk).alias("walk"), F.col(a).alias("host"), F.col(b).alias("next"), "n")
        steps = step if steps is None else steps.union(step)
    sums = steps.groupBy("walk", "host").agg(F.sum("n").alias("total"))
    steps = stored(steps.join(sums, ["walk", "host"]).select("walk", "host", "next", (F.col("n") / F.col("total")).alias("share")))
    ends = stored(seeds.join(steps.select("walk", "host").distinct(), ["walk", "host"], "left_anti"))
    scores = seeds.withColumnRenamed("seed", "score")
    if steps.isEmpty():
        return scores
    settled = False
    while not settled:
        moved = steps.join(scores, ["walk", "host"]).select("walk", F.col("next").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("part"))
        kept = ends.select("walk", "host").join(scores, ["walk", "host"]).select("walk", "host", (F.col("score") * DAMPING).alias("part"))
        again = seeds.select("walk", "host", (F.col("seed") * (1 - DAMPING)).alias("part"))
        new = moved.union(kept).union(again).groupBy("walk", "host").agg(F.sum("part").alias("score"))
        new = stored(new)
        apart = new.join(scores.withColumnRenamed("score", "old"), ["walk", "host"], "left")
        changed = apart.filter(F.abs(F.col("score") - F.coalesce("old", F.lit(0.0))) > TOLERANCE * F.col("score"))
        scores, settled = new, changed.isEmpty()
    return scores


def judged(pages: DataFrame, rules: list[UrlRule] | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict, trust, distrust)`` for every row of ``pages``.

    The verdict is that of the longest rule that fits, else that of the host:
    blocked if distrust makes up at least half of its score and more than
    trust does, else allowed.  Null urls and urls without ``://`` have no host
    and are allowed.  Repeated rows count as pages of their own.
    """
    rows = stored(ruled(pages, rules or RULES))
    hosts = rows.filter("host <> ''").groupBy("host").agg(
        F.count("*").cast("double").alias("all"),
        F.count_if(F.col("rule.verdict") == "allow").cast("double").alias("allow"),
        F.count_if(F.col("rule.verdict") == "block").cast("double").alias("block"),
    )
    seeds = stored(hosts.selectExpr("host", "stack(4, 'trust', allow, 'forward', all, 'distrust', block, 'backward', all) AS (walk, seed)").select("walk", "host", "seed"))
    scores = walked(seeds, host_links(pages)).groupBy("host").pivot("walk", ["trust", "forward", "distrust", "backward"]).agg(F.first("score"))
    shares = {"trust": F.try_divide("trust", "forward"), "distrust": F.try_divide("distrust", "backward")}
    scores = stored(scores.select("host", *(F.coalesce(share, F.lit(0.0)).alias(name) for name, share in shares.items())))
    bad = (F.col("distrust") >= BLOCKED_SHARE) & (F.col("distrust") > F.col("trust"))
    verdict = F.coalesce(F.col("rule.verdict"), F.when(bad, "block").otherwise("allow"))
    return rows.join(scores, "host", "left").select("page_id", "host", "path", F.col("rule.name").alias("rule"), verdict.alias("verdict"), "trust", "distrust")
