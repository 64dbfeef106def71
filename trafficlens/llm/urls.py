"""Judge pages by URL rules, and hosts without a rule by trust and distrust that spread over the link graph.

Trust starts at hosts with allowed pages and follows links; distrust starts at hosts with blocked pages and runs
against them, since a host that links to bad ones is suspect. Both are personalised PageRank. A host is not judged by
a few stray links, though: part of its links must lead to suspects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.frames import stored

DAMPING = 0.85
#: The least part of a host's links that must lead to suspect hosts before it is suspect itself.
SUSPECT_LINKS = 0.1
#: Scores have settled when none changes by more than this part of itself between two writes.
SETTLED = 1e-3
#: Rounds after which the scores are written, so that plans stay short and lost executors cost little.
STORE_EVERY = 4
LINKED_HOST = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def domains(host: Column) -> Column:
    """The host and every domain above it: a.b.com, b.com, com."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def linked_hosts(html: Column) -> Column:
    """The hosts that a page's absolute links name, one for each link."""
    found = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(LINKED_HOST), 1)
    return F.transform(found, lambda host: F.translate(host, UPPER, LOWER))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: from, to, and the number of links, from each page's host and linked ones.

    A host and the domain right above it count as linked both ways, and so do that domain and the next one above, up
    to the last that has pages or is linked to. Hosts that only share a domain where anyone can register names are
    strangers: nothing ties them. Numeric addresses have no domains.
    """
    found = pages.select("host", F.explode("linked").alias("to"))
    named = pages.select("host").union(found.select("to")).distinct().where(~F.col("host").rlike(r"\.[0-9]+(:[0-9]*)?$"))
    below = named.select(F.explode(domains(F.col("host"))).alias("host")).distinct()
    above = below.select("host", F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1).alias("to"))
    higher = above.withColumn("up", F.explode(domains(F.col("to"))))
    above = higher.join(named.select(F.col("host").alias("up")), "up", "left_semi").select("host", "to").distinct()
    above = above.unionByName(above.select(F.col("to").alias("host"), F.col("host").alias("to")))
    links = found.unionByName(above).where("host <> '' AND to <> '' AND host <> to")
    return links.groupBy(F.col("host").alias("from"), "to").agg(F.count("*").alias("links"))


def spread_scores(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of every host that either reaches, however far. ``seeds`` has host, kind and a positive weight."""
    edges = links.select(F.lit("trust").alias("kind"), F.col("from").alias("host"), "to", "links")
    edges = edges.unionByName(links.select(F.lit("distrust").alias("kind"), F.col("to").alias("host"), F.col("from").alias("to"), "links"))
    out = edges.groupBy("kind", "host").agg(F.sum("links").alias("out"))
    edges = stored(edges.join(out, ["kind", "host"]).select("kind", "host", "to", (DAMPING * F.col("links") / F.col("out")).alias("share")))
    totals = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = stored(seeds.join(totals, "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("score")))
    scores, settled = start, False
    while not settled:
        before = scores.withColumnRenamed("score", "before")
        for _ in range(STORE_EVERY):
            passed = scores.join(edges, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share")).alias("score"))
            scores = passed.unionByName(start.withColumn("score", F.col("score") * (1 - DAMPING)))
            scores = scores.groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = stored(scores)
        change = F.abs(F.col("score") - F.coalesce("before", F.lit(0.0)))
        settled = scores.join(before, ["kind", "host"], "left").where(change > SETTLED * F.col("score")).isEmpty()
    by_kind = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(by_kind("trust"), by_kind("distrust"))


def suspects(links: DataFrame, scores: DataFrame, seeds: DataFrame, threshold: float) -> DataFrame:
    """Hosts whose distrust outweighs their trust, if they are seeds of distrust or link to such hosts often enough."""
    doubted = scores.where(F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))).select("host")
    to_doubted = links.join(doubted.select(F.col("host").alias("to"), F.lit(True).alias("doubted")), "to", "left")
    part = F.sum(F.when(F.col("doubted"), F.col("links")).otherwise(0)) / F.sum("links")
    minded = to_doubted.groupBy(F.col("from").alias("host")).agg(part.alias("part")).where(F.col("part") >= SUSPECT_LINKS).select("host")
    return doubted.join(minded.unionByName(seeds.where("kind = 'distrust'").select("host")).distinct(), "host", "left_semi")


def judge(pages: DataFrame, rules: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Judge every page: page_id, host, path, rule, trust, distrust and verdict (allow or block).

    ``pages`` has page_id, url and html, each of which may be null; other columns are ignored. ``rules`` has rule
    (domain and start of the path, as in ``example.com/en/``) and verdict; it holds for the domain's subdomains,
    and the longest that fits wins. Without a rule a page is blocked if distrust makes up more than ``threshold``
    of its host's scores, and the host has blocked pages itself or at least ``SUSPECT_LINKS`` of its links lead to
    hosts like that. A host that neither score reaches, or a page without host, is allowed.
    """
    host, path = host_and_path(F.col("url"))
    pages = stored(pages.select("page_id", host.alias("host"), path.alias("path"), linked_hosts(F.col("html")).alias("linked")))
    hosts = pages.select("host").distinct()
    listed = rules.select("rule", F.col("verdict").alias("ruling"), F.substring_index("rule", "/", 1).alias("domain"))
    listed = listed.withColumn("start", F.expr("substring(rule, length(domain) + 1)"))
    known = hosts.withColumn("domain", F.explode(domains(F.col("host")))).join(listed, "domain").groupBy("host")
    known = known.agg(F.sort_array(F.collect_set(F.struct(F.length("rule").alias("length"), "rule", "start", "ruling")), asc=False).alias("rules"))
    ruled = pages.join(known, "host", "left").withColumn("fit", F.when(F.size("rules") > 0, F.try_element_at(F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"])), F.lit(1))))
    ruled = ruled.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.ruling").alias("ruling"))
    seeds = ruled.where("ruling IS NOT NULL AND host <> ''").groupBy(F.when(F.col("ruling") == "allow", "trust").otherwise("distrust").alias("kind"), "host").agg(F.count("*").alias("weight"))
    links, seeds = stored(host_links(pages)), stored(seeds)
    scores = stored(spread_scores(links, seeds))
    scores = scores.join(suspects(links, scores, seeds, threshold).withColumn("suspect", F.lit(True)), "host", "left")
    judged = ruled.join(scores, "host", "left").withColumns({k: F.coalesce(k, F.lit(0.0)) for k in ("trust", "distrust")})
    suspect = F.coalesce("suspect", F.lit(False))
    return judged.select("page_id", "host", "path", "rule", "trust", "distrust", F.coalesce("ruling", F.when(suspect, "block").otherwise("allow")).alias("verdict"))
