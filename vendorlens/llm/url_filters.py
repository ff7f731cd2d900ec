"""Allow and block rules for urls, spread over the link graph of hosts.

Rules decide the urls they fit.  For all others the host decides: trust
flows from hosts with allowed pages along links (personalised PageRank),
distrust flows from hosts with blocked pages against them, to the hosts
that link there.  A subdomain is linked both ways with the domain above it
and with the nearest domain above it that has pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.common import ascii_lower, stored

# (verdict, domain, start of the path)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host and path; both are empty for a null url or one without ``://``."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return pages.withColumns({
        "host": ascii_lower(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)),
        "path": F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)})


def _rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    cases = [((F.col("host") == d) | F.endswith("host", F.lit(f".{d}"))) & F.startswith("path", F.lit(p))
             for _, d, p in ordered]
    values = [F.struct(F.lit(d + p).alias("rule"), F.lit(v).alias("verdict")) for v, d, p in ordered]
    return reduce(lambda rest, cv: F.when(cv[0], cv[1]).otherwise(rest), reversed(list(zip(cases, values))),
                  F.lit(None).cast("struct<rule:string,verdict:string>"))


def _nearest_above(hosts: DataFrame) -> DataFrame:
    """(a, b): each host and the nearest domain above it among ``hosts``, top-level domains left out."""
    labels = F.split("host", r"\.")
    names = F.transform(F.sequence(F.lit(2), F.size(labels) - 1),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    # Longer names than 253 characters are no host names.
    above = hosts.where((F.size(labels) > 2) & (F.length("host") <= 253)).select(
        F.col("host").alias("a"), F.explode(names).alias("b"))
    return (above.join(hosts.select(F.col("host").alias("b")), "b")
            .groupBy("a").agg(F.max_by("b", F.length("b")).alias("b")))


def host_links(pages: DataFrame) -> DataFrame:
    """(a, b): distinct links between hosts, from absolute links in pages and between subdomains."""
    link = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
    links = (pages.where("html IS NOT NULL AND host != ''")
             .select(F.col("host").alias("a"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(link), 1)))
                     .alias("b")).select("a", ascii_lower(F.col("b")).alias("b")))
    hosts = pages.select("host").distinct()
    above = hosts.select(F.col("host").alias("a"), F.regexp_extract("host", r"^[^.]+\.(.+\..+\..+)$", 1).alias("b"))
    above = above.where("b != ''").union(_nearest_above(hosts))
    return links.union(above).union(above.select("b", "a")).where("a != b").distinct()


def spread(links: DataFrame, seeds: DataFrame, rounds: int = 8, damping: float = 0.85) -> DataFrame:
    """(host, score): personalised PageRank from ``seeds`` (host, score) along ``links`` (a, b)."""
    shares = links.join(links.groupBy("a").agg(F.count("*").alias("n")), "a")
    rank = seeds
    for turn in range(rounds):
        passed = rank.join(shares, rank["host"] == shares["a"]).select(
            F.col("b").alias("host"), (F.col("score") * damping / F.col("n")).alias("score"))
        rank = (passed.union(seeds.select("host", F.col("score") * (1 - damping)))
                .groupBy("host").agg(F.sum("score").alias("score")))
        if turn % 4 == 3:
            rank = stored(rank, "rank")
    return rank


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
                least_distrust: float = 1.0) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    Pages that no rule fits are blocked if their host's distrust exceeds its
    trust times ``least_distrust``, else allowed, also where neither reaches
    the host.  Repeated rows are judged each on their own.
    """
    found = stored(with_host_and_path(pages.select("page_id", "url", "html")).withColumn("found", _rule(rules))
                   .select("page_id", "host", "path", "found.rule", "found.verdict"), "urls")
    links = stored(host_links(with_host_and_path(pages.select("url", "html"))), "links")
    seeds = found.where("verdict IS NOT NULL AND host != ''").groupBy("host", "verdict").agg(F.count("*").alias("n"))
    totals = {r["verdict"]: r["n"] for r in seeds.groupBy("verdict").agg(F.sum("n").alias("n")).collect()}

    def of(verdict: str) -> DataFrame:
        return seeds.where(F.col("verdict") == verdict).select(
            "host", (F.col("n") / float(totals.get(verdict) or 1)).alias("score"))

    trust = spread(links, of("allow")).select("host", F.col("score").alias("trust"), F.lit(0.0).alias("distrust"))
    against = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    distrust = spread(against, of("block")).select("host", F.lit(0.0).alias("trust"), F.col("score").alias("distrust"))
    hosts = trust.union(distrust).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
    other = F.when(F.col("distrust") > F.col("trust") * least_distrust, "block").otherwise("allow")
    return found.join(hosts, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", other).alias("verdict"), "trust", "distrust")
