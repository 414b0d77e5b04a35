"""Judging pages by rules on their urls and, where none fits, by their host's links.

Trust starts at hosts with pages that the rules allow and flows along links:
whom a trusted host links to is trusted. Distrust starts at hosts with blocked
pages and flows against links: who links to a blocked host is distrusted. A host
starts with as much of each as it has such pages, so one with both gets both. A
host at which distrust outweighs trust is blocked.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.llm.storage import lookup, saved
from tabguard.sources.tables import read_table

#: Verdicts by host and start of the path; a host includes its subdomains.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
DAMPING = 0.85
#: Scores are final once none changes by more than this share of itself.
TOLERANCE = 1e-6
#: Steps between two looks at the change, after which scores are saved.
STEPS = 6
LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*((?:https?:)?//[^"'\s<>]+)"""


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty without one."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def best_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null; of equally long ones the first by name."""
    found = F.lit(None).cast("string")
    for rule in sorted(sorted(rules, reverse=True), key=len):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``src``, ``dst``, ``weight``.

    Absolute links in the html count once per occurrence. A host also links to
    and from the host above it, if that one has pages too, as ``blog.a.net``
    and ``a.net`` have one owner.
    """
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("link"))
    target = url_host(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link")))
    written = links.select(F.col("host").alias("src"), target.alias("dst")).groupBy("src", "dst").agg(F.count("*").alias("weight"))
    hosts = pages.select("host").distinct()
    above = hosts.select(F.col("host").alias("src"), F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("dst"))
    above = above.join(hosts.withColumnRenamed("host", "dst"), "dst", "left_semi").select("src", "dst", F.lit(1).cast("long").alias("weight"))
    owned = above.unionByName(above.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    edges = written.unionByName(owned).where("src <> dst AND src <> '' AND dst <> ''")
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def host_scores(seeds: DataFrame, edges: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank of trust and of distrust: ``host``, ``trust``, ``distrust``.

    ``seeds`` has ``host``, ``kind`` (``trust`` or ``distrust``) and ``pages``,
    the score that the host starts with. The kinds are not scaled to one total,
    or a rare verdict would weigh more than a common one. A host that is reached
    for the first time changes by all of its score, so steps go on until every
    host that links lead to has one.
    """
    ways = edges.select(F.lit("trust").alias("kind"), "src", "dst", "weight").unionByName(
        edges.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    out = ways.groupBy("kind", "src").agg(F.sum("weight").alias("out"))
    ways = ways.join(out, ["kind", "src"]).select("kind", F.col("src").alias("host"), "dst", (F.col("weight") / F.col("out")).alias("share"))
    ways = saved(ways, "host_links")
    start = saved(seeds.select("kind", "host", F.col("pages").cast("double").alias("score")), "host_seeds")
    ways, back = lookup(ways), start.select("kind", "host", (F.col("score") * (1 - damping)).alias("score"))
    score, moving = start, not ways.isEmpty()
    while moving:
        before = score.select("kind", "host", F.col("score").alias("before"))
        for _ in range(STEPS):
            moved = score.join(ways, ["kind", "host"]).select("kind", F.col("dst").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
            score = moved.unionByName(back).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        score = saved(score, "host_scores")
        change = F.abs(F.col("score") - F.coalesce("before", F.lit(0.0)))
        moving = not score.join(before, ["kind", "host"], "left").where(change > tolerance * F.col("score")).isEmpty()
    kind = lambda name: F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("score"))), F.lit(0.0)).alias(name)
    return score.groupBy("host").agg(kind("trust"), kind("distrust"))


def judge_pages(pages: DataFrame, rules: dict[str, str] = URL_RULES) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    Urls that are null or without ``://`` have an empty host and path and are
    allowed. Repeated rows are each judged.
    """
    parts = pages.select("page_id", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parts = parts.withColumn("rule", best_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(ruled)
    judged = parts.withColumn("ruled", ruled)
    kind = F.when(F.col("ruled") == "allow", "trust").otherwise("distrust").alias("kind")
    seeds = judged.where("host <> '' AND ruled IS NOT NULL").groupBy("host", kind).agg(F.count("*").alias("pages"))
    scores = host_scores(seeds, saved(host_edges(parts), "host_edges"))
    hosts = saved(scores.select(F.col("host").alias("scored"), (F.col("distrust") > F.col("trust")).alias("bad")), "host_verdicts")
    joined = judged.drop("html").join(lookup(hosts), F.col("host") == F.col("scored"), "left")
    verdict = F.coalesce("ruled", F.when(F.coalesce("bad", F.lit(False)), "block").otherwise("allow"))
    return joined.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def filter_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's url, by the rules or else by its host's links."""
    return judge_pages(read_table(spark, root, "pages").select("page_id", "url", "html"))
