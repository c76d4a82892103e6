"""Judging page addresses by rules and by what their hosts link to.

Addresses that a rule covers take its verdict.  For the others, trust spreads
over the link graph of hosts from those that rules allow, and distrust spreads
against the links from those that rules block: who links to a bad host is
suspect.  Both are personalised PageRanks; a host is blocked where its distrust
is the greater one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.session import materialize

#: A verdict for each host and start of a path, as ``host/path``; the longest rule that fits wins.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Share of a host's trust that it passes on.
DAMPING = 0.7
# Spreading goes on until less than this share of all trust could still move.
REST = 0.02

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty if it is null or has no ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    after = F.coalesce(after, F.lit(""))
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, weight)``: links between different hosts of ``(host, html)``.

    A host also links to and from the domain above it, as both are run by the same people; so does each domain above,
    whether or not it has pages of its own.  Numeric addresses have no domain above them.
    """
    links = F.expr(r"""regexp_extract_all(html, '(?i)href\\s*=\\s*["\']?(?:https?:)?//([^/?#"\'\\s>]+)', 1)""")
    written = pages.select(F.col("host").alias("source"), F.explode(links).alias("target"))
    written = written.withColumn("target", F.translate("target", _UPPER, _LOWER)).groupBy("source", "target").agg(F.count("*").alias("weight"))
    labels = F.split("host", r"\.")
    levels = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = pages.select("host").union(written.select("target")).distinct().where(~F.col("host").rlike(r"\.[0-9]+(:[0-9]*)?$"))
    hosts = named.select(F.explode(levels).alias("host")).distinct()
    above = hosts.select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1).alias("target"))
    above = above.where("target <> ''")
    family = above.union(above.select("target", "source")).select("source", "target", F.lit(1).cast("long").alias("weight"))
    return written.union(family).where("source <> '' and target <> '' and source <> target").groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def spread_trust(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(host, trust, distrust)`` after spreading the seeds' own over the links.

    ``seeds`` has the same columns.  Trust follows links and distrust goes
    against them, in one pass for each step.  What a host without links would
    pass on is dropped.
    """
    ways = links.select(F.lit("trust").alias("kind"), "source", "target", "weight").union(
        links.select(F.lit("distrust"), F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    )
    passed = ways.groupBy("kind", "source").agg(F.sum("weight").alias("all"))
    ways = materialize(ways.join(passed, ["kind", "source"]).select("kind", "source", "target", (F.col("weight") / F.col("all")).alias("part")))
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "amount")).where("amount > 0")
    moving = materialize(start)
    total = [moving]
    # what still moves shrinks by the damping each step
    for _ in range(math.ceil(math.log(REST) / math.log(DAMPING))):
        moving = ways.join(moving.withColumnRenamed("host", "source"), ["kind", "source"])
        moving = moving.groupBy(F.col("target").alias("host"), "kind").agg(F.sum(DAMPING * F.col("amount") * F.col("part")).alias("amount"))
        moving = materialize(moving.select("host", "kind", "amount"))
        total.append(moving)
    spread = total[0]
    for part in total[1:]:
        spread = spread.union(part)
    amount = {kind: F.sum(F.when(F.col("kind") == kind, F.col("amount")).otherwise(0.0)) for kind in ("trust", "distrust")}
    return spread.groupBy("host").agg(*[value.alias(kind) for kind, value in amount.items()])


def judge(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every row of ``(page_id, url, html)``.

    A host starts with the share of its pages that rules allow as trust and
    with the share that they block as distrust.  Hosts that neither reaches,
    and rows without a host, are allowed.
    """
    rules = RULES if rules is None else rules
    allowed = [rule for rule, verdict in rules.items() if verdict == "allow"]
    host, path = host_and_path(F.col("url"))
    placed = pages.select("page_id", "url", "html").withColumns({"host": host, "path": path})
    placed = placed.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    by_rule = F.when(F.col("rule").isin(allowed), "allow").when(F.col("rule").isNotNull(), "block")
    seeds = placed.where("host <> ''").groupBy("host").agg(
        F.avg((by_rule.eqNullSafe("allow")).cast("double")).alias("trust"), F.avg((by_rule.eqNullSafe("block")).cast("double")).alias("distrust")
    )
    trust = spread_trust(host_links(placed), seeds)
    blocked = materialize(trust.where("distrust > trust").select(F.col("host").alias("blocked_host")))
    judged = placed.select("page_id", "host", "path", "rule", by_rule.alias("by_rule"))
    verdict = F.coalesce("by_rule", F.when(F.col("blocked_host").isNotNull(), "block").otherwise("allow"))
    return judged.join(blocked, F.col("host") == F.col("blocked_host"), "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))
