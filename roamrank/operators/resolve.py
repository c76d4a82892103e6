"""Free-text area names → area codes.

Names are matched by alias, then by official name, then by nearest spelling
(Levenshtein distance at most 2).  The spelling match is an exact blocked join:
two strings within distance k share a string reachable from each by at most k
deletions, so both sides are expanded to their deletion variants and joined on
equality.  Only candidate pairs that share a variant are ever compared, so the
match never forms the product of names and areas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.functions.columns import normalize_name

MAX_EDIT_DISTANCE = 2


def _one_deletion(s: str) -> str:
    return (
        f"CASE WHEN length({s}) > 0 THEN "
        f"transform(sequence(1, length({s})), i -> concat(substr({s}, 1, i - 1), substr({s}, i + 1))) "
        f"ELSE array() END"
    )


def deletion_variants(col: str, depth: int = MAX_EDIT_DISTANCE):
    """Distinct strings reachable from ``col`` by at most ``depth`` deletions, itself included."""
    expr = f"array({col})"
    for _ in range(depth):
        expr = f"array_distinct(flatten(transform({expr}, s -> concat(array(s), {_one_deletion('s')}))))"
    return F.expr(expr)


def lookup_areas(area_lookup: DataFrame) -> DataFrame:
    """One row per area code (a repeated code keeps its smallest row)."""
    cols = [c for c in area_lookup.columns if c != "area_code"]
    first = area_lookup.groupBy("area_code").agg(F.min(F.struct(*cols)).alias("r"))
    return first.select("area_code", *[F.col(f"r.{c}").alias(c) for c in cols])


def resolve_keys(keys: DataFrame, area_lookup: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve distinct normalised names (column ``key``) to ``area_code`` and ``method``."""
    alias_map = aliases.select(normalize_name("alias").alias("key"), "area_code").groupBy("key").agg(
        F.min("area_code").alias("alias_code")
    )
    areas = lookup_areas(area_lookup).select("area_code", normalize_name("name").alias("area_key"))
    exact_map = areas.groupBy(F.col("area_key").alias("key")).agg(F.min("area_code").alias("exact_code"))
    direct = keys.join(alias_map, "key", "left").join(exact_map, "key", "left")

    pending = direct.filter(F.col("alias_code").isNull() & F.col("exact_code").isNull()).select("key")
    # a longer name is more than the allowed edits away from every area's name
    longest = areas.agg(F.max(F.length("area_key")).alias("longest"))
    pending = pending.crossJoin(F.broadcast(longest)).where(F.length("key") <= F.col("longest") + MAX_EDIT_DISTANCE)
    left = pending.select("key", F.explode(deletion_variants("key")).alias("variant"))
    right = areas.select("area_code", "area_key", F.explode(deletion_variants("area_key")).alias("variant"))
    pairs = left.join(right, "variant").select("key", "area_code", "area_key").distinct()
    scored = pairs.withColumn("distance", F.levenshtein("key", "area_key", MAX_EDIT_DISTANCE)).filter(
        (F.col("distance") >= 0) & (F.col("distance") <= MAX_EDIT_DISTANCE)
    )
    fuzzy = scored.groupBy("key").agg(F.min(F.struct("distance", "area_code")).alias("best")).select(
        "key", F.col("best.area_code").alias("fuzzy_code")
    )
    resolved = direct.join(fuzzy, "key", "left")
    code = F.coalesce("alias_code", "exact_code", "fuzzy_code")
    method = (
        F.when(F.col("alias_code").isNotNull(), "alias")
        .when(F.col("exact_code").isNotNull(), "exact")
        .when(F.col("fuzzy_code").isNotNull(), "fuzzy")
        .otherwise("none")
    )
    return resolved.select("key", code.alias("area_code"), method.alias("method"))


def resolve_names(names: DataFrame, area_lookup: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per distinct raw ``name``: its area code (NULL if unresolved) and method.

    Blank names are dropped.  Resolution runs once per distinct normalised
    form and is joined back to the raw spellings.
    """
    raw = names.select("name").distinct().withColumn("key", normalize_name("name")).filter(
        F.col("key").isNotNull() & (F.col("key") != "")
    )
    keys = raw.select("key").distinct()
    return raw.join(resolve_keys(keys, area_lookup, aliases), "key").select("name", "area_code", "method")


def unresolved_names(resolved: DataFrame) -> DataFrame:
    """Report: names that no rule resolved."""
    return resolved.filter(F.col("method") == "none").select("name")


def shared_codes(resolved: DataFrame) -> DataFrame:
    """Report: area codes reached by more than one raw name."""
    per_code = resolved.filter(F.col("area_code").isNotNull()).groupBy("area_code").agg(
        F.count("*").alias("names"), F.min("name").alias("first_name"), F.max("name").alias("last_name")
    )
    return per_code.filter(F.col("names") > 1)
