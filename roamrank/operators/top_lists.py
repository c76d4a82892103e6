"""The best areas of every profile, ranked by a window over few of the candidate pairs.

A profile can afford about a hundred areas, and sorting all those pairs costs
far more than scoring them.  So the pairs are scored twice.  The first time,
areas fall into groups, and each profile keeps only the best score of every
group.  The ``n``-th highest of these is reached by ``n`` areas at least, so no
area below it can be among the ``n`` best.  The second time, only pairs that
reach it go on to the ranking window.

What depends on the area alone is computed once for each area, languages are
compared as bits, and no term can be null, so that the expression of a pair
stays short enough for whole-stage code.  Scores are those of
``scoring.score_pairs``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.functions.columns import round_half_even
from roamrank.operators import scoring as S
from roamrank.operators.profiles import FLAGS, in_parts

# Profiles whose pairs one task ranks.
PROFILES_PER_TASK = 25_000
# A number has room for so many languages.
BITS = 62


def _language_bits(column: str, languages: Sequence[str]) -> list[Column]:
    """Numbers in which each of ``languages`` that an array holds sets a bit of its own."""
    chunks = [languages[i : i + BITS] for i in range(0, len(languages), BITS)]
    known = F.coalesce(column, F.array().cast("array<string>"))
    return [
        reduce(add, [F.when(F.array_contains(known, x), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, x in enumerate(chunk)])
        for chunk in chunks
    ]


def _profile_terms(profiles: DataFrame, languages: Sequence[str], features: Sequence[str]) -> DataFrame:
    bits = [F.coalesce(b, F.lit(0)).alias(f"known_{i}") for i, b in enumerate(_language_bits("languages", languages))]
    numbers = ["norm_u", *[f"{p}_{f}" for f in features for p in ("wwu", "ww")]]
    return S.with_cosine_terms(profiles, features=features).select(
        "profile_id",
        "tier",
        *bits,
        *[F.coalesce(c, F.lit(False)).alias(c) for c in FLAGS],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in numbers],
    )


def _area_terms(catalogue: DataFrame, languages: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Per tier and area that it affords, the area's values and the bonuses that it gives to whoever they apply to."""
    applies = {c: F.lit(True) for c in FLAGS} | {"languages": F.array().cast("array<string>")}
    bonus = S.bonus_columns()
    with_visa = catalogue.withColumns(applies).withColumns({f"of_{k}": v for k, v in bonus.items() if k != "language_bonus"})
    terms = with_visa.withColumn("has_eu_visa", F.lit(False)).withColumn("of_ru_visa_bonus_without", bonus["ru_visa_bonus"])
    bits = [F.coalesce(b, F.lit(0)).alias(f"spoken_{i}") for i, b in enumerate(_language_bits("area_languages", languages))]
    numbers = [*[f"x_{f}" for f in features], *[c for c in terms.columns if c.startswith("of_")]]
    terms = terms.select("area_code", "tier_min", *bits, *[F.coalesce(c, F.lit(0.0)).alias(c) for c in numbers])
    return S.tiers_affording(terms).drop("tier_min")


def _parts(languages: Sequence[str], features: Sequence[str]) -> dict[str, Column]:
    """The unrounded score parts of a pair, by the names of ``scoring.COMPONENTS``."""

    def given(condition: Column, value: Column) -> Column:
        return F.when(condition, value).otherwise(F.lit(0.0))

    russian = F.col("user_is_russian")
    shared = [F.col(f"known_{i}").bitwiseAND(F.col(f"spoken_{i}")) != 0 for i in range(-(-len(languages) // BITS))]
    visa = F.when(F.col("has_eu_visa"), F.col("of_ru_visa_bonus")).otherwise(F.col("of_ru_visa_bonus_without"))
    return {
        "base_sim": S.cosine_column(features),
        "cluster_bonus": F.lit(0.0),
        "climate_bonus": given(F.col("climate_warm"), F.col("of_climate_bonus")),
        "language_bonus": given(reduce(or_, shared, F.lit(False)), F.lit(spec.LANGUAGE_BONUS)),
        "ru_visa_bonus": given(russian, visa),
        "ru_sanctions_penalty": given(russian, F.col("of_ru_sanctions_penalty")),
        "ru_banking_bonus": given(russian & F.col("needs_banking_access"), F.col("of_ru_banking_bonus")),
    }


def likely_pairs(profiles: DataFrame, catalogue: DataFrame, n: int = spec.TOP_N, features: Sequence[str] = spec.SCORING_FEATURES) -> DataFrame:
    """The candidate pairs among which each profile's ``n`` best surely are, with ``score`` and its unrounded parts.

    ``profiles`` have one row for each id and their scoring terms
    (``profiles.with_scoring_terms``); ``catalogue`` comes from
    ``scoring.scoring_catalogue``.
    """
    spoken = catalogue.select(F.explode("area_languages").alias("language")).where("language is not null").distinct()
    languages = sorted(r.language for r in spoken.collect())
    people = in_parts(_profile_terms(profiles, languages, features), PROFILES_PER_TASK)
    areas = _area_terms(catalogue, languages, features)
    parts = _parts(languages, features)
    score = round_half_even(reduce(add, parts.values()), 4)

    groups = range(2 * n)
    grouped = areas.withColumn("group", F.pmod(F.hash("area_code"), F.lit(len(groups))))
    scored = people.join(F.broadcast(grouped), "tier").select("profile_id", "group", score.alias("score"))
    best = scored.groupBy("profile_id").agg(*[F.max(F.when(F.col("group") == g, F.col("score"))).alias(f"best_{g}") for g in groups])
    reached = F.sort_array(F.array(*[f"best_{g}" for g in groups]), asc=False)[n - 1]
    least = best.select("profile_id", F.coalesce(reached, F.lit(float("-inf"))).alias("least"))

    # Both sides lie by profile already, so this join moves nothing.
    pairs = people.join(least.hint("merge"), "profile_id").join(F.broadcast(areas), "tier")
    kept = pairs.where(score >= F.col("least")).select("profile_id", "area_code", *[v.alias(k) for k, v in parts.items()])
    return kept.withColumn("score", round_half_even(reduce(add, [F.col(k) for k in parts]), 4))


def top_lists(profiles: DataFrame, catalogue: DataFrame, n: int = spec.TOP_N, features: Sequence[str] = spec.SCORING_FEATURES) -> DataFrame:
    """``(profile_id, area_code, score, rank)`` of each profile's ``n`` best affordable areas, with the rounded score parts."""
    rounded = {k: round_half_even(k, 4 if k == "base_sim" else 3) for k in S.COMPONENTS}
    return S.top_n(likely_pairs(profiles, catalogue, n, features), n).withColumns(rounded)
