"""People's requests → current, validated profiles and their per-profile scoring terms.

Everything here is per profile, so it runs as narrow projections after one
aggregate that keeps the latest version of each profile.  That aggregate also
leaves the profiles hash-partitioned by ``profile_id``, in parts of bounded
size, which later steps per profile reuse without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.functions.columns import budget_ceiling, budget_tier, round_half_even, strip_space

PROFILE_COLUMNS = [
    "profile_id",
    "submitted_at",
    "channel",
    "budget_usd",
    "safety_priority",
    "climate_warm",
    "visa_easy_priority",
    "healthcare_priority",
    "languages",
    "user_is_russian",
    "needs_banking_access",
    "has_eu_visa",
]
FLAGS = ["climate_warm", "user_is_russian", "needs_banking_access", "has_eu_visa"]
PRIORITIES = ["safety_priority", "visa_easy_priority", "healthcare_priority"]
VALIDATED_COLUMNS = [
    "profile_id",
    "accepted",
    "reason",
    "budget_usd",
    "safety_priority",
    "climate_warm",
    "visa_easy_priority",
    "healthcare_priority",
    "languages",
    "user_is_russian",
    "needs_banking_access",
    "has_eu_visa",
]


# Submitted versions among which one task looks for the latest.
VERSIONS_PER_TASK = 250_000


def in_parts(profiles: DataFrame, size: int) -> DataFrame:
    """Rows dealt out by ``profile_id`` in parts of about ``size`` rows, at least one for each core."""
    parts = max(profiles.sparkSession.sparkContext.defaultParallelism, profiles.count() // size + 1)
    return profiles.repartition(parts, "profile_id")


def current_profiles(profiles: DataFrame) -> DataFrame:
    """The latest submitted version of each profile; exact repeats count once.

    Among versions with the same ``submitted_at`` the one whose values sort
    smallest wins (budget, then priorities, nulls first), so arrival order
    never matters.  Spark must sort the versions to compare them, so they are
    dealt out by profile first, in parts whose size doesn't grow with the table.
    """
    order = [
        (-F.unix_micros("submitted_at")).alias("newest_first"),
        F.col("budget_usd"),
        *[F.col(p) for p in PRIORITIES],
        *[F.col(c) for c in PROFILE_COLUMNS if c not in ("profile_id", "budget_usd", *PRIORITIES)],
    ]
    if not profiles.isStreaming:
        profiles = in_parts(profiles, VERSIONS_PER_TASK)
    picked = profiles.groupBy("profile_id").agg(F.min(F.struct(*order)).alias("v"))
    return picked.select("profile_id", *[F.col(f"v.{c}").alias(c) for c in PROFILE_COLUMNS if c != "profile_id"])


def normalize_languages(c: Column, display_names=None) -> Column:
    """Trim and lower-case each language, map display names to keys, drop blanks and repeats."""
    display_names = display_names or spec.LANGUAGE_DISPLAY_NAMES
    names = F.create_map(*[F.lit(x) for kv in display_names.items() for x in kv])
    cleaned = F.transform(F.coalesce(c, F.array().cast("array<string>")), lambda x: F.lower(strip_space(x)))
    mapped = F.transform(cleaned, lambda x: F.coalesce(F.try_element_at(names, x), x))
    return F.array_distinct(F.filter(mapped, lambda x: x.isNotNull() & (x != "")))


def rejection_reason() -> Column:
    bad_budget = F.col("budget_usd").isNull() | (F.col("budget_usd") <= 0)
    bad_priority = F.lit(False)
    for p in PRIORITIES:
        bad_priority = bad_priority | F.col(p).isNull() | ~F.col(p).between(1, 5)
    return F.when(bad_budget, "budget").when(bad_priority, "priority")


def validated(current: DataFrame) -> DataFrame:
    """Current profiles with ``accepted``, ``reason`` and normalised values (``channel`` kept)."""
    reason = rejection_reason()
    return current.select(
        "profile_id",
        "channel",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        "budget_usd",
        "safety_priority",
        F.coalesce("climate_warm", F.lit(False)).alias("climate_warm"),
        "visa_easy_priority",
        "healthcare_priority",
        normalize_languages(F.col("languages")).alias("languages"),
        *[F.coalesce(f, F.lit(False)).alias(f) for f in FLAGS[1:]],
    )


def validate_profiles(current: DataFrame) -> DataFrame:
    return validated(current).select(*VALIDATED_COLUMNS)


def accepted_profiles(current: DataFrame) -> DataFrame:
    return validated(current).filter("accepted").drop("accepted", "reason")


def rejected_profiles(current: DataFrame) -> DataFrame:
    return validated(current).filter(~F.col("accepted")).select("profile_id", "reason")


def weight_columns() -> dict[str, Column]:
    """The fourteen feature weights of a profile, rounded half-to-even to 3 decimals."""
    s = F.col("safety_priority") / 5.0
    h = F.col("healthcare_priority") / 5.0
    v = F.col("visa_easy_priority") / 5.0
    c = budget_ceiling("budget_usd")
    cost = F.lit(2.0) * F.least(F.greatest(F.lit(1.2) - F.sqrt(c), F.lit(0.2)), F.lit(1.0))
    raw = {
        "safety_index": F.lit(2.5) * s,
        "healthcare_index": F.lit(2.0) * h,
        "life_expectancy": F.lit(0.6),
        "gdp_per_capita": F.lit(0.5),
        "purchasing_power_index": F.lit(0.6),
        "cost_of_living_index": cost,
        "residency_difficulty": F.lit(1.8) * v,
        "digital_nomad_visa": F.lit(0.9) * v,
        "visa_free_count": F.lit(0.7) * v,
        "pollution_index": F.lit(0.4),
        "eu_member": F.lit(0.5) * v,
        "schengen": F.lit(0.4) * v,
        "ru_banking_access": F.when(F.col("needs_banking_access"), F.lit(1.5)).otherwise(F.lit(0.3)),
        "ru_sanctions_risk": F.when(F.col("user_is_russian"), F.lit(1.8)).otherwise(F.lit(0.0)),
    }
    return {f: round_half_even(raw[f], 3) for f in spec.SCORING_FEATURES}


def ideal_columns() -> dict[str, Column]:
    """The fourteen desired (inverted-scale) feature values of a profile, unrounded."""
    s = F.col("safety_priority") / 5.0
    h = F.col("healthcare_priority") / 5.0
    v = F.col("visa_easy_priority") / 5.0
    c = budget_ceiling("budget_usd")
    g = F.least(F.lit(1.0), F.col("budget_usd") / 5000.0)
    visa_first = F.col("visa_easy_priority") >= 3
    return {
        "safety_index": s,
        "healthcare_index": h,
        "life_expectancy": F.lit(0.8),
        "gdp_per_capita": g,
        "purchasing_power_index": g,
        "cost_of_living_index": F.lit(1.0) - c,
        "residency_difficulty": v,
        "digital_nomad_visa": F.when(visa_first, F.lit(1.0)).otherwise(F.lit(0.0)),
        "visa_free_count": v,
        "pollution_index": F.lit(0.75),
        "eu_member": F.when(visa_first, F.lit(1.0)).otherwise(F.lit(0.3)),
        "schengen": F.when(visa_first, F.lit(1.0)).otherwise(F.lit(0.3)),
        "ru_banking_access": F.when(F.col("needs_banking_access"), F.lit(1.0)).otherwise(F.lit(0.5)),
        "ru_sanctions_risk": F.when(F.col("user_is_russian"), F.lit(1.0)).otherwise(F.lit(0.5)),
    }


def with_scoring_terms(accepted: DataFrame) -> DataFrame:
    """Add ceiling, tier, ``w_<feature>`` weights and ``u_<feature>`` ideals per profile."""
    weights = weight_columns()
    ideals = ideal_columns()
    cols = {"ceiling": budget_ceiling("budget_usd"), "tier": budget_tier("budget_usd")}
    cols.update({f"w_{f}": weights[f] for f in spec.SCORING_FEATURES})
    cols.update({f"u_{f}": ideals[f] for f in spec.SCORING_FEATURES})
    return accepted.withColumns(cols)


def _long(df: DataFrame, value_name: str, values: dict[str, Column]) -> DataFrame:
    entries = [
        F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("ordinal"), values[f].alias(value_name))
        for i, f in enumerate(spec.SCORING_FEATURES)
    ]
    return df.select("profile_id", F.inline(F.array(*entries)))


def profile_weights(accepted: DataFrame) -> DataFrame:
    """One row per (profile, scoring feature) with its weight and 1-based ordinal."""
    return _long(accepted, "weight", weight_columns())


def ideal_vector(accepted: DataFrame) -> DataFrame:
    """One row per (profile, scoring feature) with its desired value."""
    return _long(accepted, "ideal", ideal_columns())


def budget_ceilings(accepted: DataFrame) -> DataFrame:
    return accepted.select("profile_id", "budget_usd", budget_ceiling("budget_usd").alias("ceiling"))


def context_vector_column(languages: Column = None) -> Column:
    """The nine bandit context features of a profile as an array of doubles."""
    langs = languages if languages is not None else F.col("languages")

    def knows_any(group):
        return F.arrays_overlap(langs, F.array(*[F.lit(x) for x in group])).cast("double")

    def flag(c):
        return F.when(c, F.lit(1.0)).otherwise(F.lit(0.0))

    return F.array(
        F.col("budget_usd") / 10000.0,
        F.col("safety_priority") / 5.0,
        flag(F.col("climate_warm")),
        F.col("visa_easy_priority") / 5.0,
        F.col("healthcare_priority") / 5.0,
        flag(F.array_contains(langs, "english")),
        F.coalesce(knows_any(spec.ROMANCE_LANGUAGES), F.lit(0.0)),
        F.coalesce(knows_any(spec.GERMANIC_SLAVIC_TURKIC_LANGUAGES), F.lit(0.0)),
        F.lit(1.0),
    )


def context_vector(accepted: DataFrame) -> DataFrame:
    return accepted.select("profile_id", context_vector_column().alias("context"))
