"""Profile × area scoring: candidates, weighted cosine, bonuses and top-N lists.

The cost that grows is profiles × areas.  The plan keeps it cheap:

* Candidates come from an equi-join on the budget tier, not a theta join: an
  area is listed once for every tier whose ceiling covers its cost (six at
  most), and a profile joins on its own tier.  Spark chooses the join from
  the sizes of both sides.
* Per-profile terms (squared weights times ideals, the ideal's norm) are
  projected before the join, so each pair costs a few multiply-adds, unrolled
  over the fourteen features inside whole-stage code generation.
* Profiles arrive hash-partitioned by ``profile_id`` and a broadcast join keeps
  that partitioning, so the ranking window needs no further shuffle.

A catalogue may lack some of the scored features.  The cosine is then taken
over those it has; without a cost, every area is affordable; a passport term
that reads a missing feature is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.functions.columns import cheapest_tier, round_half_even
from roamrank.operators.resolve import lookup_areas

PASSPORT_FEATURES = ["ru_visa_free", "schengen", "ru_sanctions_risk", "ru_banking_access"]
COMPONENTS = [
    "base_sim",
    "cluster_bonus",
    "climate_bonus",
    "language_bonus",
    "ru_visa_bonus",
    "ru_sanctions_penalty",
    "ru_banking_bonus",
]


def scored_features(features: DataFrame) -> list[str]:
    """The scored features that a catalogue has; it must have one at least."""
    found = [f for f in spec.SCORING_FEATURES if f in features.columns]
    if not found:
        raise ValueError(f"the catalogue has none of the scored features: {', '.join(spec.SCORING_FEATURES)}")
    return found


def scoring_catalogue(features: DataFrame, area_lookup: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per area: inverted scoring values ``x_<f>`` (null as 0.5), raw passport values,
    raw cost, the cheapest tier that affords it, and its climate and language tags.

    ``by`` names columns to keep that tell several catalogues apart.  Missing
    features are null.
    """
    scored = scored_features(features)

    def raw_value(f: str) -> Column:
        return F.col(f) if f in features.columns else F.lit(None).cast("double")

    inverted = {f: F.lit(1.0) - F.col(f) if f in spec.LOWER_IS_BETTER else F.col(f) for f in scored}
    has_cost = "cost_of_living_index" in scored
    raw = features.select(
        *by,
        "area_code",
        "name",
        raw_value("cost_of_living_index").alias("cost"),
        (cheapest_tier(F.col("cost_of_living_index")) if has_cost else F.lit(0)).alias("tier_min"),
        *[raw_value(f).alias(f"r_{f}") for f in PASSPORT_FEATURES],
        *[raw_value(f).alias(f"raw_{f}") for f in spec.SCORING_FEATURES],
        *[F.coalesce(inverted[f], F.lit(0.5)).alias(f"x_{f}") for f in scored],
    )
    tags = lookup_areas(area_lookup).select(
        "area_code",
        F.coalesce("warm", F.lit(False)).alias("area_warm"),
        F.coalesce("languages", F.array().cast("array<string>")).alias("area_languages"),
    )
    return raw.join(tags, "area_code", "left").withColumns(
        {
            "area_warm": F.coalesce("area_warm", F.lit(False)),
            "area_languages": F.coalesce("area_languages", F.array().cast("array<string>")),
        }
    )


def tiers_affording(catalogue: DataFrame) -> DataFrame:
    """Every area once for each tier that affords it, as ``tier``."""
    last = len(spec.BUDGET_TIERS) - 1
    return catalogue.filter(F.col("tier_min").isNotNull()).withColumn(
        "tier", F.explode(F.sequence(F.col("tier_min"), F.lit(last)))
    )


def candidate_pairs(profiles: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every (profile, area) whose area cost is within the profile's budget ceiling.

    ``profiles`` need a ``tier`` column; ``catalogue`` comes from
    ``scoring_catalogue``.  A null cost never qualifies.
    """
    return profiles.join(tiers_affording(catalogue), "tier")


def profiles_without_candidates(profiles: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Accepted profiles whose tier affords no area at all."""
    tiers = tiers_affording(catalogue).select("tier").distinct()
    return profiles.join(F.broadcast(tiers), "tier", "left_anti").select("profile_id", "budget_usd", "ceiling")


def with_cosine_terms(df: DataFrame, weight_prefix: str = "w_", features: Sequence[str] = spec.SCORING_FEATURES) -> DataFrame:
    """Per-profile parts of the weighted cosine: ``wwu_<f>``, ``ww_<f>`` and ``norm_u``."""
    cols = {}
    norm_sq = None
    for f in features:
        w, u = F.col(f"{weight_prefix}{f}"), F.col(f"u_{f}")
        cols[f"wwu_{f}"] = w * w * u
        cols[f"ww_{f}"] = w * w
        term = w * w * u * u
        norm_sq = term if norm_sq is None else norm_sq + term
    cols["norm_u"] = F.sqrt(norm_sq)
    return df.withColumns(cols)


def cosine_column(features: Sequence[str] = spec.SCORING_FEATURES) -> Column:
    """Weighted cosine of a pair; 0 when either norm is 0."""
    num = None
    norm_sq = None
    for f in features:
        x = F.col(f"x_{f}")
        a = F.col(f"wwu_{f}") * x
        b = F.col(f"ww_{f}") * x * x
        num = a if num is None else num + a
        norm_sq = b if norm_sq is None else norm_sq + b
    # Dividing by 0 gives null here; asking for 0 first would have the long sum computed twice.
    norm = F.col("norm_u") * F.sqrt(norm_sq)
    return F.when(norm.isNotNull(), F.coalesce(F.try_divide(num, norm), F.lit(0.0)))


def bonus_columns() -> dict[str, Column]:
    """Climate, language and passport terms of a pair (raw, unrounded)."""
    r = {f"r_{f}": F.col(f"r_{f}") for f in PASSPORT_FEATURES}
    ru = F.col("user_is_russian")
    visa_free = r["r_ru_visa_free"]
    visa = F.when(visa_free > 0.5, F.lit(spec.RU_VISA_FREE_BONUS)).otherwise(F.lit(0.0)) + F.when(
        ~F.col("has_eu_visa") & (r["r_schengen"] > 0.5) & (visa_free < 0.5), F.lit(spec.RU_SCHENGEN_PENALTY)
    ).otherwise(F.lit(0.0))
    sanctions = F.coalesce(F.lit(spec.RU_SANCTIONS_FACTOR) * r["r_ru_sanctions_risk"], F.lit(0.0)) + F.lit(0.0)
    banking = F.when(
        F.col("needs_banking_access"),
        F.coalesce(F.lit(spec.RU_BANKING_FACTOR) * r["r_ru_banking_access"], F.lit(0.0)),
    ).otherwise(F.lit(0.0))
    overlap = F.coalesce(F.arrays_overlap("languages", "area_languages"), F.lit(False))
    return {
        "climate_bonus": F.when(F.col("climate_warm") & F.col("area_warm"), F.lit(spec.CLIMATE_BONUS)).otherwise(
            F.lit(0.0)
        ),
        "language_bonus": F.when(overlap, F.lit(spec.LANGUAGE_BONUS)).otherwise(F.lit(0.0)),
        "ru_visa_bonus": F.when(ru, visa).otherwise(F.lit(0.0)),
        "ru_sanctions_penalty": F.when(ru, sanctions).otherwise(F.lit(0.0)),
        "ru_banking_bonus": F.when(ru, banking).otherwise(F.lit(0.0)),
    }


def score_pairs(pairs: DataFrame, cluster_bonus: Column | None = None, features: Sequence[str] = spec.SCORING_FEATURES) -> DataFrame:
    """Add the raw components, the rounded ``score`` and rounded components to candidate pairs."""
    raw = {"base_sim": cosine_column(features)}
    raw["cluster_bonus"] = cluster_bonus if cluster_bonus is not None else F.lit(0.0)
    raw.update(bonus_columns())
    df = pairs.withColumns({f"raw_{k}": v for k, v in raw.items()})
    total = None
    for k in COMPONENTS:
        total = F.col(f"raw_{k}") if total is None else total + F.col(f"raw_{k}")
    rounded = {"score": round_half_even(total, 4), "base_sim": round_half_even(F.col("raw_base_sim"), 4)}
    rounded.update({k: round_half_even(F.col(f"raw_{k}"), 3) for k in COMPONENTS[1:]})
    return df.withColumns(rounded)


def top_n(scored: DataFrame, n: int = spec.TOP_N, keys=("profile_id",), score: str = "score") -> DataFrame:
    """The ``n`` best areas per key, ties to the smaller area code, ranked 1..n."""
    w = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col("area_code").asc())
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def arm_factors(arms: DataFrame) -> DataFrame:
    """Per arm: one factor column ``f_<feature>`` (1 when the template does not list it)."""
    def listed(feature: str) -> Column:
        return F.filter("multipliers", lambda e: e["feature"] == F.lit(feature))

    cols = {}
    for f in spec.SCORING_FEATURES:
        cols[f"f_{f}"] = F.coalesce(F.try_element_at(listed(f), F.lit(-1))["factor"], F.lit(1.0))
    return arms.select("arm", "name", *[v.alias(k) for k, v in cols.items()])


def with_arm_weights(profiles: DataFrame, arms: DataFrame) -> DataFrame:
    """Profiles × arms with ``aw_<feature>`` = weight × the arm's factor (not re-rounded)."""
    factors = arm_factors(arms)
    joined = profiles.crossJoin(factors)
    return joined.withColumns({f"aw_{f}": F.col(f"w_{f}") * F.col(f"f_{f}") for f in spec.SCORING_FEATURES})
