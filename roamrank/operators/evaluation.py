"""Offline evaluation of the ranking: labelled suites, NDCG, diversity, coverage.

A labelled profile has one relevant area.  Every metric here is a join of
labels to the ranked lists followed by aggregates, so the loop over profiles
of a single-machine evaluator becomes one distributed plan: lists are
partitioned by ``profile_id`` and the labels join them on that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.functions.columns import hash_uniform, min_budget_for_cost, round_half_even, strip_space

SEGMENTS = ["clean", "noisy", "passport"]
PROFILE_FIELDS = [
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


def normalized_target(c) -> Column:
    return F.upper(strip_space(c))


def labelled_profiles(targets: DataFrame, accepted: DataFrame, features: DataFrame) -> DataFrame:
    """Labels whose profile is accepted and whose target area is in the feature table."""
    labels = targets.select("profile_id", normalized_target("target").alias("target"), "segment")
    areas = features.select(F.col("area_code").alias("target"))
    return labels.join(accepted.select("profile_id"), "profile_id", "left_semi").join(
        F.broadcast(areas), "target", "left_semi"
    ).select("profile_id", "target", "segment")


def ndcg_value(rank: Column) -> Column:
    """1 / log2(rank + 1) for a listed target, 0 otherwise (unrounded)."""
    return F.coalesce(F.lit(1.0) / F.log2(rank.cast("double") + F.lit(1.0)), F.lit(0.0))


def ndcg_at_k(labels: DataFrame, top: DataFrame) -> DataFrame:
    """Rank of each label's target in its profile's list, hit flag and NDCG (4 decimals)."""
    listed = top.select("profile_id", F.col("area_code").alias("target"), "rank")
    joined = labels.join(listed, ["profile_id", "target"], "left")
    return joined.select(
        "profile_id",
        "target",
        "segment",
        F.col("rank").cast("int").alias("rank"),
        F.col("rank").isNotNull().alias("hit"),
        round_half_even(ndcg_value(F.col("rank")), 4).alias("ndcg"),
    )


def diversity_at_k(top: DataFrame, features: DataFrame, cols=None) -> DataFrame:
    """Mean pairwise cosine distance within each list over unweighted, uninverted features.

    The list is at most k rows, so the self-join on ``profile_id`` (with
    ``a.rank < b.rank``) yields at most k(k-1)/2 pairs per profile and reuses
    the lists' partitioning by ``profile_id``.
    """
    cols = cols or spec.COMPARISON_FEATURES
    vec = features.select("area_code", *[F.coalesce(F.col(c), F.lit(0.5)).alias(f"v_{c}") for c in cols])
    listed = top.select("profile_id", "rank", "area_code").join(F.broadcast(vec), "area_code")
    a = listed.select("profile_id", F.col("rank").alias("ra"), *[F.col(f"v_{c}").alias(f"a_{c}") for c in cols])
    b = listed.select("profile_id", F.col("rank").alias("rb"), *[F.col(f"v_{c}").alias(f"b_{c}") for c in cols])
    pairs = a.join(b, "profile_id").filter(F.col("ra") < F.col("rb"))
    dot = sum_terms([F.col(f"a_{c}") * F.col(f"b_{c}") for c in cols])
    na = F.sqrt(sum_terms([F.col(f"a_{c}") * F.col(f"a_{c}") for c in cols]))
    nb = F.sqrt(sum_terms([F.col(f"b_{c}") * F.col(f"b_{c}") for c in cols]))
    cosine = F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot / (na * nb))
    per_pair = pairs.select("profile_id", (F.lit(1.0) - cosine).alias("d"))
    mean_d = per_pair.groupBy("profile_id").agg(F.avg("d").alias("d"))
    sizes = top.groupBy("profile_id").agg(F.count("*").cast("int").alias("n"))
    return sizes.join(mean_d, "profile_id", "left").select(
        "profile_id", "n", round_half_even(F.coalesce(F.col("d"), F.lit(0.0)), 4).alias("diversity")
    )


def sum_terms(terms: list[Column]) -> Column:
    expr = None
    for t in terms:
        expr = t if expr is None else expr + t
    return expr


def catalog_coverage(top: DataFrame, features: DataFrame) -> DataFrame:
    covered = top.agg(F.count_distinct("area_code").alias("covered"))
    size = features.agg(F.count("*").alias("catalogue"))
    return covered.crossJoin(size).select(
        "covered", "catalogue", F.try_divide(F.col("covered").cast("double"), F.col("catalogue")).alias("coverage")
    )


def rank_histogram(ndcg: DataFrame) -> DataFrame:
    return ndcg.filter("hit").groupBy("rank").agg(F.count("*").alias("hits"))


def best_and_missed(ndcg: DataFrame, n_best: int = 5, n_missed: int = 8) -> DataFrame:
    """The ``n_best`` hits with highest NDCG and the ``n_missed`` most often missed targets.

    Both are top-k reports: Spark plans each as a partial top-k per partition
    and a final merge of k rows, never a global sort.
    """
    best_order = [F.col("ndcg").desc(), F.col("profile_id").asc()]
    best = (
        ndcg.filter("hit")
        .orderBy(*best_order)
        .limit(n_best)
        .withColumn("position", F.row_number().over(Window.orderBy(*best_order)))
        .select(
            F.lit("best").alias("kind"),
            F.col("position").cast("int").alias("position"),
            "profile_id",
            "target",
            F.col("ndcg").alias("value"),
        )
    )
    counts = ndcg.filter(~F.col("hit")).groupBy("target").agg(F.count("*").alias("misses"))
    miss_order = [F.col("misses").desc(), F.col("target").asc()]
    missed = (
        counts.orderBy(*miss_order)
        .limit(n_missed)
        .withColumn("position", F.row_number().over(Window.orderBy(*miss_order)))
        .select(
            F.lit("missed").alias("kind"),
            F.col("position").cast("int").alias("position"),
            F.lit(None).cast("bigint").alias("profile_id"),
            "target",
            F.col("misses").cast("double").alias("value"),
        )
    )
    return best.unionByName(missed)


def per_profile_results(ndcg: DataFrame, diversity: DataFrame) -> DataFrame:
    """NDCG rows with the list's diversity (0 when the profile has no list)."""
    return ndcg.join(diversity.select("profile_id", "diversity"), "profile_id", "left").withColumn(
        "diversity", F.coalesce("diversity", F.lit(0.0))
    )


def _means() -> list[Column]:
    return [
        F.count("*").alias("n"),
        round_half_even(F.avg("ndcg"), 4).alias("ndcg"),
        round_half_even(F.avg(F.col("hit").cast("double")), 4).alias("hit_rate"),
        round_half_even(F.avg("diversity"), 4).alias("diversity"),
    ]


def eval_by_channel(results: DataFrame, current: DataFrame) -> DataFrame:
    """Means by (channel, segment), by channel, and in total: one rollup aggregate."""
    with_channel = results.join(current.select("profile_id", "channel"), "profile_id")
    return with_channel.rollup("channel", "segment").agg(*_means())


def evaluation_summary(results: DataFrame, top: DataFrame, features: DataFrame) -> DataFrame:
    """One row per segment present and one for 'all': counts, mean metrics and coverage.

    Coverage of a group is the number of distinct areas in its profiles'
    lists over the catalogue size.
    """
    catalogue = features.agg(F.count("*").alias("catalogue"))
    listed = top.select("profile_id", "area_code").join(results.select("profile_id", "segment"), "profile_id")
    by_seg = listed.groupBy("segment").agg(F.count_distinct("area_code").alias("covered"))
    total = listed.agg(F.lit("all").alias("segment"), F.count_distinct("area_code").alias("covered"))
    covered = by_seg.unionByName(total)
    metrics = results.groupBy("segment").agg(*_means()).unionByName(
        results.agg(F.lit("all").alias("segment"), *_means())
    )
    out = metrics.join(covered, "segment", "left").crossJoin(catalogue)
    return out.select(
        "segment",
        F.col("n").alias("n_profiles"),
        "ndcg",
        "hit_rate",
        "diversity",
        F.try_divide(F.coalesce(F.col("covered"), F.lit(0)).cast("double"), F.col("catalogue")).alias("coverage"),
    )


def summary_report(summary: DataFrame, histogram: DataFrame) -> DataFrame:
    """The nested report: per-segment metrics as a map and the rank histogram as a list."""
    metrics = summary.agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    "segment",
                    F.struct("n_profiles", "ndcg", "hit_rate", "diversity", "coverage"),
                )
            )
        ).alias("segments")
    )
    hist = histogram.agg(F.sort_array(F.collect_list(F.struct("rank", "hits"))).alias("rank_histogram"))
    return metrics.crossJoin(hist)


# ------------------------------------------------------------- labelled suites


def pool_positions(target_pools: DataFrame, pool: str, features: DataFrame) -> DataFrame:
    """Targets of one pool that are in the feature table, numbered 0.. in ordinal order.

    Rows equal in (pool, ordinal) are copies and count once.  Pools are small
    fixed lists, so the numbering window runs over one small partition.
    """
    areas = features.select(F.col("area_code"))
    rows = (
        target_pools.filter(F.col("pool") == pool)
        .select("ordinal", normalized_target("area_code").alias("target"))
        .dropDuplicates(["ordinal"])
        .join(F.broadcast(areas.withColumnRenamed("area_code", "target")), "target", "left_semi")
    )
    return rows.withColumn("pos", (F.row_number().over(Window.orderBy("ordinal", "target")) - 1).cast("int"))


def profile_suite(spark, target_pools: DataFrame, features: DataFrame, n: int = spec.SUITE_SIZE) -> DataFrame:
    """Base targets cycled to ``n`` rows (first half clean, rest noisy), then passport targets."""
    base = pool_positions(target_pools, "base", features)
    m = base.agg(F.count("*").alias("m"))
    cycle = (
        spark.range(n)
        .crossJoin(F.broadcast(m))
        .filter(
            F.when(F.col("m") > 0, F.lit(True)).otherwise(F.raise_error(F.lit("the base target pool is empty")))
        )
        .select(F.col("id").cast("int").alias("idx"), (F.col("id") % F.col("m")).cast("int").alias("pos"))
    )
    rows = cycle.join(F.broadcast(base.select("pos", "target")), "pos").select(
        "idx", "target", F.when(F.col("idx") < n // 2, "clean").otherwise("noisy").alias("segment")
    )
    passport = pool_positions(target_pools, "passport", features).select(
        (F.col("pos") + F.lit(n)).cast("int").alias("idx"), "target", F.lit("passport").alias("segment")
    )
    return rows.unionByName(passport)


def clamp_priority(x: Column) -> Column:
    return F.least(F.greatest(x, F.lit(1)), F.lit(5)).cast("int")


def _target_attributes(suite: DataFrame, features: DataFrame, area_lookup: DataFrame) -> DataFrame:
    from roamrank.operators.resolve import lookup_areas

    def half(c):
        return F.coalesce(F.col(c), F.lit(0.5))

    feats = features.select(
        F.col("area_code").alias("target"),
        min_budget_for_cost(half("cost_of_living_index")).alias("budget_usd"),
        F.rint(F.lit(5.0) * half("safety_index")).alias("s5"),
        F.rint(F.lit(5.0) * half("healthcare_index")).alias("h5"),
        F.rint(F.lit(5.0) * (F.lit(1.0) - half("residency_difficulty"))).alias("v5"),
    )
    tags = lookup_areas(area_lookup).select(
        F.col("area_code").alias("target"),
        F.coalesce("warm", F.lit(False)).alias("climate_warm"),
        F.coalesce("languages", F.array().cast("array<string>")).alias("area_languages"),
    )
    return suite.join(F.broadcast(feats), "target").join(F.broadcast(tags), "target", "left").withColumns(
        {
            "climate_warm": F.coalesce("climate_warm", F.lit(False)),
            "area_languages": F.coalesce("area_languages", F.array().cast("array<string>")),
        }
    )


def noise_step(seed, key: Column, tag: str) -> Column:
    """A repeatable integer in -1..1 drawn from a hash of (seed, key, tag)."""
    return F.floor(hash_uniform(seed, key, tag) * F.lit(3.0)).cast("int") - F.lit(1)


def derive_profiles(suite: DataFrame, features: DataFrame, area_lookup: DataFrame, seed: int = 42) -> DataFrame:
    """A profile per clean or noisy suite row, derived from its target's features."""
    rows = _target_attributes(suite.filter(F.col("segment").isin("clean", "noisy")), features, area_lookup)
    noisy = F.col("segment") == "noisy"

    def prio(c, tag):
        base = clamp_priority(F.col(c))
        return F.when(noisy, clamp_priority(base + noise_step(seed, F.col("idx"), tag))).otherwise(base)

    return rows.select(
        "idx",
        "target",
        "segment",
        "budget_usd",
        prio("s5", "safety").alias("safety_priority"),
        "climate_warm",
        prio("v5", "visa").alias("visa_easy_priority"),
        prio("h5", "health").alias("healthcare_priority"),
        F.slice("area_languages", 1, 2).alias("languages"),
        F.lit(False).alias("user_is_russian"),
        F.lit(False).alias("needs_banking_access"),
        F.lit(False).alias("has_eu_visa"),
    )


def derive_passport_profiles(suite: DataFrame, features: DataFrame, area_lookup: DataFrame) -> DataFrame:
    """A passport-holder profile per passport suite row: Russian first, then the area's first language."""
    rows = _target_attributes(suite.filter(F.col("segment") == "passport"), features, area_lookup)
    first = F.try_element_at("area_languages", F.lit(1))
    langs = F.when(first.isNull() | (first == "russian"), F.array(F.lit("russian"))).otherwise(
        F.array(F.lit("russian"), first)
    )
    return rows.select(
        "idx",
        "target",
        "segment",
        "budget_usd",
        clamp_priority(F.col("s5")).alias("safety_priority"),
        "climate_warm",
        clamp_priority(F.col("v5")).alias("visa_easy_priority"),
        clamp_priority(F.col("h5")).alias("healthcare_priority"),
        langs.alias("languages"),
        F.lit(True).alias("user_is_russian"),
        F.lit(True).alias("needs_banking_access"),
        F.lit(False).alias("has_eu_visa"),
    )


def sample_profiles(
    draws: DataFrame, target_pools: DataFrame, features: DataFrame, area_lookup: DataFrame, seed: int = 42
) -> DataFrame:
    """Random labelled training profiles, one per row of ``draws`` (column ``draw_id``).

    The target is drawn with replacement from the 'bandit' pool; the budget is
    the target's tier threshold times U(0.9, 1.3), kept within 500..10,000;
    each priority is round(5x + e) for e in -1..1, clamped to 1..5.  Every draw
    is a hash of (seed, draw_id, name), so the result does not depend on
    partitioning or order.
    """
    pool = pool_positions(target_pools, "bandit", features)
    m = pool.agg(F.count("*").alias("m"))
    picked = (
        draws.crossJoin(F.broadcast(m))
        .filter(F.col("m") > 0)
        .select(
            "draw_id",
            F.floor(hash_uniform(seed, F.col("draw_id"), "target") * F.col("m")).cast("int").alias("pos"),
        )
        .join(F.broadcast(pool.select("pos", "target")), "pos")
    )

    def half(c):
        return F.coalesce(F.col(c), F.lit(0.5))

    feats = features.select(
        F.col("area_code").alias("target"),
        min_budget_for_cost(half("cost_of_living_index")).alias("tier_budget"),
        half("safety_index").alias("xs"),
        half("healthcare_index").alias("xh"),
        (F.lit(1.0) - half("residency_difficulty")).alias("xv"),
    )
    from roamrank.operators.resolve import lookup_areas

    tags = lookup_areas(area_lookup).select(
        F.col("area_code").alias("target"),
        F.coalesce("warm", F.lit(False)).alias("climate_warm"),
        F.coalesce("languages", F.array().cast("array<string>")).alias("area_languages"),
    )
    rows = picked.join(F.broadcast(feats), "target").join(F.broadcast(tags), "target", "left")
    key = F.col("draw_id")
    factor = F.lit(0.9) + F.lit(0.4) * hash_uniform(seed, key, "budget")

    def prio(c, tag):
        return clamp_priority(F.rint(F.lit(5.0) * F.col(c) + noise_step(seed, key, tag).cast("double")))

    return rows.select(
        F.col("draw_id").alias("profile_id"),
        "target",
        F.lit("sampled").alias("segment"),
        F.least(F.greatest(F.col("tier_budget") * factor, F.lit(500.0)), F.lit(10000.0)).alias("budget_usd"),
        prio("xs", "safety").alias("safety_priority"),
        F.coalesce("climate_warm", F.lit(False)).alias("climate_warm"),
        prio("xv", "visa").alias("visa_easy_priority"),
        prio("xh", "health").alias("healthcare_priority"),
        F.slice(F.coalesce("area_languages", F.array().cast("array<string>")), 1, 2).alias("languages"),
        F.lit(False).alias("user_is_russian"),
        F.lit(False).alias("needs_banking_access"),
        F.lit(False).alias("has_eu_visa"),
    )


def feature_ablation(variants: DataFrame, ranks: DataFrame) -> DataFrame:
    """For each of ``variants`` (column ``removed``), mean NDCG and hit rate of its ``(removed, rank)`` rows, and what is lost against ``none``."""
    means = ranks.groupBy("removed").agg(
        F.count("*").alias("n"),
        F.avg(ndcg_value(F.col("rank"))).alias("ndcg"),
        F.avg(F.col("rank").isNotNull().cast("double")).alias("hit_rate"),
    )
    every = variants.join(means, "removed", "left")
    whole = means.where("removed = 'none'").agg(F.max("ndcg").alias("whole"))
    return every.crossJoin(whole).select(
        F.col("removed").alias("feature"), F.coalesce("n", F.lit(0)).alias("n"), "ndcg", "hit_rate", (F.col("whole") - F.col("ndcg")).alias("ndcg_loss")
    )
