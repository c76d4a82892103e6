"""Descriptive statistics of the feature table: summaries, nulls, correlations, trends, leaders.

Each report is one pass over the table: column statistics are computed for
all columns in a single aggregate (Catalyst adds the partial step on every
partition), and long results come from ``unpivot`` or ``inline`` of that one
row.  Exact percentiles buffer a group's values, which suits a catalogue of
areas; ``approx_feature_quantiles`` is the sketch-based form for large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.functions.columns import round_half_even

# Relative rank error of the quantile sketch is 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def long_features(features: DataFrame, cols=None) -> DataFrame:
    """(area_code, feature, value) for every feature column, nulls included."""
    cols = cols or spec.FEATURES
    return features.select("area_code", *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        "area_code", cols, "feature", "value"
    )


def describe_features(features: DataFrame, cols=None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles (linear interpolation) and max per feature."""
    cols = cols or spec.FEATURES
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = long_features(features, cols).groupBy("feature").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        q.alias("q"),
        F.max("value").alias("max"),
    )
    return stats.select(
        "feature",
        "count",
        round_half_even(F.col("mean"), 3).alias("mean"),
        round_half_even(F.when(F.col("count") >= 2, F.col("std")), 3).alias("std"),
        round_half_even(F.col("min"), 3).alias("min"),
        round_half_even(F.col("q")[0], 3).alias("p25"),
        round_half_even(F.col("q")[1], 3).alias("p50"),
        round_half_even(F.col("q")[2], 3).alias("p75"),
        round_half_even(F.col("max"), 3).alias("max"),
    )


def null_profile(df: DataFrame, key: str = "area_code") -> DataFrame:
    """Null count and percentage per column (all but ``key``), plus a total row ``*``."""
    fields = [f for f in df.schema.fields if f.name != key]
    counts = df.agg(
        F.count("*").alias("_rows"), *[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in fields]
    )
    entries = F.array(
        *[
            F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"), F.col(f.name).alias("nulls"))
            for f in fields
        ]
    )
    per_col = counts.select("_rows", F.inline(entries))
    total = counts.select(
        "_rows",
        F.lit("*").alias("column"),
        F.lit("all").alias("type"),
        sum((F.col(f.name) for f in fields), F.lit(0)).cast("bigint").alias("nulls"),
    )
    n_cols = len(fields)
    per = per_col.select(
        "column",
        "type",
        F.col("nulls").cast("bigint").alias("nulls"),
        round_half_even(F.try_divide(F.lit(100.0) * F.col("nulls"), F.col("_rows")), 2).alias("pct"),
    )
    tot = total.select(
        "column",
        "type",
        "nulls",
        round_half_even(F.try_divide(F.lit(100.0) * F.col("nulls"), F.col("_rows") * F.lit(n_cols)), 2).alias("pct"),
    )
    return per.unionByName(tot)


def pearson(y: str, x: str):
    """Pearson r over rows where both are non-null; NULL for a constant side or under 2 rows."""
    return F.try_divide(F.regr_sxy(F.col(y), F.col(x)), F.sqrt(F.regr_sxx(F.col(y), F.col(x)) * F.regr_syy(F.col(y), F.col(x))))


def correlation_matrix(features: DataFrame, cols=None) -> DataFrame:
    """Pearson r and pair count for every pair of features, lower triangle.

    The table is unpivoted to (area, feature, value), paired with itself on
    the area for features in column order, and reduced by one grouped
    aggregate per feature pair, so the work grows linearly with the rows and
    the plan stays the same for any number of features.
    """
    cols = cols or spec.FEATURES
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    long = long_features(features, cols).withColumn("ord", order[F.col("feature")])
    a = long.select("area_code", F.col("feature").alias("feature_a"), F.col("ord").alias("oa"), F.col("value").alias("x"))
    b = long.select("area_code", F.col("feature").alias("feature_b"), F.col("ord").alias("ob"), F.col("value").alias("y"))
    pairs = a.join(b, "area_code").filter(F.col("oa") < F.col("ob"))
    r = F.try_divide(F.regr_sxy("y", "x"), F.sqrt(F.regr_sxx("y", "x") * F.regr_syy("y", "x")))
    return pairs.groupBy("feature_a", "feature_b").agg(
        F.regr_count("y", "x").cast("bigint").alias("n"), r.alias("r")
    )


def median_quadrants(features: DataFrame, x: str = "cost_of_living_index", y: str = "safety_index") -> DataFrame:
    """Cheap or expensive by the median of ``x``, safe or risky by the median of ``y``; ties low."""
    both = features.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select("area_code", x, y)
    medians = both.agg(F.percentile(x, 0.5).alias("mx"), F.percentile(y, 0.5).alias("my"))
    joined = both.crossJoin(F.broadcast(medians))
    return joined.select(
        "area_code",
        x,
        y,
        F.when(F.col(x) <= F.col("mx"), "cheap").otherwise("expensive").alias("cost_class"),
        F.when(F.col(y) <= F.col("my"), "risky").otherwise("safe").alias("safety_class"),
    )


def linear_trend(features: DataFrame, x: str = "gdp_per_capita", y: str = "healthcare_index") -> DataFrame:
    """Least-squares line of ``y`` on ``x`` and Pearson r; NULL when ``x`` is constant."""
    flat = F.regr_sxx(F.col(y), F.col(x)) == 0
    return features.agg(
        F.regr_count(F.col(y), F.col(x)).cast("bigint").alias("n"),
        F.when(~flat, F.regr_slope(F.col(y), F.col(x))).alias("slope"),
        F.when(~flat, F.regr_intercept(F.col(y), F.col(x))).alias("intercept"),
        pearson(y, x).alias("r"),
    )


def top_per_metric(features: DataFrame, metrics=None, n: int = 10) -> DataFrame:
    """The ``n`` leading areas on each metric in its better direction; ties to the smaller code."""
    metrics = metrics or spec.TOP_METRICS
    signs = F.create_map(*[x for m, up in metrics for x in (F.lit(m), F.lit(1.0 if up else -1.0))])
    long = features.select("area_code", "name", *[F.col(m).cast("double").alias(m) for m, _ in metrics]).unpivot(
        ["area_code", "name"], [m for m, _ in metrics], "metric", "value"
    )
    w = Window.partitionBy("metric").orderBy((F.col("value") * signs[F.col("metric")]).desc(), F.col("area_code"))
    return (
        long.filter(F.col("value").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("metric", "rank", "area_code", "name", "value")
    )


def approx_feature_quantiles(df: DataFrame, cols=None, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Quartiles from a mergeable quantile sketch per feature (rank error 1/accuracy); exact n."""
    cols = cols or spec.FEATURES
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "feature", "value")
    q = F.percentile_approx("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    out = long.groupBy("feature").agg(F.count("value").alias("n"), q.alias("q"))
    return out.select(
        "feature", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )
