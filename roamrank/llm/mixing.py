"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate that brings its share of the mixture to its
target weight.  A document is repeated a Poisson-distributed number of times
with that mean, drawn by inverting the distribution at a hash of its id, so the
same seed gives the same mixture on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.session import materialize


def uniform(seed: int, *keys: str) -> Column:
    """A number in (0, 1) that depends on the seed and the keys alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities P(X <= 0), P(X <= 1), ... of a rate, until they end.

    The list reaches twelve standard deviations past the mean, beyond which no
    double below 1 lies.  Terms are formed from logarithms, so large rates do
    not underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 24).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log.alias("log"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + F.exp(log))).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda s: s["sums"])


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, flatten: float = 0.5) -> DataFrame:
    """``(source, rate)``: mean repetitions that give each source its target share of the characters.

    ``weights`` has ``(source, weight)``; sources that it lacks get weight 0.
    Without it a source weighs its size to the power ``flatten``, which lifts
    small sources.  The mixture is as long as the input.  A null source is a
    source of its own; a source without characters has rate 0.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.char_length("text"), F.lit(0))).alias("chars"))
    sizes = sizes.where("chars > 0")
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("chars", F.lit(flatten)))
    else:
        given = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").cast("double").alias("weight"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    weighed = materialize(weighed.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))))
    total = weighed.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    # one row
    return weighed.crossJoin(F.broadcast(total)).select(
        "source", F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight") * F.col("all_chars") / F.col("chars")).otherwise(0.0).alias("rate")
    )


def mix(docs: DataFrame, weights: DataFrame | None = None, flatten: float = 0.5, seed: int = 17) -> DataFrame:
    """The mixture in global random order: every column of ``docs``, then ``copy`` (from 1) and ``position``.

    ``position`` is a random 64-bit number; the rows lie in its order within
    partitions that its hash fills evenly.  Documents without characters are
    never repeated and so left out.  Columns of ``docs`` named like the added
    ones are replaced; rows that are equal in ``doc_id`` get equal counts.
    """
    columns = [c for c in docs.columns if c not in ("copy", "position")]
    rates = repetition_rates(docs, weights, flatten).where("rate > 0")
    steps = materialize(rates.select(F.col("source").alias("mixed_source"), poisson_steps(F.col("rate")).alias("mixed_steps")))
    draw = uniform(seed, "doc_id")
    repeats = F.size(F.filter("mixed_steps", lambda p: p < draw))
    drawn = (
        docs.where(F.char_length("text") > 0)
        .join(steps, F.col("source").eqNullSafe(F.col("mixed_source")))
        .withColumn("mixed_repeats", repeats)
        .where("mixed_repeats > 0")
    )
    copies = drawn.select(*columns, F.explode(F.sequence(F.lit(1), "mixed_repeats")).alias("copy"))
    placed = copies.withColumn("position", F.xxhash64(F.lit(seed + 1), "doc_id", "copy"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, "position").sortWithinPartitions("position")
