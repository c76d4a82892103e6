"""Connected components of a link table, and the link merging that tasks do before it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.session import materialize


def merge_links(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of ``label`` that the links ``left[i] - right[i]`` connect, in place.

    ``label[x]`` is the smallest index of x's group before and after.
    """
    while True:
        a, b = label[left], label[right]
        differ = a != b
        if not differ.any():
            return
        left, right, a, b = left[differ], right[differ], a[differ], b[differ]
        parent = np.arange(len(label))
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != (above := parent[parent])).any():
            parent = above
        label[:] = parent[label]


def _hang_on_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node next to it.

    ``both_ways``: of all neighbours, those larger than the node are linked.
    Otherwise of the smaller neighbours and the node itself, all are linked.
    """
    near = links if not both_ways else links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = near.groupBy("high").agg(F.min("low").alias("least"))
    least = materialize(least.select("high", F.least("high", "least").alias("least")))
    joined = near.join(least, "high")
    if both_ways:
        out = joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        out = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).union(
            least.select("high", F.col("least").alias("low"))
        )
    return out.where("high > low").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest reachable node of every node that has a link: ``(node, component)``.

    Links are turned into stars around the smallest node of each component, in
    rounds that grow with the logarithm of a component's diameter.  A hub only
    lengthens one partial aggregate and one join that Spark can split.  Links
    with a null end and loops are ignored.
    """
    a, b = F.col(left), F.col(right)
    links = materialize(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        seen = state
        links = materialize(_hang_on_smallest(_hang_on_smallest(links, True), False))
