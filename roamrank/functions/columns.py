"""Scalar column expressions.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roamrank import spec

# Leading or trailing white space, including Unicode separators such as the
# no-break space and the ideographic space.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
_ANY_SPACE = r"[\s\p{Z}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, on the scaled binary value."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def strip_space(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_name(c) -> Column:
    """Trim, collapse inner white space to one space and lower-case."""
    return F.lower(F.regexp_replace(strip_space(c), _ANY_SPACE, " "))


def nan_to_null(c) -> Column:
    """Missing values are NULL only: NaN becomes NULL."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def tier_ceilings(tiers=None) -> list[float]:
    return [ceiling for _, ceiling in (tiers or spec.BUDGET_TIERS)]


def budget_ceiling(budget, tiers=None) -> Column:
    """Budget to the cost ceiling of the first tier whose bound covers it."""
    tiers = tiers or spec.BUDGET_TIERS
    expr = None
    for bound, ceiling in tiers:
        if bound is None:
            return expr.otherwise(F.lit(ceiling)) if expr is not None else F.lit(ceiling)
        cond = _col(budget) <= F.lit(bound)
        expr = F.when(cond, F.lit(ceiling)) if expr is None else expr.when(cond, F.lit(ceiling))
    return expr


def budget_tier(budget, tiers=None) -> Column:
    """0-based index of the budget's tier (same rule as ``budget_ceiling``)."""
    tiers = tiers or spec.BUDGET_TIERS
    expr = None
    for i, (bound, _) in enumerate(tiers):
        if bound is None:
            return expr.otherwise(F.lit(i)) if expr is not None else F.lit(i)
        cond = _col(budget) <= F.lit(bound)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def cheapest_tier(cost, tiers=None) -> Column:
    """0-based index of the first tier whose ceiling covers ``cost``; NULL if none does."""
    tiers = tiers or spec.BUDGET_TIERS
    expr = None
    for i, (_, ceiling) in enumerate(tiers):
        cond = _col(cost) <= F.lit(ceiling)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def min_budget_for_cost(cost, tiers=None) -> Column:
    """Smallest tier budget whose ceiling covers ``cost``; the top tier is worth 10,000."""
    tiers = tiers or spec.BUDGET_TIERS
    expr = None
    for bound, ceiling in tiers:
        value = F.lit(bound if bound is not None else spec.TOP_TIER_BUDGET)
        if bound is None:
            return expr.otherwise(value)
        cond = _col(cost) <= F.lit(ceiling)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def hash_uniform(seed, key, tag: str) -> Column:
    """Repeatable draw in [0, 1) from the MD5 of ``seed:key:tag``.

    Unlike ``rand(seed)`` it does not depend on partitioning or row order.
    """
    text = F.concat_ws(":", F.lit(str(seed)), _col(key).cast("string"), F.lit(tag))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def dot(left: list, right: list) -> Column:
    """Sum of products of two equal-length lists of columns, added left to right."""
    expr = None
    for a, b in zip(left, right):
        term = _col(a) * _col(b)
        expr = term if expr is None else expr + term
    return expr


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_month(ts: Column) -> Column:
    """The UTC calendar month of a timestamp as ``yyyy-MM``."""
    return F.date_format(utc_day(ts), "yyyy-MM")
