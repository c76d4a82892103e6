"""Column-expression helpers shared by the operators (all JVM-side)."""

from roamrank.functions.columns import (
    budget_ceiling,
    budget_tier,
    hash_uniform,
    min_budget_for_cost,
    nan_to_null,
    normalize_name,
    round_half_even,
    strip_space,
    tier_ceilings,
)
