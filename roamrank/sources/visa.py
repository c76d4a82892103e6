"""Curated entry rules per area → a typed dimension with a validity flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.functions.columns import strip_space


def typed_visa_dimension(records: DataFrame) -> DataFrame:
    """One row per distinct record: trimmed name, flags as 1.0/0.0, integers as doubles.

    ``valid`` is false when a field is null or a scale is out of range; such
    rows are kept so that they can be reported.
    """
    distinct = records.distinct()
    typed = {
        f: (F.col(f).cast("int").cast("double") if f in spec.VISA_BOOLEAN_FIELDS else F.col(f).cast("double"))
        for f in spec.VISA_FEATURES
    }
    complete = F.lit(True)
    for f in ["country", *spec.VISA_FEATURES]:
        complete = complete & F.col(f).isNotNull()
    in_range = (
        F.col("residency_difficulty").between(1, 5)
        & F.col("ru_banking_access").between(1, 5)
        & F.col("ru_sanctions_risk").between(1, 3)
        & (F.col("visa_free_count") >= 0)
    )
    valid = F.coalesce(complete & in_range, F.lit(False))
    return distinct.select(
        strip_space("country").alias("country"),
        *[typed[f].alias(f) for f in spec.VISA_FEATURES],
        valid.alias("valid"),
    )
