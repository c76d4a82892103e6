"""Landed indicator API pages → one row per area with five indicator values.

A good page body is a two-element JSON array: a metadata object, then an array
of records (or null for no records).  Bodies are parsed once per row with
``try_parse_json`` into a VARIANT, so a malformed page never fails the job; it
is set aside with a reason instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.session import spread

_PAGE_KEYS = ["fetch_id", "indicator", "page", "fetched_at"]
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _parsed(pages: DataFrame) -> DataFrame:
    v = F.try_parse_json("body")
    return spread(pages.select(*_PAGE_KEYS, "body")).select(*_PAGE_KEYS, F.col("body"), v.alias("doc"))


def _shape_columns(df: DataFrame) -> DataFrame:
    whole = F.try_variant_get("doc", "$", "array<variant>")
    first = F.try_variant_get("doc", "$[0]", "map<string,variant>")
    second = F.variant_get("doc", "$[1]", "variant")
    second_is_null = F.coalesce(F.is_variant_null(second), F.lit(False))
    second_is_array = F.try_variant_get("doc", "$[1]", "array<variant>").isNotNull()
    valid = (
        whole.isNotNull()
        & (F.size(whole) == 2)
        & first.isNotNull()
        & (second_is_null | second_is_array)
    )
    envelope = whole.isNotNull() & F.coalesce(F.array_contains(F.map_keys(first), "message"), F.lit(False))
    return df.withColumns({"valid": valid, "error_envelope": envelope})


def indicator_json_flatten(pages: DataFrame) -> DataFrame:
    """One row per record of every valid landed page, with its 0-based position.

    Records are not filtered here; duplicate landed pages are kept.
    """
    df = _shape_columns(_parsed(pages)).filter("valid")
    records = F.coalesce(F.try_variant_get("doc", "$[1]", "array<variant>"), F.array().cast("array<variant>"))
    exploded = df.select(*_PAGE_KEYS, F.posexplode(records).alias("position", "rec"))
    value = F.variant_get("rec", "$.value", "variant")
    is_number = F.coalesce(F.schema_of_variant(value).rlike(_NUMERIC_VARIANT), F.lit(False))
    return exploded.select(
        *_PAGE_KEYS,
        F.col("position").cast("int").alias("position"),
        F.try_variant_get("rec", "$.countryiso3code", "string").alias("iso3"),
        F.try_variant_get("rec", "$.country.id", "string").alias("country_id"),
        F.try_variant_get("rec", "$.country.value", "string").alias("country_name"),
        F.when(is_number, F.try_variant_get("rec", "$.value", "double")).alias("value"),
    )


def indicator_payload_quarantine(pages: DataFrame) -> DataFrame:
    """Every landed page whose body cannot be used, with the reason."""
    df = _shape_columns(_parsed(pages)).filter(~F.col("valid"))
    reason = (
        F.when(F.col("body").isNull(), "null_body")
        .when(F.col("doc").isNull(), "not_json")
        .when(F.col("error_envelope"), "error_envelope")
        .otherwise("bad_shape")
    )
    return df.select(*_PAGE_KEYS, reason.alias("reason"))


def valid_indicator_rows(flat: DataFrame) -> DataFrame:
    """Records with a 3-character area code, a two-letter A-Z id and a value."""
    return flat.filter(
        (F.length("iso3") == 3) & F.col("country_id").rlike("^[A-Z]{2}$") & F.col("value").isNotNull()
    )


def last_record_wins(valid: DataFrame, pages: DataFrame) -> DataFrame:
    """Newest kept value per (indicator, area code).

    Records are ordered by their fetch run's latest landing time (over all of
    the run's landed pages), then fetch id, page and position; the last wins.
    The per-run maximum is a small aggregate; the pick is a partial aggregate,
    so a hot area code never gathers its records in one task.
    """
    runs = pages.groupBy("fetch_id").agg(F.max("fetched_at").alias("run_fetched_at"))
    return newest_records(valid.join(runs, "fetch_id"))


def newest_records(ordered: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The last value per (indicator, area code), within each value of ``by``, of records with their run's landing time."""
    newest = F.max(
        F.struct(
            F.col("run_fetched_at"),
            F.col("fetch_id"),
            F.col("page"),
            F.col("position"),
            F.col("value"),
            F.col("country_name"),
        )
    ).alias("newest")
    return ordered.groupBy(*by, "indicator", "iso3").agg(newest).select(
        *by, "indicator", "iso3", F.col("newest.country_name").alias("country_name"), F.col("newest.value").alias("value")
    )


def indicator_pivot(latest: DataFrame, codes=None, by: Sequence[str] = ()) -> DataFrame:
    """One wide row per area code present for any mapped indicator.

    The name comes from the first indicator, in mapping order, that has the key.
    """
    codes = codes or spec.INDICATOR_CODES
    priority = F.create_map(*[x for i, (code, _) in enumerate(codes) for x in (F.lit(code), F.lit(i))])
    mapped = latest.filter(F.col("indicator").isin([c for c, _ in codes])).withColumn(
        "priority", priority[F.col("indicator")]
    )
    aggs = [F.min_by("country_name", "priority").alias("name")] + [
        F.max(F.when(F.col("indicator") == code, F.col("value"))).alias(feature) for code, feature in codes
    ]
    return mapped.groupBy(*by, F.col("iso3").alias("area_code")).agg(*aggs)


def collect_indicators(pages: DataFrame) -> DataFrame:
    """Landed indicator pages → one row per area code with the five indicator values."""
    keyed = pages.select(*_PAGE_KEYS, "body")
    latest = last_record_wins(valid_indicator_rows(indicator_json_flatten(keyed)), keyed)
    return indicator_pivot(latest)
