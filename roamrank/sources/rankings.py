"""Landed HTML ranking pages → typed rows per area name.

Each page is one row holding its whole HTML.  The ranking table, its header
cells and its body cells are cut out with Spark's regular-expression and
higher-order array functions, row by row on the executors, so no markup ever
reaches Python.  The markup these pages use is flat (no nested tables), which
is what makes a regular-expression cut exact here.
"""

from __future__ import annotations

from collections.abc import Sequence
from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.functions.columns import nan_to_null, strip_space
from roamrank.session import materialize, spread

_TABLE = r"(?is)<table\b[^>]*>.*?</table>"
_T2_TABLE = r"(?is)^<table\b[^>]*\bid\s*=\s*[\"']?t2(?:[\"'\s>]|$).*"
_STRIPE_TABLE = r"(?is)^<table\b[^>]*\bclass\s*=\s*[\"'][^\"']*\bstripe\b.*"
_THEAD = r"(?is)<thead\b[^>]*>(.*?)</thead>"
_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_TH = r"(?is)<th\b[^>]*>(.*?)</th>"
_TD = r"(?is)<td\b[^>]*>(.*?)</td>"

# A character reference, or the text up to the next one.
_REFERENCE = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);|[^&]+|&"

PAGE_KEYS = ["page_id", "section", "fetched_at"]


def _decoded(piece: Column) -> Column:
    """The character that a reference stands for; other text and unknown references as they are."""
    names = {name: chr(code) for name, code in name2codepoint.items()} | {"apos": "'"}
    keys, characters = (F.split(F.lit("\n".join(part)), "\n") for part in (names.keys(), names.values()))
    named = F.try_element_at(F.map_from_arrays(keys, characters), F.substring(piece, 2, F.length(piece) - 2))
    hexadecimal = F.lower(F.substring(piece, 3, 1)) == "x"
    digits = F.regexp_extract(piece, r"^&#[xX]?([0-9a-fA-F]+);$", 1)
    code = F.conv(digits, 10, 16)
    code = F.when(hexadecimal, digits).otherwise(code)
    number = F.conv(code, 16, 10).cast("long")
    real = ((number > 0) & (number < 0xD800)) | ((number > 0xDFFF) & (number <= 0x10FFFF))
    numbered = F.when(real, F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32"))
    return F.coalesce(F.when(piece.startswith("&#"), numbered).when(piece.startswith("&"), named), piece)


def cell_text(c: Column) -> Column:
    """Cell markup to text: tags removed, character references decoded, trimmed."""
    text = F.regexp_replace(c, r"<[^>]*>", "")
    decoded = F.array_join(F.transform(_extract_all(text, _REFERENCE, 0), _decoded), "")
    return strip_space(F.when(F.contains(text, F.lit("&")), decoded).otherwise(text))


def _extract_all(c: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract_all(c, F.lit(pattern), F.lit(group))


def _once(c: Column) -> Column:
    """The value of ``c``, worked out once for each row, however often later columns use it.

    The optimiser copies an expression into each place that uses it, but not
    across a row generator.
    """
    return F.explode(F.array(c))


def _table_markup(html: str = "html") -> Column:
    """The first table with id ``t2``, else the first with class ``stripe``, else null."""
    tables = _extract_all(F.col(html), _TABLE, 0)
    return F.coalesce(
        F.try_element_at(F.filter(tables, lambda t: t.rlike(_T2_TABLE)), F.lit(1)),
        F.try_element_at(F.filter(tables, lambda t: t.rlike(_STRIPE_TABLE)), F.lit(1)),
    )


def _body_rows() -> Column:
    """Markup of the body rows of ``tbl``: those after the head, or after the first row."""
    all_rows = _extract_all(F.col("tbl"), _ROW, 1)
    after_head = F.regexp_replace("tbl", r"(?is)^.*?</thead>", "")
    return F.when(F.col("tbl").rlike(r"(?is)<thead\b"), _extract_all(after_head, _ROW, 1)).otherwise(
        F.slice(all_rows, 2, F.greatest(F.size(all_rows) - 1, F.lit(0)))
    )


def _headers() -> Column:
    """Text of the header cells of ``tbl``: those of its head, or of its first row."""
    markup = F.when(F.col("tbl").rlike(r"(?is)<thead\b"), F.regexp_extract("tbl", _THEAD, 1)).otherwise(
        F.try_element_at(_extract_all(F.col("tbl"), _ROW, 1), F.lit(1))
    )
    return F.transform(_extract_all(markup, _TH, 1), cell_text)


def ranking_tables(pages: DataFrame) -> DataFrame:
    """Per page: the ranking table's headers and its body rows as arrays of cell text.

    ``has_table`` is false when a page has no ranking table.
    """
    df = pages.select(*PAGE_KEYS, _once(_table_markup()).alias("tbl"))
    cells = F.transform(_body_rows(), lambda r: F.transform(_extract_all(r, _TD, 1), cell_text))
    found = F.col("tbl").isNotNull()
    parts = F.struct(
        found.alias("has_table"),
        F.when(found, _headers()).alias("headers"),
        F.when(found, F.filter(cells, lambda r: F.size(r) >= 2)).alias("rows"),
    )
    return df.select(*PAGE_KEYS, _once(parts).alias("parts")).select(*PAGE_KEYS, "parts.*")


def _html(pages: DataFrame) -> DataFrame:
    return spread(pages.select(*PAGE_KEYS, "html"))


def pages_without_table(pages: DataFrame) -> DataFrame:
    """Report of landed pages that hold no ranking table."""
    meta = pages.select(*PAGE_KEYS, "url", "html")
    return ranking_tables(spread(meta)).filter(~F.col("has_table")).select(*PAGE_KEYS).join(
        pages.select("page_id", "url"), "page_id"
    )


def html_table_cells(pages: DataFrame) -> DataFrame:
    """Long table of the ranking table's body cells with their header text."""
    tables = ranking_tables(_html(pages)).filter("has_table")
    rows = tables.select(*PAGE_KEYS, "headers", F.posexplode("rows").alias("row_no", "cells"))
    cells = rows.select(*PAGE_KEYS, "row_no", "headers", F.posexplode("cells").alias("col_no", "text"))
    return cells.select(
        *PAGE_KEYS,
        F.col("row_no").cast("int").alias("row_no"),
        F.col("col_no").cast("int").alias("col_no"),
        F.try_element_at("headers", F.col("col_no") + 1).alias("header"),
        "text",
    )


def _rightmost(headers: Column, predicate) -> Column:
    positions = F.sequence(F.lit(0), F.size(headers) - 1)
    found = F.array_max(F.filter(positions, lambda i: predicate(F.element_at(headers, i + 1))))
    return F.when(F.size(headers) > 0, found)


def mapped_columns(tables: DataFrame, patterns=None) -> DataFrame:
    """Add one 0-based column position per target plus ``name_col`` to a page table.

    A target takes the rightmost header containing its pattern (any case); the
    name column is the last header equal to a name header, else position 1.
    """
    patterns = patterns or spec.RANKING_HEADER_PATTERNS
    cols = {
        f"{target}_col": _rightmost(F.col("headers"), lambda h, p=pattern: F.lower(h).contains(p))
        for target, pattern in patterns
    }
    name_col = _rightmost(F.col("headers"), lambda h: F.lower(strip_space(h)).isin(spec.NAME_HEADERS))
    cols["name_col"] = F.coalesce(name_col, F.lit(spec.DEFAULT_NAME_COLUMN))
    return tables.withColumns(cols)


def header_mapping(pages: DataFrame, patterns=None) -> DataFrame:
    """(page, target) → mapped column position and header text, plus the name column."""
    patterns = patterns or spec.RANKING_HEADER_PATTERNS
    tables = mapped_columns(ranking_tables(_html(pages)).filter("has_table AND size(rows) > 0"), patterns)
    entries = [F.struct(F.lit(t).alias("target"), F.col(f"{t}_col").alias("col_no")) for t, _ in patterns]
    entries.append(F.struct(F.lit("name").alias("target"), F.col("name_col").alias("col_no")))
    long = tables.select("page_id", "headers", F.inline(F.array(*entries)))
    return long.filter(F.col("col_no").isNotNull()).select(
        "page_id",
        "target",
        F.col("col_no").cast("int").alias("col_no"),
        F.try_element_at("headers", F.col("col_no") + 1).alias("header"),
    )


def parse_number(text: Column) -> Column:
    """Lenient number: commas removed, then a double; bad or empty text is NULL."""
    return nan_to_null(F.regexp_replace(text, ",", "").try_cast("double"))


def lenient_numbers(pages: DataFrame, patterns=None) -> DataFrame:
    """One typed row per body row with a non-blank name."""
    return typed_rows(ranking_tables(_html(pages)), patterns)


def typed_rows(tables: DataFrame, patterns=None) -> DataFrame:
    """One typed row per body row with a non-blank name, of the tables that ``ranking_tables`` found."""
    patterns = patterns or spec.RANKING_HEADER_PATTERNS
    tables = mapped_columns(tables.filter("has_table"), patterns)
    kept = [f"{t}_col" for t, _ in patterns]
    rows = tables.select(*PAGE_KEYS, "name_col", *kept, F.posexplode("rows").alias("row_no", "cells"))
    name = strip_space(F.try_element_at("cells", F.col("name_col") + 1))
    values = {
        target: parse_number(F.try_element_at("cells", F.col(f"{target}_col") + 1)) for target, _ in patterns
    }
    typed = rows.select(
        "page_id",
        "section",
        "fetched_at",
        F.col("row_no").cast("int").alias("row_no"),
        name.alias("name"),
        *[F.when(F.col(f"{t}_col").isNotNull(), v).alias(t) for t, v in values.items()],
    )
    return typed.filter(F.col("name").isNotNull() & (F.col("name") != ""))


def newest_usable_rows(pages: DataFrame, patterns=None, period: Column | None = None) -> DataFrame:
    """Typed rows of each section's newest page that has a named row; with ``period``, of the newest in each.

    ``period`` is an expression over ``fetched_at``.  Pages are chosen by their
    landing time alone, and only the newest one is parsed.  Where that has no
    named row, the section's other pages are parsed as well; the rows may then
    include those of older pages.
    """
    groups = ["section", "period"]
    period = F.lit("") if period is None else period
    pages = pages.select(*PAGE_KEYS, "html").withColumn("period", period)
    newest = pages.groupBy(*groups).agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    chosen = pages.join(newest, [*groups, "page_id"], "left_semi").repartition(pages.sparkSession.sparkContext.defaultParallelism)
    rows = materialize(typed_rows(ranking_tables(chosen), patterns).withColumn("period", period))
    others = pages.join(rows.select(*groups).distinct(), groups, "left_anti").join(newest, [*groups, "page_id"], "left_anti")
    if others.isEmpty():
        return rows
    return rows.unionByName(materialize(typed_rows(ranking_tables(others), patterns).withColumn("period", period)))


def newest_page_rows(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows of each section's newest page, within each value of ``by``."""
    groups = [*by, "section"]
    newest = rows.groupBy(*groups).agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return rows.join(newest, [*groups, "page_id"], "left_semi")


def merge_ranking_sections(rows: DataFrame, patterns=None, by: Sequence[str] = ()) -> DataFrame:
    """Newest page per section, last row per repeated name, sections combined by name.

    ``rows`` are lenient_numbers rows.  Each target column comes from the
    section that maps it; the combination is one partial aggregate by name.
    """
    patterns = patterns or spec.RANKING_HEADER_PATTERNS
    targets = [t for t, _ in patterns]
    last_row = newest_page_rows(rows, by).groupBy(*by, "section", "name").agg(
        F.max(F.struct("row_no", *targets)).alias("last")
    )
    per_name = last_row.select(*by, "name", *[F.col(f"last.{t}").alias(t) for t in targets])
    return per_name.groupBy(*by, "name").agg(*[F.max(t).alias(t) for t in targets])


def collect_rankings(pages: DataFrame, patterns=None) -> DataFrame:
    """Landed ranking pages → one typed row per area name with nine index values."""
    return merge_ranking_sections(newest_usable_rows(pages, patterns), patterns)
