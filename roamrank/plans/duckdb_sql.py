"""Reference SQL (DuckDB dialect) for the feature build and the ranking jobs.

Each constant is a complete query over the input tables registered as views
under their table names.  The SQL restates the rules from scratch, in the
most direct form (for example, candidates by a plain ``cost <= ceiling``
theta join instead of the tier equi-join the Spark plan uses), so tests can
compare the Spark jobs with it on small inputs.  Doubles are rounded with
``round_even(x * 10^d, 0) / 10^d``, the same operation as Spark's
``rint(x * 10^d) / 10^d``.
"""

from __future__ import annotations

from roamrank import spec

_SPACE = r"[\s\p{Z}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _norm(x: str) -> str:
    return f"lower(regexp_replace({_strip(x)}, '{_SPACE}+', ' ', 'g'))"


def _cell(x: str) -> str:
    text = f"regexp_replace({x}, '<[^>]*>', '', 'g')"
    for entity, char in [
        ("&nbsp;", "chr(160)"),
        ("&lt;", "'<'"),
        ("&gt;", "'>'"),
        ("&quot;", "'\"'"),
        ("&#39;", "''''"),
        ("&apos;", "''''"),
        ("&amp;", "'&'"),
    ]:
        text = f"replace({text}, '{entity}', {char})"
    return _strip(text)


def _round(x: str, d: int) -> str:
    scale = float(10**d)
    return f"(round_even(({x}) * {scale}::DOUBLE, 0)::DOUBLE / {scale}::DOUBLE)"


def _d(v) -> str:
    return f"{float(v)!r}::DOUBLE"


FEATURES = spec.FEATURES
_F = ", ".join(FEATURES)

# ---------------------------------------------------------------- indicators
_INDICATOR_CTES = f"""
ip AS (
  SELECT fetch_id, indicator, page, fetched_at, body,
         CASE WHEN json_valid(body) THEN body END AS doc
  FROM indicator_pages
),
ip_shape AS (
  SELECT *,
    COALESCE(json_type(doc) = 'ARRAY' AND json_array_length(doc) = 2
      AND json_type(doc, '$[0]') = 'OBJECT'
      AND json_type(doc, '$[1]') IN ('ARRAY', 'NULL'), FALSE) AS valid,
    COALESCE(json_type(doc) = 'ARRAY' AND json_type(doc, '$[0]') = 'OBJECT'
      AND json_extract(doc, '$[0].message') IS NOT NULL, FALSE) AS envelope
  FROM ip
),
ip_recs AS (
  SELECT fetch_id, indicator, page, fetched_at, json_extract(doc, '$[1][*]') AS recs
  FROM ip_shape WHERE valid
),
flat AS (
  SELECT fetch_id, indicator, page, fetched_at, CAST(pos - 1 AS INTEGER) AS position,
    json_extract_string(rec, '$.countryiso3code') AS iso3,
    json_extract_string(rec, '$.country.id') AS country_id,
    json_extract_string(rec, '$.country.value') AS country_name,
    CASE WHEN json_type(rec, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract(rec, '$.value') AS DOUBLE) END AS value
  FROM (SELECT *, unnest(recs) AS rec, unnest(range(1, len(recs) + 1)) AS pos FROM ip_recs)
),
valid_rows AS (
  SELECT * FROM flat
  WHERE length(iso3) = 3 AND regexp_full_match(country_id, '[A-Z]{{2}}') AND value IS NOT NULL
),
runs AS (SELECT fetch_id, max(fetched_at) AS run_at FROM indicator_pages GROUP BY fetch_id),
lrw AS (
  SELECT indicator, iso3, country_name, value FROM (
    SELECT v.*, row_number() OVER (PARTITION BY indicator, iso3
      ORDER BY r.run_at DESC, v.fetch_id DESC, page DESC, position DESC, value DESC, country_name DESC) AS rn
    FROM valid_rows v JOIN runs r USING (fetch_id))
  WHERE rn = 1
),
ind AS (
  SELECT iso3 AS area_code,
    first(country_name ORDER BY prio) AS name,
    {", ".join(f"max(CASE WHEN indicator = '{code}' THEN value END) AS {feat}" for code, feat in spec.INDICATOR_CODES)}
  FROM (SELECT *, CASE indicator {" ".join(f"WHEN '{code}' THEN {i}" for i, (code, _) in enumerate(spec.INDICATOR_CODES))} END AS prio
        FROM lrw WHERE indicator IN ({", ".join(f"'{c}'" for c, _ in spec.INDICATOR_CODES)}))
  GROUP BY iso3
)"""

# ---------------------------------------------------------------- rankings
_T2 = r"""'(?is)^<table\b[^>]*\bid\s*=\s*["'']?t2(?:["''\s>]|$)'"""
_STRIPE = r"""'(?is)^<table\b[^>]*\bclass\s*=\s*["''][^"'']*\bstripe\b'"""


def _rightmost(pred: str) -> str:
    return f"list_max(list_filter(range(len(headers)), lambda i: {pred}))"


_TARGET_COLS = ",\n    ".join(
    f"{_rightmost(f'contains(lower(headers[i + 1]), {chr(39)}{p}{chr(39)})')} AS {t}_col"
    for t, p in spec.RANKING_HEADER_PATTERNS
)
_NAME_COL = _rightmost(
    f"lower({_strip('headers[i + 1]')}) IN ({', '.join(repr(h) for h in spec.NAME_HEADERS)})"
)
_RANK_VALUES = ",\n    ".join(
    f"CASE WHEN {t}_col IS NOT NULL THEN (CASE WHEN isnan(v_{t}) THEN NULL ELSE v_{t} END) END AS {t}"
    for t, _ in spec.RANKING_HEADER_PATTERNS
)
_RANK_RAW = ",\n    ".join(
    f"TRY_CAST(replace(cells[{t}_col + 1], ',', '') AS DOUBLE) AS v_{t}" for t, _ in spec.RANKING_HEADER_PATTERNS
)
_RT = ", ".join(t for t, _ in spec.RANKING_HEADER_PATTERNS)

_RANKING_CTES = f"""
rp AS (
  SELECT page_id, section, fetched_at,
    regexp_extract_all(html, '(?is)<table\\b[^>]*>.*?</table>') AS tables
  FROM ranking_pages
),
rt AS (
  SELECT page_id, section, fetched_at,
    COALESCE(list_filter(tables, lambda t: regexp_matches(t, {_T2}))[1],
             list_filter(tables, lambda t: regexp_matches(t, {_STRIPE}))[1]) AS tbl
  FROM rp
),
rt2 AS (
  SELECT page_id, section, fetched_at, tbl,
    regexp_matches(tbl, '(?is)<thead\\b') AS has_thead,
    regexp_extract_all(tbl, '(?is)<tr\\b[^>]*>(.*?)</tr>', 1) AS all_rows
  FROM rt WHERE tbl IS NOT NULL
),
rt3 AS (
  SELECT page_id, section, fetched_at,
    list_transform(regexp_extract_all(
      CASE WHEN has_thead THEN regexp_extract(tbl, '(?is)<thead\\b[^>]*>(.*?)</thead>', 1) ELSE all_rows[1] END,
      '(?is)<th\\b[^>]*>(.*?)</th>', 1), lambda h: {_cell('h')}) AS headers,
    list_filter(list_transform(
      CASE WHEN has_thead
           THEN regexp_extract_all(regexp_replace(tbl, '(?is)^.*?</thead>', ''), '(?is)<tr\\b[^>]*>(.*?)</tr>', 1)
           ELSE all_rows[2:] END,
      lambda r: list_transform(regexp_extract_all(r, '(?is)<td\\b[^>]*>(.*?)</td>', 1), lambda c: {_cell('c')})),
      lambda r: len(r) >= 2) AS rows
  FROM rt2
),
rt4 AS (
  SELECT *, COALESCE({_NAME_COL}, {spec.DEFAULT_NAME_COLUMN}) AS name_col,
    {_TARGET_COLS}
  FROM rt3
),
rrows AS (
  SELECT * EXCLUDE (rows), CAST(rn - 1 AS INTEGER) AS row_no, cells FROM (
    SELECT *, unnest(rows) AS cells, unnest(range(1, len(rows) + 1)) AS rn FROM rt4)
),
lenient AS (
  SELECT page_id, section, fetched_at, row_no, name,
    {_RANK_VALUES}
  FROM (SELECT *, {_strip('cells[name_col + 1]')} AS name,
    {_RANK_RAW}
    FROM rrows)
  WHERE name IS NOT NULL AND name <> ''
),
newest AS (
  SELECT section, arg_max(page_id, (fetched_at, page_id)) AS page_id FROM lenient GROUP BY section
),
last_rows AS (
  SELECT * FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.section, name ORDER BY row_no DESC) AS rn
    FROM lenient l JOIN newest n ON l.section = n.section AND l.page_id = n.page_id)
  WHERE rn = 1
),
rank_src AS (
  SELECT name, {", ".join(f"max({t}) AS {t}" for t, _ in spec.RANKING_HEADER_PATTERNS)}
  FROM last_rows GROUP BY name
)"""

# ---------------------------------------------------------------- entry rules
_VISA_VALID = " AND ".join(f"{c} IS NOT NULL" for c in ["country", *spec.VISA_FEATURES])
_VISA_CTES = f"""
visa_typed AS (
  SELECT {_strip('country')} AS country,
    {", ".join((f"CAST(CAST({f} AS INTEGER) AS DOUBLE) AS {f}" if f in spec.VISA_BOOLEAN_FIELDS else f"CAST({f} AS DOUBLE) AS {f}") for f in spec.VISA_FEATURES)},
    COALESCE({_VISA_VALID} AND residency_difficulty BETWEEN 1 AND 5 AND ru_banking_access BETWEEN 1 AND 5
      AND ru_sanctions_risk BETWEEN 1 AND 3 AND visa_free_count >= 0, FALSE) AS valid
  FROM (SELECT DISTINCT * FROM visa_records)
)"""

# ---------------------------------------------------------------- name resolution
_AREAS_CTE = """
areas AS (
  SELECT DISTINCT ON (area_code) * FROM area_lookup
  ORDER BY area_code, name NULLS FIRST, continent NULLS FIRST, region NULLS FIRST, macro_region NULLS FIRST
)"""

_RESOLVE_CTES = _AREAS_CTE + f""",
raw_names AS (
  SELECT DISTINCT name FROM (SELECT name FROM rank_src UNION ALL SELECT country AS name FROM visa_records)
),
named AS (
  SELECT name, {_norm('name')} AS key FROM raw_names
),
name_keys AS (SELECT DISTINCT key FROM named WHERE key IS NOT NULL AND key <> ''),
alias_map AS (SELECT {_norm('alias')} AS key, min(area_code) AS code FROM name_aliases GROUP BY 1),
exact_map AS (SELECT {_norm('name')} AS key, min(area_code) AS code FROM areas GROUP BY 1),
fuzzy_map AS (
  SELECT key, arg_min(area_code, (d, area_code)) AS code FROM (
    SELECT k.key, a.area_code, levenshtein(k.key, {_norm('a.name')}) AS d
    FROM name_keys k CROSS JOIN areas a
    WHERE k.key NOT IN (SELECT key FROM alias_map) AND k.key NOT IN (SELECT key FROM exact_map WHERE key IS NOT NULL))
  WHERE d <= 2 GROUP BY key
),
resolved_keys AS (
  SELECT k.key, COALESCE(al.code, ex.code, fz.code) AS area_code,
    CASE WHEN al.code IS NOT NULL THEN 'alias' WHEN ex.code IS NOT NULL THEN 'exact'
         WHEN fz.code IS NOT NULL THEN 'fuzzy' ELSE 'none' END AS method
  FROM name_keys k LEFT JOIN alias_map al USING (key) LEFT JOIN exact_map ex USING (key) LEFT JOIN fuzzy_map fz USING (key)
),
resolved AS (
  SELECT n.name, r.area_code, r.method FROM named n JOIN resolved_keys r USING (key)
)"""

# ---------------------------------------------------------------- merge and prepare
_RANK_ORDER = ", ".join(f"{t} NULLS FIRST" for t, _ in spec.RANKING_HEADER_PATTERNS)
_VISA_ORDER = ", ".join(f"{t} NULLS FIRST" for t in spec.VISA_FEATURES)
_NULLS = " + ".join(f"CAST({f} IS NULL AS INTEGER)" for f in FEATURES)
_SCALED = [f for f in FEATURES if f not in spec.FLAG_FEATURES]
_CONTINENT = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in spec.CONTINENT_DEFAULT_REGION.items())

_PREPARE_CTES = f"""
rank_keyed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.area_code, {_strip('s.name')} AS name, {", ".join(f"s.{t}" for t, _ in spec.RANKING_HEADER_PATTERNS)},
      row_number() OVER (PARTITION BY r.area_code ORDER BY {_strip('s.name')}, {_RANK_ORDER}) AS rn
    FROM rank_src s JOIN resolved_keys r ON {_norm('s.name')} = r.key WHERE r.area_code IS NOT NULL)
  WHERE rn = 1
),
visa_keyed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.area_code, v.country AS name, {", ".join(f"v.{t}" for t in spec.VISA_FEATURES)},
      row_number() OVER (PARTITION BY r.area_code ORDER BY v.country, {_VISA_ORDER}) AS rn
    FROM visa_typed v JOIN resolved_keys r ON {_norm('v.country')} = r.key
    WHERE v.valid AND r.area_code IS NOT NULL)
  WHERE rn = 1
),
merged AS (
  SELECT COALESCE(i.area_code, r.area_code, v.area_code) AS area_code,
    i.name AS name_wb, r.name AS name_rank, v.name AS name_visa,
    {", ".join(f"i.{f}" for f in spec.INDICATOR_FEATURES)},
    {", ".join(f"r.{f}" for f in spec.RANKING_FEATURES)},
    {", ".join(f"v.{f}" for f in spec.VISA_FEATURES)}
  FROM ind i
  FULL OUTER JOIN rank_keyed r ON i.area_code = r.area_code
  FULL OUTER JOIN visa_keyed v ON COALESCE(i.area_code, r.area_code) = v.area_code
),
filled AS (
  SELECT area_code,
    {", ".join((f"COALESCE({f}, {_d(spec.RAW_DEFAULTS[f])}) AS {f}" if f in spec.RAW_DEFAULTS else f) for f in FEATURES)},
    COALESCE(name_wb, name_rank, name_visa) AS name
  FROM merged
),
kept AS (
  SELECT * FROM filled WHERE ({_NULLS})::DOUBLE / {float(len(FEATURES))}::DOUBLE <= {_d(spec.MAX_NULL_SHARE)}
),
regions AS (
  SELECT area_code, COALESCE(region, CASE continent {_CONTINENT} END, '{spec.OTHER_REGION}') AS region FROM areas
),
kept_region AS (
  SELECT k.*, COALESCE(g.region, '{spec.OTHER_REGION}') AS region FROM kept k LEFT JOIN regions g USING (area_code)
),
region_med AS (
  SELECT region, {", ".join(f"median({f}) AS {f}" for f in FEATURES)} FROM kept_region GROUP BY region
),
global_med AS (
  SELECT {", ".join(f"median({f}) AS {f}" for f in FEATURES)} FROM kept
),
imputed AS (
  SELECT k.area_code,
    {", ".join(f"COALESCE(k.{f}, m.{f}, g.{f}) AS {f}" for f in FEATURES)},
    k.name
  FROM kept_region k LEFT JOIN region_med m USING (region) CROSS JOIN global_med g
),
bounds AS (
  SELECT {", ".join(f"min({f}) AS {f}_lo, max({f}) AS {f}_hi" for f in _SCALED)} FROM imputed
),
features AS (
  SELECT area_code,
    {", ".join((f"CASE WHEN {f}_hi = {f}_lo THEN (CASE WHEN {f} IS NOT NULL THEN 0.0::DOUBLE END) ELSE ({f} - {f}_lo) / ({f}_hi - {f}_lo) END AS {f}" if f in _SCALED else f) for f in FEATURES)},
    name
  FROM imputed CROSS JOIN bounds
)"""

FEATURE_CTES = ",".join([_INDICATOR_CTES, _RANKING_CTES, _VISA_CTES, _RESOLVE_CTES, _PREPARE_CTES])

# ---------------------------------------------------------------- profiles
_DISPLAY = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in spec.LANGUAGE_DISPLAY_NAMES.items())
_LANGS = (
    "list_filter(list_transform(COALESCE(languages, []::VARCHAR[]), lambda x: "
    f"CASE lower({_strip('x')}) {_DISPLAY} ELSE lower({_strip('x')}) END), lambda x: x IS NOT NULL AND x <> '')"
)


def _ceiling(b: str) -> str:
    parts = []
    for bound, ceiling in spec.BUDGET_TIERS:
        if bound is None:
            parts.append(f"ELSE {_d(ceiling)}")
        else:
            parts.append(f"WHEN {b} <= {_d(bound)} THEN {_d(ceiling)}")
    return "CASE " + " ".join(parts) + " END"


def _weights() -> dict[str, str]:
    s, h, v = "(safety_priority::DOUBLE / 5.0::DOUBLE)", "(healthcare_priority::DOUBLE / 5.0::DOUBLE)", "(visa_easy_priority::DOUBLE / 5.0::DOUBLE)"
    c = "ceiling"
    raw = {
        "safety_index": f"2.5::DOUBLE * {s}",
        "healthcare_index": f"2.0::DOUBLE * {h}",
        "life_expectancy": "0.6::DOUBLE",
        "gdp_per_capita": "0.5::DOUBLE",
        "purchasing_power_index": "0.6::DOUBLE",
        "cost_of_living_index": f"2.0::DOUBLE * least(greatest(1.2::DOUBLE - sqrt({c}), 0.2::DOUBLE), 1.0::DOUBLE)",
        "residency_difficulty": f"1.8::DOUBLE * {v}",
        "digital_nomad_visa": f"0.9::DOUBLE * {v}",
        "visa_free_count": f"0.7::DOUBLE * {v}",
        "pollution_index": "0.4::DOUBLE",
        "eu_member": f"0.5::DOUBLE * {v}",
        "schengen": f"0.4::DOUBLE * {v}",
        "ru_banking_access": "CASE WHEN needs_banking_access THEN 1.5::DOUBLE ELSE 0.3::DOUBLE END",
        "ru_sanctions_risk": "CASE WHEN user_is_russian THEN 1.8::DOUBLE ELSE 0.0::DOUBLE END",
    }
    return {f: _round(raw[f], 3) for f in spec.SCORING_FEATURES}


def _ideals() -> dict[str, str]:
    s, h, v = "(safety_priority::DOUBLE / 5.0::DOUBLE)", "(healthcare_priority::DOUBLE / 5.0::DOUBLE)", "(visa_easy_priority::DOUBLE / 5.0::DOUBLE)"
    g = "least(1.0::DOUBLE, budget_usd / 5000.0::DOUBLE)"
    vf = "visa_easy_priority >= 3"
    return {
        "safety_index": s,
        "healthcare_index": h,
        "life_expectancy": "0.8::DOUBLE",
        "gdp_per_capita": g,
        "purchasing_power_index": g,
        "cost_of_living_index": "(1.0::DOUBLE - ceiling)",
        "residency_difficulty": v,
        "digital_nomad_visa": f"CASE WHEN {vf} THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END",
        "visa_free_count": v,
        "pollution_index": "0.75::DOUBLE",
        "eu_member": f"CASE WHEN {vf} THEN 1.0::DOUBLE ELSE 0.3::DOUBLE END",
        "schengen": f"CASE WHEN {vf} THEN 1.0::DOUBLE ELSE 0.3::DOUBLE END",
        "ru_banking_access": "CASE WHEN needs_banking_access THEN 1.0::DOUBLE ELSE 0.5::DOUBLE END",
        "ru_sanctions_risk": "CASE WHEN user_is_russian THEN 1.0::DOUBLE ELSE 0.5::DOUBLE END",
    }


_PRIORITIES = ["safety_priority", "visa_easy_priority", "healthcare_priority"]
_BAD_PRIORITY = " OR ".join(f"{p} IS NULL OR {p} NOT BETWEEN 1 AND 5" for p in _PRIORITIES)

PROFILE_CTES = f"""
current_profiles AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY submitted_at DESC,
      budget_usd NULLS FIRST, safety_priority NULLS FIRST, visa_easy_priority NULLS FIRST,
      healthcare_priority NULLS FIRST, channel NULLS FIRST, climate_warm NULLS FIRST, languages NULLS FIRST,
      user_is_russian NULLS FIRST, needs_banking_access NULLS FIRST, has_eu_visa NULLS FIRST) AS rn
    FROM profiles)
  WHERE rn = 1
),
validated AS (
  SELECT profile_id, channel,
    CASE WHEN budget_usd IS NULL OR budget_usd <= 0 THEN 'budget'
         WHEN {_BAD_PRIORITY} THEN 'priority' END AS reason,
    budget_usd, safety_priority, COALESCE(climate_warm, FALSE) AS climate_warm,
    visa_easy_priority, healthcare_priority,
    list_filter(l0, lambda x, i: list_position(l0, x) = i) AS languages,
    COALESCE(user_is_russian, FALSE) AS user_is_russian,
    COALESCE(needs_banking_access, FALSE) AS needs_banking_access,
    COALESCE(has_eu_visa, FALSE) AS has_eu_visa
  FROM (SELECT *, {_LANGS} AS l0 FROM current_profiles)
),
accepted AS (
  SELECT *, {_ceiling('budget_usd')} AS ceiling FROM validated WHERE reason IS NULL
),
weighted AS (
  SELECT *, {", ".join(f"{e} AS w_{f}" for f, e in _weights().items())},
    {", ".join(f"{e} AS u_{f}" for f, e in _ideals().items())}
  FROM accepted
)"""

# ---------------------------------------------------------------- scoring
_INV = set(spec.LOWER_IS_BETTER)
_X = ",\n    ".join(
    (f"COALESCE(1.0::DOUBLE - {f}, 0.5::DOUBLE) AS x_{f}" if f in _INV else f"COALESCE({f}, 0.5::DOUBLE) AS x_{f}")
    for f in spec.SCORING_FEATURES
)


def _sum(terms: list[str]) -> str:
    return " + ".join(terms)


_NUM = _sum([f"w_{f} * w_{f} * u_{f} * x_{f}" for f in spec.SCORING_FEATURES])
_NU = f"sqrt({_sum([f'w_{f} * w_{f} * u_{f} * u_{f}' for f in spec.SCORING_FEATURES])})"
_NX = f"sqrt({_sum([f'w_{f} * w_{f} * x_{f} * x_{f}' for f in spec.SCORING_FEATURES])})"

SCORING_CTES = f"""
catalogue AS (
  SELECT f.area_code, f.name, f.cost_of_living_index AS cost,
    f.ru_visa_free AS r_ru_visa_free, f.schengen AS r_schengen, f.ru_sanctions_risk AS r_ru_sanctions_risk,
    f.ru_banking_access AS r_ru_banking_access,
    {", ".join(f"f.{x} AS raw_{x}" for x in spec.SCORING_FEATURES)},
    {_X},
    COALESCE(a.warm, FALSE) AS area_warm, COALESCE(a.languages, []::VARCHAR[]) AS area_languages
  FROM features f LEFT JOIN areas a USING (area_code)
),
pairs AS (
  SELECT w.*, c.* EXCLUDE (area_code), c.area_code
  FROM weighted w JOIN catalogue c ON c.cost <= w.ceiling
),
scored_raw AS (
  SELECT *,
    CASE WHEN {_NU} = 0 OR {_NX} = 0 THEN 0.0::DOUBLE ELSE ({_NUM}) / ({_NU} * {_NX}) END AS raw_base_sim,
    0.0::DOUBLE AS raw_cluster_bonus,
    CASE WHEN climate_warm AND area_warm THEN {_d(spec.CLIMATE_BONUS)} ELSE 0.0::DOUBLE END AS raw_climate_bonus,
    CASE WHEN len(list_intersect(languages, area_languages)) > 0 THEN {_d(spec.LANGUAGE_BONUS)} ELSE 0.0::DOUBLE END AS raw_language_bonus,
    CASE WHEN user_is_russian THEN
      (CASE WHEN r_ru_visa_free > 0.5 THEN {_d(spec.RU_VISA_FREE_BONUS)} ELSE 0.0::DOUBLE END)
      + (CASE WHEN NOT has_eu_visa AND r_schengen > 0.5 AND r_ru_visa_free < 0.5 THEN {_d(spec.RU_SCHENGEN_PENALTY)} ELSE 0.0::DOUBLE END)
      ELSE 0.0::DOUBLE END AS raw_ru_visa_bonus,
    CASE WHEN user_is_russian THEN COALESCE({_d(spec.RU_SANCTIONS_FACTOR)} * r_ru_sanctions_risk, 0.0::DOUBLE) + 0.0::DOUBLE
      ELSE 0.0::DOUBLE END AS raw_ru_sanctions_penalty,
    CASE WHEN user_is_russian AND needs_banking_access THEN COALESCE({_d(spec.RU_BANKING_FACTOR)} * r_ru_banking_access, 0.0::DOUBLE)
      ELSE 0.0::DOUBLE END AS raw_ru_banking_bonus
  FROM pairs
),
scored AS (
  SELECT *,
    {_round("raw_base_sim + raw_cluster_bonus + raw_climate_bonus + raw_language_bonus + raw_ru_visa_bonus + raw_ru_sanctions_penalty + raw_ru_banking_bonus", 4)} AS score,
    {_round("raw_base_sim", 4)} AS base_sim,
    {_round("raw_cluster_bonus", 3)} AS cluster_bonus,
    {_round("raw_climate_bonus", 3)} AS climate_bonus,
    {_round("raw_language_bonus", 3)} AS language_bonus,
    {_round("raw_ru_visa_bonus", 3)} AS ru_visa_bonus,
    {_round("raw_ru_sanctions_penalty", 3)} AS ru_sanctions_penalty,
    {_round("raw_ru_banking_bonus", 3)} AS ru_banking_bonus
  FROM scored_raw
),
top_lists AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY profile_id ORDER BY score DESC, area_code) AS INTEGER) AS rank
    FROM scored)
  WHERE rank <= {spec.TOP_N}
)"""

ALL_CTES = ",".join([FEATURE_CTES, PROFILE_CTES, SCORING_CTES])

_FEATURE_COLUMNS = f"area_code, {_F}, name"


def _q(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


# ---------------------------------------------------------------- queries
COLLECTED_INDICATORS = _q(
    _INDICATOR_CTES,
    f"SELECT area_code, name, {', '.join(spec.INDICATOR_FEATURES)} FROM ind",
)
INDICATOR_RECORDS = _q(_INDICATOR_CTES, "SELECT * FROM flat")
INDICATOR_QUARANTINE = _q(
    _INDICATOR_CTES,
    """SELECT fetch_id, indicator, page, fetched_at,
  CASE WHEN body IS NULL THEN 'null_body' WHEN doc IS NULL THEN 'not_json'
       WHEN envelope THEN 'error_envelope' ELSE 'bad_shape' END AS reason
FROM ip_shape WHERE NOT valid""",
)
VALID_INDICATOR_RECORDS = _q(_INDICATOR_CTES, "SELECT * FROM valid_rows")
NEWEST_INDICATOR_VALUES = _q(_INDICATOR_CTES, "SELECT indicator, iso3, country_name, value FROM lrw")
TABLE_CELLS = _q(
    _RANKING_CTES,
    """SELECT page_id, section, fetched_at, row_no, CAST(cn - 1 AS INTEGER) AS col_no,
  headers[cn] AS header, text
FROM (SELECT page_id, section, fetched_at, row_no, headers, unnest(cells) AS text, unnest(range(1, len(cells) + 1)) AS cn
      FROM rrows)""",
)
HEADER_TARGETS = _q(
    _RANKING_CTES,
    "SELECT page_id, target, CAST(col_no AS INTEGER) AS col_no, headers[col_no + 1] AS header FROM ("
    + " UNION ALL ".join(
        [f"SELECT page_id, headers, '{t}' AS target, {t}_col AS col_no FROM rt4 WHERE len(rows) > 0" for t, _ in spec.RANKING_HEADER_PATTERNS]
        + ["SELECT page_id, headers, 'name' AS target, name_col AS col_no FROM rt4 WHERE len(rows) > 0"]
    )
    + ") WHERE col_no IS NOT NULL",
)
TYPED_RANKING_ROWS = _q(_RANKING_CTES, f"SELECT page_id, section, row_no, name, {_RT} FROM lenient")
COLLECTED_RANKINGS = _q(_RANKING_CTES, f"SELECT name, {_RT} FROM rank_src")
TYPED_VISA = _q(_VISA_CTES, f"SELECT country, {', '.join(spec.VISA_FEATURES)}, valid FROM visa_typed")
RESOLVED_NAMES = _q(",".join([_RANKING_CTES, _RESOLVE_CTES]), "SELECT name, area_code, method FROM resolved")
MERGED_SOURCES = _q(FEATURE_CTES, f"SELECT area_code, name_wb, name_rank, name_visa, {_F} FROM merged")
COALESCED_NAMES = _q(FEATURE_CTES, "SELECT area_code, COALESCE(name_wb, name_rank, name_visa) AS name FROM merged")
FILLED_DEFAULTS = _q(FEATURE_CTES, f"SELECT {_FEATURE_COLUMNS} FROM filled")
DENSE_ROWS = _q(FEATURE_CTES, f"SELECT {_FEATURE_COLUMNS} FROM kept")
AREA_REGIONS = _q(_AREAS_CTE + f""",
regions AS (
  SELECT area_code, COALESCE(region, CASE continent {_CONTINENT} END, '{spec.OTHER_REGION}') AS region FROM areas
)""", "SELECT area_code, region FROM regions")
IMPUTED_FEATURES = _q(FEATURE_CTES, f"SELECT {_FEATURE_COLUMNS} FROM imputed")
FEATURE_TABLE = _q(FEATURE_CTES, f"SELECT {_FEATURE_COLUMNS} FROM features")
INVERTED_FEATURES = _q(
    FEATURE_CTES,
    "SELECT area_code, "
    + ", ".join((f"1.0::DOUBLE - {f} AS {f}" if f in _INV else f) for f in FEATURES)
    + ", name FROM features",
)

CURRENT_PROFILES = _q(PROFILE_CTES, "SELECT * FROM current_profiles")
VALIDATED_PROFILES = _q(
    PROFILE_CTES,
    """SELECT profile_id, reason IS NULL AS accepted, reason, budget_usd, safety_priority, climate_warm,
  visa_easy_priority, healthcare_priority, languages, user_is_russian, needs_banking_access, has_eu_visa
FROM validated""",
)
BUDGET_CEILINGS = _q(PROFILE_CTES, "SELECT profile_id, budget_usd, ceiling FROM accepted")
PROFILE_WEIGHTS = _q(
    PROFILE_CTES,
    "SELECT profile_id, feature, CAST(ordinal AS INTEGER) AS ordinal, weight FROM ("
    + " UNION ALL ".join(f"SELECT profile_id, '{f}' AS feature, {i + 1} AS ordinal, w_{f} AS weight FROM weighted" for i, f in enumerate(spec.SCORING_FEATURES))
    + ")",
)
IDEAL_VECTORS = _q(
    PROFILE_CTES,
    "SELECT profile_id, feature, CAST(ordinal AS INTEGER) AS ordinal, ideal FROM ("
    + " UNION ALL ".join(f"SELECT profile_id, '{f}' AS feature, {i + 1} AS ordinal, u_{f} AS ideal FROM weighted" for i, f in enumerate(spec.SCORING_FEATURES))
    + ")",
)
CONTEXT_VECTORS = _q(
    PROFILE_CTES,
    """SELECT profile_id, [budget_usd / 10000.0::DOUBLE, safety_priority::DOUBLE / 5.0::DOUBLE,
  CASE WHEN climate_warm THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END, visa_easy_priority::DOUBLE / 5.0::DOUBLE,
  healthcare_priority::DOUBLE / 5.0::DOUBLE,
  CASE WHEN list_contains(languages, 'english') THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END,
  CASE WHEN len(list_intersect(languages, ['spanish', 'portuguese', 'italian', 'french'])) > 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END,
  CASE WHEN len(list_intersect(languages, ['german', 'russian', 'turkish'])) > 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END,
  1.0::DOUBLE] AS context
FROM accepted""",
)
CANDIDATE_PAIRS = _q(ALL_CTES, "SELECT profile_id, area_code, cost AS cost_of_living_index, ceiling FROM pairs")
PAIR_COSINES = _q(ALL_CTES, "SELECT profile_id, area_code, raw_base_sim AS base_sim FROM scored_raw")
PAIR_TAG_BONUSES = _q(ALL_CTES, "SELECT profile_id, area_code, raw_climate_bonus AS climate_bonus, raw_language_bonus AS language_bonus FROM scored_raw")
PAIR_PASSPORT_TERMS = _q(
    ALL_CTES,
    "SELECT profile_id, area_code, raw_ru_visa_bonus AS ru_visa_bonus, raw_ru_sanctions_penalty AS ru_sanctions_penalty, raw_ru_banking_bonus AS ru_banking_bonus FROM scored_raw",
)
TOP_N_RECOMMENDATIONS = _q(
    ALL_CTES,
    """SELECT profile_id, rank, area_code, name, score, base_sim, cluster_bonus, climate_bonus, language_bonus,
  ru_visa_bonus, ru_sanctions_penalty, ru_banking_bonus FROM top_lists""",
)
CANDIDATE_RANKS = _q(
    ALL_CTES,
    "SELECT profile_id, area_code, score, CAST(rank() OVER (PARTITION BY profile_id ORDER BY score DESC) AS INTEGER) AS rank FROM scored",
)
RESULT_ROWS = _q(
    ALL_CTES,
    """SELECT profile_id, rank, area_code, COALESCE(name, '—') AS display_name, score,
  CAST(round_even(raw_safety_index * 100.0::DOUBLE, 0) AS INTEGER) AS safety,
  CAST(round_even(raw_healthcare_index * 100.0::DOUBLE, 0) AS INTEGER) AS healthcare,
  CAST(round_even(raw_cost_of_living_index * 100.0::DOUBLE, 0) AS INTEGER) AS cost,
  raw_eu_member > 0.5 AS eu, area_warm AS warm, r_ru_visa_free > 0.5 AS visa_free,
  CAST(round_even(1.0::DOUBLE + 4.0::DOUBLE * r_ru_banking_access, 0) AS INTEGER) AS banking_level
FROM top_lists""",
)
AREA_EXPOSURE = _q(
    ALL_CTES,
    """SELECT area_code, channel, count(*) AS n_lists, count(*) FILTER (WHERE rank = 1) AS n_first,
  avg(rank) AS mean_rank FROM top_lists GROUP BY area_code, channel""",
)
SCORE_QUANTILES = _q(
    ALL_CTES,
    """SELECT profile_id, count(score) AS n, quantile_cont(score, 0.05) AS p05, quantile_cont(score, 0.95) AS p95
FROM scored GROUP BY profile_id""",
)
CATALOG_SCORES = _q(
    ALL_CTES,
    """SELECT w.profile_id, c.area_code, c.name, s.score, c.raw_safety_index AS safety_index,
  c.cost AS cost_of_living_index, c.raw_healthcare_index AS healthcare_index,
  c.raw_residency_difficulty AS residency_difficulty
FROM weighted w CROSS JOIN catalogue c
LEFT JOIN scored s ON s.profile_id = w.profile_id AND s.area_code = c.area_code""",
)
ITEM_AXES = _q(
    FEATURE_CTES,
    "SELECT area_code, axis, CAST(ordinal AS INTEGER) AS ordinal, value FROM ("
    + " UNION ALL ".join(
        f"SELECT area_code, '{f}' AS axis, {i + 1} AS ordinal, "
        + _round(
            f"1.0::DOUBLE - COALESCE({f}, 0.5::DOUBLE)" if f in spec.AXIS_INVERTED else f"COALESCE({f}, 0.5::DOUBLE)", 3
        )
        + " AS value FROM features"
        for i, f in enumerate(spec.COMPARISON_FEATURES)
    )
    + ")",
)
MIN_BUDGETS = _q(
    FEATURE_CTES,
    "SELECT area_code, cost_of_living_index, CASE "
    + " ".join(
        f"WHEN cost_of_living_index <= {_d(c)} THEN {_d(b)}" for b, c in spec.BUDGET_TIERS if b is not None
    )
    + f" ELSE {_d(spec.TOP_TIER_BUDGET)} END AS min_budget FROM features WHERE cost_of_living_index IS NOT NULL",
)
