"""Reference SQL (DuckDB dialect) for the evaluation, feedback and exploration reports.

Like ``duckdb_sql``, each constant restates a report from the input tables in
the most direct form, for tests that compare the Spark jobs with it.
"""

from __future__ import annotations

from roamrank import spec
from roamrank.plans.duckdb_sql import ALL_CTES, FEATURE_CTES, _round

_TARGET = r"upper(regexp_replace(target, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))"

EVAL_CTES = (
    ALL_CTES
    + f""",
labels AS (
  SELECT t.profile_id, {_TARGET} AS target, t.segment FROM profile_targets t
  WHERE t.profile_id IN (SELECT profile_id FROM accepted)
    AND {_TARGET} IN (SELECT area_code FROM features)
),
ndcg AS (
  SELECT l.profile_id, l.target, l.segment, t.rank, t.rank IS NOT NULL AS hit,
    {_round("COALESCE(1.0::DOUBLE / log2(t.rank + 1.0::DOUBLE), 0.0::DOUBLE)", 4)} AS ndcg
  FROM labels l LEFT JOIN top_lists t ON t.profile_id = l.profile_id AND t.area_code = l.target
),
vec AS (
  SELECT area_code, {", ".join(f"COALESCE({c}, 0.5::DOUBLE) AS v_{c}" for c in spec.COMPARISON_FEATURES)} FROM features
),
listed AS (
  SELECT t.profile_id, t.rank, v.* EXCLUDE (area_code) FROM top_lists t JOIN vec v USING (area_code)
),
pair_d AS (
  SELECT a.profile_id,
    1.0::DOUBLE - CASE WHEN na = 0 OR nb = 0 THEN 0.0::DOUBLE ELSE dot / (na * nb) END AS d
  FROM (
    SELECT a.profile_id,
      {" + ".join(f"a.v_{c} * b.v_{c}" for c in spec.COMPARISON_FEATURES)} AS dot,
      sqrt({" + ".join(f"a.v_{c} * a.v_{c}" for c in spec.COMPARISON_FEATURES)}) AS na,
      sqrt({" + ".join(f"b.v_{c} * b.v_{c}" for c in spec.COMPARISON_FEATURES)}) AS nb
    FROM listed a JOIN listed b ON a.profile_id = b.profile_id AND a.rank < b.rank
  ) a
),
diversity AS (
  SELECT s.profile_id, CAST(s.n AS INTEGER) AS n, {_round("COALESCE(p.d, 0.0::DOUBLE)", 4)} AS diversity
  FROM (SELECT profile_id, count(*) AS n FROM top_lists GROUP BY 1) s
  LEFT JOIN (SELECT profile_id, avg(d) AS d FROM pair_d GROUP BY 1) p USING (profile_id)
),
results AS (
  SELECT n.*, COALESCE(d.diversity, 0.0::DOUBLE) AS diversity
  FROM ndcg n LEFT JOIN diversity d USING (profile_id)
)"""
)


def _q(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


NDCG_AT_10 = _q(EVAL_CTES, "SELECT profile_id, target, segment, rank, hit, ndcg FROM ndcg")
LIST_DIVERSITY = _q(EVAL_CTES, "SELECT profile_id, n, diversity FROM diversity")
CATALOG_COVERAGE = _q(
    EVAL_CTES,
    """SELECT covered, catalogue, covered::DOUBLE / catalogue AS coverage
FROM (SELECT count(DISTINCT area_code) AS covered FROM top_lists), (SELECT count(*) AS catalogue FROM features)""",
)
HITS_BY_RANK = _q(EVAL_CTES, "SELECT rank, count(*) AS hits FROM ndcg WHERE hit GROUP BY rank")
BEST_AND_MISSED = _q(
    EVAL_CTES,
    """SELECT 'best' AS kind, CAST(position AS INTEGER) AS position, profile_id, target, ndcg AS value FROM (
  SELECT *, row_number() OVER (ORDER BY ndcg DESC, profile_id) AS position FROM ndcg WHERE hit) WHERE position <= 5
UNION ALL
SELECT 'missed', CAST(position AS INTEGER), NULL::BIGINT, target, misses::DOUBLE FROM (
  SELECT target, count(*) AS misses, row_number() OVER (ORDER BY count(*) DESC, target) AS position
  FROM ndcg WHERE NOT hit GROUP BY target) WHERE position <= 8""",
)
_MEANS = f"""count(*) AS n, {_round("avg(ndcg)", 4)} AS ndcg, {_round("avg(CASE WHEN hit THEN 1.0 ELSE 0.0 END)", 4)} AS hit_rate,
  {_round("avg(diversity)", 4)} AS diversity"""
EVAL_BY_CHANNEL = _q(
    EVAL_CTES,
    f"""SELECT c.channel, r.segment, {_MEANS}
FROM results r JOIN current_profiles c USING (profile_id)
GROUP BY ROLLUP (c.channel, r.segment)""",
)
EVALUATION_SUMMARY = _q(
    EVAL_CTES,
    f""", groups AS (
  SELECT segment, profile_id, ndcg, hit, diversity FROM results
  UNION ALL SELECT 'all', profile_id, ndcg, hit, diversity FROM results
)
SELECT g.segment, g.n AS n_profiles, g.ndcg, g.hit_rate, g.diversity,
  COALESCE(c.covered, 0)::DOUBLE / (SELECT count(*) FROM features) AS coverage
FROM (SELECT segment, {_MEANS} FROM groups GROUP BY segment) g
LEFT JOIN (
  SELECT g.segment, count(DISTINCT t.area_code) AS covered
  FROM groups g JOIN top_lists t USING (profile_id) GROUP BY g.segment
) c USING (segment)""",
)

_EVENTS = """events AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY step) AS rn FROM feedback) WHERE rn = 1
)"""
ARM_USAGE = _q(
    _EVENTS,
    """, known AS (SELECT * FROM events WHERE arm IN (SELECT arm FROM policy_arms)),
counts AS (SELECT arm, count(*) AS c FROM known GROUP BY arm)
SELECT a.arm, a.name, COALESCE(c.c, 0) AS count,
  COALESCE(c.c::DOUBLE / (SELECT count(*) FROM known), 0.0::DOUBLE) AS share
FROM policy_arms a LEFT JOIN counts c USING (arm)""",
)
DAILY_FEEDBACK = _q(
    _EVENTS,
    """SELECT strftime(event_time, '%Y-%m-%d') AS day, arm, count(*) AS n, count(reward) AS n_reward,
  avg(reward) AS reward, avg(baseline) AS baseline
FROM events GROUP BY 1, 2""",
)
REWARD_BLOCKS = _q(
    _EVENTS,
    """, usable AS (
  SELECT * FROM events
  WHERE reward IS NOT NULL AND len(context) = 9 AND arm IN (SELECT arm FROM policy_arms)
),
numbered AS (SELECT *, row_number() OVER (ORDER BY step) - 1 AS position FROM usable)
SELECT CAST(position // 100 AS BIGINT) AS block, min(step) AS first_step, max(step) AS last_step,
  avg(reward) AS reward, avg(baseline) AS baseline
FROM numbered GROUP BY 1 HAVING count(*) = 100""",
)
_PAIRS9 = [(i, j) for i in range(9) for j in range(9)]
ARM_SUMS = _q(
    _EVENTS,
    """, usable AS (
  SELECT * FROM events
  WHERE reward IS NOT NULL AND len(context) = 9 AND arm IN (SELECT arm FROM policy_arms)
),
sums AS (
  SELECT arm, count(*) AS n, """
    + ", ".join(f"sum(context[{i + 1}] * context[{j + 1}]) AS s_{i}_{j}" for i, j in _PAIRS9)
    + ", "
    + ", ".join(f"sum(reward * context[{i + 1}]) AS b_{i}" for i in range(9))
    + """ FROM usable GROUP BY arm
)
SELECT a.arm, a.name, COALESCE(s.n, 0) AS n, ["""
    + ", ".join(f"COALESCE(s.s_{i}_{j}, 0.0::DOUBLE) + {1.0 if i == j else 0.0}::DOUBLE" for i, j in _PAIRS9)
    + "] AS a_matrix, ["
    + ", ".join(f"COALESCE(s.b_{i}, 0.0::DOUBLE)" for i in range(9))
    + "] AS b_vector FROM policy_arms a LEFT JOIN sums s USING (arm)",
)

_F = spec.FEATURES
_FEATURE_LONG = " UNION ALL ".join(f"SELECT area_code, '{f}' AS feature, {f}::DOUBLE AS value FROM features" for f in _F)
FEATURE_SUMMARY = _q(
    FEATURE_CTES,
    f"""SELECT feature, count(value) AS count, {_round("avg(value)", 3)} AS mean,
  {_round("CASE WHEN count(value) >= 2 THEN stddev_samp(value) END", 3)} AS std,
  {_round("min(value)", 3)} AS min, {_round("quantile_cont(value, 0.25)", 3)} AS p25,
  {_round("quantile_cont(value, 0.5)", 3)} AS p50, {_round("quantile_cont(value, 0.75)", 3)} AS p75,
  {_round("max(value)", 3)} AS max
FROM ({_FEATURE_LONG}) GROUP BY feature""",
)
FEATURE_CORRELATIONS = _q(
    FEATURE_CTES,
    " UNION ALL ".join(
        f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, regr_count({b}, {a}) AS n,
  CASE WHEN regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0 THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r
FROM features"""
        for i, a in enumerate(_F)
        for b in _F[i + 1 :]
    ),
)
MEDIAN_QUADRANTS = _q(
    FEATURE_CTES,
    """SELECT area_code, cost_of_living_index, safety_index,
  CASE WHEN cost_of_living_index <= mc THEN 'cheap' ELSE 'expensive' END AS cost_class,
  CASE WHEN safety_index <= ms THEN 'risky' ELSE 'safe' END AS safety_class
FROM (SELECT * FROM features WHERE cost_of_living_index IS NOT NULL AND safety_index IS NOT NULL),
  (SELECT quantile_cont(cost_of_living_index, 0.5) AS mc, quantile_cont(safety_index, 0.5) AS ms
   FROM features WHERE cost_of_living_index IS NOT NULL AND safety_index IS NOT NULL)""",
)
HEALTH_ON_GDP = _q(
    FEATURE_CTES,
    """SELECT regr_count(healthcare_index, gdp_per_capita) AS n,
  CASE WHEN regr_sxx(healthcare_index, gdp_per_capita) > 0 THEN regr_slope(healthcare_index, gdp_per_capita) END AS slope,
  CASE WHEN regr_sxx(healthcare_index, gdp_per_capita) > 0 THEN regr_intercept(healthcare_index, gdp_per_capita) END AS intercept,
  CASE WHEN regr_sxx(healthcare_index, gdp_per_capita) * regr_syy(healthcare_index, gdp_per_capita) > 0
    THEN regr_sxy(healthcare_index, gdp_per_capita)
      / sqrt(regr_sxx(healthcare_index, gdp_per_capita) * regr_syy(healthcare_index, gdp_per_capita)) END AS r
FROM features""",
)
TOP_PER_METRIC = _q(
    FEATURE_CTES,
    "SELECT metric, CAST(rank AS INTEGER) AS rank, area_code, name, value FROM ("
    + " UNION ALL ".join(
        f"""SELECT '{m}' AS metric, area_code, name, {m} AS value,
  row_number() OVER (ORDER BY {m} {"DESC" if up else "ASC"}, area_code) AS rank
FROM features WHERE {m} IS NOT NULL"""
        for m, up in spec.TOP_METRICS
    )
    + ") WHERE rank <= 10",
)
MACRO_SEGMENT_CENTROIDS = _q(
    FEATURE_CTES,
    f""", seg AS (
  SELECT f.area_code, COALESCE(a.macro_region, 'Other') AS segment FROM features f LEFT JOIN areas a USING (area_code)
),
sizes AS (SELECT segment, count(*) AS n FROM seg GROUP BY segment)
SELECT s.segment, l.feature, z.n, avg(l.value) AS mean
FROM ({_FEATURE_LONG}) l JOIN seg s USING (area_code) JOIN sizes z USING (segment)
GROUP BY s.segment, l.feature, z.n""",
)
CONTINENT_REGION_MIX = _q(
    FEATURE_CTES,
    """, tagged AS (
  SELECT COALESCE(a.continent, 'Other') AS segment, COALESCE(a.macro_region, 'Other') AS region
  FROM features f LEFT JOIN areas a USING (area_code)
),
counts AS (SELECT segment, region, count(*) AS count FROM tagged GROUP BY 1, 2)
SELECT segment, region, count, count::DOUBLE / sum(count) OVER (PARTITION BY segment) AS share,
  row_number() OVER (PARTITION BY segment ORDER BY count DESC, region) = 1 AS dominant
FROM counts""",
)
CONTINENT_ROSTER = _q(
    FEATURE_CTES,
    """, tagged AS (SELECT f.area_code, a.continent AS segment FROM features f LEFT JOIN areas a USING (area_code))
SELECT segment, count(*) AS size, list_sort(list(area_code)) AS members,
  (SELECT count(DISTINCT segment) FROM tagged) AS n_segments,
  (SELECT count(*) FROM tagged WHERE segment IS NULL) AS n_noise
FROM tagged WHERE segment IS NOT NULL GROUP BY segment""",
)
