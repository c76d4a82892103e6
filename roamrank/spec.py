"""Default configuration of the ranking model.

Feature names, scoring directions, budget tiers, source mappings and segment
label rules live here so that jobs read them from one place.
"""

from __future__ import annotations

# The 23 measures of the published feature table, in column order:
# five indicator measures, nine ranking indices, nine entry-rule attributes.
INDICATOR_FEATURES = [
    "gdp_per_capita",
    "unemployment_rate",
    "life_expectancy",
    "literacy_rate",
    "gini_index",
]
RANKING_FEATURES = [
    "cost_of_living_index",
    "rent_index",
    "groceries_index",
    "restaurant_price_index",
    "purchasing_power_index",
    "safety_index",
    "healthcare_index",
    "traffic_index",
    "pollution_index",
]
VISA_FEATURES = [
    "visa_free_count",
    "residency_difficulty",
    "digital_nomad_visa",
    "investor_visa",
    "eu_member",
    "schengen",
    "ru_visa_free",
    "ru_banking_access",
    "ru_sanctions_risk",
]
FEATURES = INDICATOR_FEATURES + RANKING_FEATURES + VISA_FEATURES

# 0/1 flags: never min-max scaled.
FLAG_FEATURES = ["eu_member", "schengen", "digital_nomad_visa", "investor_visa", "ru_visa_free"]
VISA_BOOLEAN_FIELDS = ["digital_nomad_visa", "investor_visa", "eu_member", "schengen", "ru_visa_free"]

# Features where a lower raw value is better; scoring turns them into 1 - x.
LOWER_IS_BETTER = [
    "cost_of_living_index",
    "residency_difficulty",
    "pollution_index",
    "ru_sanctions_risk",
    "unemployment_rate",
    "gini_index",
    "traffic_index",
]

# The fourteen scored features, in weight order.
SCORING_FEATURES = [
    "safety_index",
    "healthcare_index",
    "life_expectancy",
    "gdp_per_capita",
    "purchasing_power_index",
    "cost_of_living_index",
    "residency_difficulty",
    "digital_nomad_visa",
    "visa_free_count",
    "pollution_index",
    "eu_member",
    "schengen",
    "ru_banking_access",
    "ru_sanctions_risk",
]

# Defaults filled into raw entry-rule features before the sparsity test.
RAW_DEFAULTS = {"ru_visa_free": 0.0, "ru_banking_access": 3.0, "ru_sanctions_risk": 1.0}

# A merged area is dropped when more than this share of its 23 features is null.
MAX_NULL_SHARE = 0.40

# Budget tiers: (monthly budget upper bound, inclusive; scaled cost-of-living ceiling).
# The last tier has no upper bound.
BUDGET_TIERS = [
    (1500.0, 0.28),
    (2500.0, 0.42),
    (3500.0, 0.57),
    (5000.0, 0.72),
    (8000.0, 0.88),
    (None, 1.0),
]
# Budget given to a derived profile whose area is dearer than every bounded tier.
TOP_TIER_BUDGET = 10000.0

# Score bonuses.
CLUSTER_BONUS = 0.10
CLIMATE_BONUS = 0.03
LANGUAGE_BONUS = 0.05
RU_VISA_FREE_BONUS = 0.08
RU_SCHENGEN_PENALTY = -0.04
RU_SANCTIONS_FACTOR = -0.06
RU_BANKING_FACTOR = 0.04

TOP_N = 10

# Indicator codes of the indicator API and the feature each one fills, in name-priority order.
INDICATOR_CODES = [
    ("ECO.GDPPC.USD", "gdp_per_capita"),
    ("LAB.UNEMP.PCT", "unemployment_rate"),
    ("HLT.LIFEXP.YRS", "life_expectancy"),
    ("EDU.LITER.PCT", "literacy_rate"),
    ("ECO.GINI.IDX", "gini_index"),
]

# Ranking page header patterns: a target column takes the rightmost header
# containing its pattern, case-insensitively.
RANKING_HEADER_PATTERNS = [
    ("cost_of_living_index", "cost of living index"),
    ("rent_index", "rent index"),
    ("groceries_index", "groceries"),
    ("restaurant_price_index", "restaurant"),
    ("purchasing_power_index", "purchasing power"),
    ("safety_index", "safety index"),
    ("healthcare_index", "health care index"),
    ("traffic_index", "traffic index"),
    ("pollution_index", "pollution index"),
]
# Header texts that mark the name column of a ranking table.
NAME_HEADERS = ["country", "city"]
DEFAULT_NAME_COLUMN = 1

# Language display names in their own language, mapped to language keys.
LANGUAGE_DISPLAY_NAMES = {
    "español": "spanish",
    "português": "portuguese",
    "français": "french",
    "deutsch": "german",
    "русский": "russian",
    "türkçe": "turkish",
    "italiano": "italian",
}

# Default imputation region of each continent; anything else is "Other".
CONTINENT_DEFAULT_REGION = {
    "Africa": "Sub-Saharan Africa",
    "Asia": "South Asia",
    "Europe": "Central/Eastern Europe",
    "North America": "North America",
    "South America": "Latin America",
    "Oceania": "Oceania",
}
OTHER_REGION = "Other"

# Bandit context: language groups after the English flag.
ROMANCE_LANGUAGES = ["spanish", "portuguese", "italian", "french"]
GERMANIC_SLAVIC_TURKIC_LANGUAGES = ["german", "russian", "turkish"]
CONTEXT_DIM = 9
LINUCB_ALPHA = 0.6

# Eight comparison features shared by the diversity metric and the radar axes.
COMPARISON_FEATURES = [
    "safety_index",
    "healthcare_index",
    "life_expectancy",
    "gdp_per_capita",
    "cost_of_living_index",
    "purchasing_power_index",
    "residency_difficulty",
    "pollution_index",
]
AXIS_INVERTED = ["cost_of_living_index", "residency_difficulty", "pollution_index"]

# Leading-area report: metric and whether higher is better.
TOP_METRICS = [
    ("gdp_per_capita", True),
    ("life_expectancy", True),
    ("healthcare_index", True),
    ("safety_index", True),
    ("purchasing_power_index", True),
    ("cost_of_living_index", False),
    ("pollution_index", False),
    ("unemployment_rate", False),
]

# Evaluation suite size and k.
SUITE_SIZE = 50
EVAL_K = 10
