"""roamrank: rank a catalogue of areas against many people's preferences on Spark.

The package turns landed indicator pages, HTML ranking pages and curated entry
rules into a clean area feature table, scores every current profile against
every affordable area, explains and evaluates the rankings, segments the
catalogue and tunes the scoring weights with a contextual bandit.  Every
operator takes and returns Spark DataFrames.
"""

__all__ = ["spec"]
