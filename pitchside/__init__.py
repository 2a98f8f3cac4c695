"""Spark-native cleaning and analysis of raw soccer match feeds.

The package turns loosely formatted match records (scores and kickoffs as
text, statistics as Python 2 dict text) into typed match tables, per-team
statistics and league analytics. Every job is a DataFrame plan: the caller
owns the SparkSession, and nothing is collected to the driver.
"""

from pitchside.plans.matches import prepare_matches, team_stats

__all__ = ["prepare_matches", "team_stats"]
