"""Workforce quota-compliance analytics on Spark.

Companies file monthly headcounts (total and national staff); each sector sets
three share thresholds; a company's band (Platinum, High Green, Green, Yellow,
Red) follows from its national share.  The package grades, validates, merges
and reports on those filings as lazy Spark DataFrame plans.
"""

from bandwise.sources.tables import Tables, read_tables

__all__ = ["Tables", "read_tables"]
