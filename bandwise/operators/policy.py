"""Threshold sets with dates: which set of a sector was in force in a month.

A sector has a handful of sets over the years, so they are kept as one array per sector and
a row picks its set with array functions: each row joins exactly one sector row, whatever
the sets overlap or leave open, and no join on a date range is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwise.functions.exact import threshold_bp


def policy_sets(policies: DataFrame) -> DataFrame:
    """Per ``sector_id`` its dated threshold sets, as array ``sets``."""
    one = F.struct("effective_from", "policy_id", "effective_to",
                   threshold_bp("yellow_threshold").alias("yellow_bp"),
                   threshold_bp("green_threshold").alias("green_bp"),
                   threshold_bp("high_green_threshold").alias("high_green_bp"))
    return policies.groupBy("sector_id").agg(F.collect_list(one).alias("sets"))


def set_in_force(month="snapshot_month", sets="sets") -> Column:
    """The set in force in the calendar month of ``month`` as a struct, NULL if there is none.

    First and last month of a set are included and a missing last month means no end.  Of
    several sets the one that took effect last counts, then the one with the larger number.
    """
    of = F.trunc(month, "month")

    def in_force(s):
        return (F.trunc(s["effective_from"], "month") <= of) & (
            s["effective_to"].isNull() | (F.trunc(s["effective_to"], "month") >= of))

    return F.array_max(F.filter(sets, in_force))


def with_policy(rows: DataFrame, companies: DataFrame, policies: DataFrame) -> DataFrame:
    """Rows of known companies in sectors that ever had a threshold set, with ``policy_id``
    and the bounds in force in their month (all NULL without a set)."""
    sectors = companies.select("company_id", "sector_id").join(F.broadcast(policy_sets(policies)), "sector_id")
    rows = rows.join(sectors.drop("sector_id"), "company_id").withColumn("in_force", set_in_force())
    return rows.select(
        *[c for c in rows.columns if c not in ("sets", "in_force")],
        *[f"in_force.{c}" for c in ("policy_id", "yellow_bp", "green_bp", "high_green_bp")])
