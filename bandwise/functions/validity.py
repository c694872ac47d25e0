"""Row validity rules shared by loads, merges and streams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_first_of_month(month="snapshot_month") -> Column:
    month = F.col(month) if isinstance(month, str) else month
    return F.dayofmonth(month) == 1


# Rules a headcount row must pass, in order; the first failed one is its reason.
COUNT_RULES = [
    ("missing_company", "company_id IS NULL"),
    ("missing_month", "snapshot_month IS NULL"),
    ("missing_count", "total_headcount IS NULL OR national_headcount IS NULL"),
    ("month_not_first_day", "dayofmonth(snapshot_month) <> 1"),
    ("nonpositive_total", "total_headcount <= 0"),
    ("national_out_of_range", "national_headcount < 0 OR national_headcount > total_headcount"),
]


def rejection_reason() -> Column:
    """The first rule a headcount row fails, or NULL when it passes them all."""
    reason = None
    for name, condition in COUNT_RULES:
        test = F.expr(condition)
        reason = F.when(test, F.lit(name)) if reason is None else reason.when(test, F.lit(name))
    return reason


def is_valid_counts() -> Column:
    """Company, first-of-month date and counts present, ``total > 0`` and
    ``0 <= national <= total``."""
    return (F.col("company_id").isNotNull() & F.col("snapshot_month").isNotNull()
            & F.col("total_headcount").isNotNull() & F.col("national_headcount").isNotNull()
            & is_first_of_month() & (F.col("total_headcount") > 0)
            & (F.col("national_headcount") >= 0)
            & (F.col("national_headcount") <= F.col("total_headcount")))
