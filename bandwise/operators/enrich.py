"""Month slices and the snapshot → company → sector joins.

The sector policy is a fixed, small table (one row per sector), so it is
broadcast.  Companies grow with the data, so their join is left to adaptive
execution, which broadcasts them only when their measured size allows.
Month filters are applied to the fact rows before any join, so they reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwise.functions.exact import threshold_bp

DEFAULT_MONTH = "2023-12-01"
DEFAULT_PREV = "2023-11-01"
DEFAULT_START = "2023-01-01"


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def in_month(df: DataFrame, month, column: str = "snapshot_month") -> DataFrame:
    """Rows of exactly one month (a date equality, pushed to the scan)."""
    return df.where(F.col(column) == F.lit(as_date(month)))


def in_span(df: DataFrame, start=None, end=None, column: str = "snapshot_month") -> DataFrame:
    """Rows with ``start <= month <= end``; a missing bound is open."""
    if start is not None:
        df = df.where(F.col(column) >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(as_date(end)))
    return df


def sector_policy(sectors: DataFrame) -> DataFrame:
    """Sector names and thresholds as whole basis points."""
    return sectors.select(
        "sector_id", "sector_name",
        threshold_bp("yellow_threshold").alias("yellow_bp"),
        threshold_bp("green_threshold").alias("green_bp"),
        threshold_bp("high_green_threshold").alias("high_green_bp"),
    )


def company_sectors(companies: DataFrame, sectors: DataFrame, company_cols=(),
                    sector_cols=()) -> DataFrame:
    """Companies whose sector is in the policy, with chosen columns of both."""
    policy = sector_policy(sectors).select("sector_id", *sector_cols)
    extra = [c for c in company_cols if c != "sector_id"]
    joined = (companies.select("company_id", "sector_id", *extra)
              .join(F.broadcast(policy), "sector_id"))
    return joined if "sector_id" in company_cols else joined.drop("sector_id")


def attach_companies(rows: DataFrame, companies: DataFrame, company_cols=()) -> DataFrame:
    """Keeps rows whose company is known, adding chosen company columns."""
    return rows.join(companies.select("company_id", *company_cols), "company_id")


def attach_company_sectors(rows: DataFrame, companies: DataFrame, sectors: DataFrame,
                           company_cols=(), sector_cols=()) -> DataFrame:
    """Keeps rows whose company is known and whose sector is in the policy."""
    return rows.join(company_sectors(companies, sectors, company_cols, sector_cols), "company_id")
