"""Workforce composition reports for one month.

Each report filters the snapshot rows to one month first (pushed into the
Parquet scan), then joins the month's rows to companies and the broadcast
sector policy.  Repeated company-months count once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.functions import sqltext as q
from bandwise.functions.exact import bp_pct, ratio_pct, share_bp
from bandwise.operators.enrich import (DEFAULT_MONTH, attach_companies, attach_company_sectors,
                                       in_month)
from bandwise.sources.tables import Tables, read_tables


def headcount_snapshot(t: Tables, month=DEFAULT_MONTH) -> DataFrame:
    """Every company's total, national and other staff and national share in
    one month, largest total first."""
    rows = attach_company_sectors(in_month(t.snapshots, month), t.companies, t.sectors,
                                  ("company_name", "city"), ("sector_name",))
    return (rows.select(
        "company_id", "company_name", "city", "sector_name", "total_headcount",
        "national_headcount",
        (F.col("total_headcount") - F.col("national_headcount")).alias("other_headcount"),
        bp_pct(share_bp()).alias("national_pct"))
        .orderBy(F.desc("total_headcount"), "company_id"))


def workforce_by_city(t: Tables, month=DEFAULT_MONTH) -> DataFrame:
    """Per stored city value: companies, summed staff and the pooled national
    share, most workers first."""
    rows = attach_companies(in_month(t.snapshots, month), t.companies, ("city",))
    return (rows.groupBy("city").agg(
        F.count_distinct("company_id").alias("num_companies"),
        F.sum("total_headcount").alias("total_workers"),
        F.sum("national_headcount").alias("national_workers"))
        .withColumn("national_pct", ratio_pct("national_workers", "total_workers"))
        .orderBy(F.desc("total_workers")))


def largest_employers(t: Tables, month=DEFAULT_MONTH, k: int = 5) -> DataFrame:
    """The ``k`` largest snapshot rows of a month by total headcount, ties to
    the smaller company id, numbered from 1."""
    rows = attach_company_sectors(
        in_month(t.snapshots, month).where(F.col("total_headcount").isNotNull()),
        t.companies, t.sectors, ("company_name", "size_cat"), ("sector_name",))
    order = [F.desc("total_headcount"), F.asc("company_id")]
    top = rows.select("company_id", "company_name", "size_cat", "sector_name",
                      "total_headcount").orderBy(*order).limit(k)
    # The window runs over at most k rows left by the top-k.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "company_id", "company_name", "size_cat", "sector_name", "total_headcount")


def workforce_by_sector(t: Tables, month=DEFAULT_MONTH) -> DataFrame:
    """Per sector: summed total, national and other staff and the pooled
    national share (weighted by headcount), highest share first."""
    rows = attach_company_sectors(in_month(t.snapshots, month), t.companies, t.sectors,
                                  sector_cols=("sector_name",))
    return (rows.groupBy("sector_name").agg(
        F.sum("total_headcount").alias("total_workers"),
        F.sum("national_headcount").alias("national_workers"),
        F.sum(F.col("total_headcount") - F.col("national_headcount")).alias("other_workers"))
        .withColumn("national_pct", ratio_pct("national_workers", "total_workers"))
        .orderBy(F.desc_nulls_last("national_pct")))


def run_headcount_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return headcount_snapshot(read_tables(spark, path))


def run_workforce_by_city(spark: SparkSession, path: str) -> DataFrame:
    return workforce_by_city(read_tables(spark, path))


def run_largest_employers(spark: SparkSession, path: str) -> DataFrame:
    return largest_employers(read_tables(spark, path))


def run_workforce_by_sector(spark: SparkSession, path: str) -> DataFrame:
    return workforce_by_sector(read_tables(spark, path))


_WIDE = """FROM monthly_snapshots s
JOIN companies c ON c.company_id = s.company_id
JOIN sectors k ON k.sector_id = c.sector_id"""

HEADCOUNT_SNAPSHOT_SQL = f"""
SELECT s.company_id, c.company_name, c.city, k.sector_name, s.total_headcount,
       s.national_headcount, s.total_headcount - s.national_headcount AS other_headcount,
       {q.bp_pct(q.share_bp('s.national_headcount', 's.total_headcount'))} AS national_pct
{_WIDE}
WHERE s.snapshot_month = DATE '2023-12-01'
"""

WORKFORCE_BY_CITY_SQL = f"""
SELECT city, num_companies, total_workers, national_workers,
       {q.ratio_pct('national_workers', 'total_workers')} AS national_pct
FROM (SELECT c.city, count(DISTINCT s.company_id) AS num_companies,
             CAST(sum(s.total_headcount) AS BIGINT) AS total_workers,
             CAST(sum(s.national_headcount) AS BIGINT) AS national_workers
      FROM monthly_snapshots s JOIN companies c ON c.company_id = s.company_id
      WHERE s.snapshot_month = DATE '2023-12-01'
      GROUP BY c.city)
"""

LARGEST_EMPLOYERS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY s.total_headcount DESC, s.company_id) AS INTEGER) AS position,
         s.company_id, c.company_name, c.size_cat, k.sector_name, s.total_headcount
  {_WIDE}
  WHERE s.snapshot_month = DATE '2023-12-01' AND s.total_headcount IS NOT NULL)
WHERE position <= 5
"""

WORKFORCE_BY_SECTOR_SQL = f"""
SELECT sector_name, total_workers, national_workers, other_workers,
       {q.ratio_pct('national_workers', 'total_workers')} AS national_pct
FROM (SELECT k.sector_name,
             CAST(sum(s.total_headcount) AS BIGINT) AS total_workers,
             CAST(sum(s.national_headcount) AS BIGINT) AS national_workers,
             CAST(sum(s.total_headcount - s.national_headcount) AS BIGINT) AS other_workers
      {_WIDE}
      WHERE s.snapshot_month = DATE '2023-12-01'
      GROUP BY k.sector_name)
"""
