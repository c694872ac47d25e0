"""Sector, size and city reports: benchmarks, compliance rates, pooled
shares and exact quantiles of company shares.

Quantiles are exact but never sort a whole sector in one task: rows are first
counted per (sector, share) value with map-side partial aggregation, and only
the distinct values, at most one per basis point, are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.functions import sqltext as q
from bandwise.functions.bands import is_below_green, is_compliant
from bandwise.functions.exact import bp_pct, mean_bp_pct, ratio_pct, share_bp
from bandwise.operators.enrich import (DEFAULT_MONTH, attach_companies, attach_company_sectors,
                                       in_month, in_span)
from bandwise.sources.tables import Tables, read_tables


def sector_benchmark(t: Tables, month=DEFAULT_MONTH) -> DataFrame:
    """Per sector in one month: companies and the unweighted mean, minimum and
    maximum of row shares, highest mean first."""
    rows = attach_company_sectors(in_month(t.snapshots, month), t.companies, t.sectors,
                                  sector_cols=("sector_name",)).withColumn("share_bp", share_bp())
    return (rows.groupBy("sector_name").agg(
        F.count_distinct("company_id").alias("num_companies"),
        F.sum("share_bp").alias("sum_bp"), F.count("share_bp").alias("n_bp"),
        F.min("share_bp").alias("min_bp"), F.max("share_bp").alias("max_bp"))
        .select("sector_name", "num_companies", mean_bp_pct("sum_bp", "n_bp").alias("avg_pct"),
                bp_pct("min_bp").alias("min_pct"), bp_pct("max_bp").alias("max_pct"))
        .orderBy(F.desc_nulls_last("avg_pct")))


def noncompliance_by_sector(t: Tables, start=None, end=None) -> DataFrame:
    """Per sector over a span: Yellow or Red rows and the distinct companies behind them."""
    rows = attach_company_sectors(in_span(t.snapshots, start, end).where(is_below_green("band")),
                                  t.companies, t.sectors, sector_cols=("sector_name",))
    return (rows.groupBy("sector_name").agg(
        F.count("*").alias("noncompliant_rows"),
        F.count_distinct("company_id").alias("distinct_companies"))
        .orderBy(F.desc("noncompliant_rows")))


def _compliance_rate(rows: DataFrame, *keys) -> DataFrame:
    return (rows.groupBy(*keys).agg(
        F.count("*").alias("observations"),
        F.count_if(is_compliant("band")).alias("compliant_rows"))
        .withColumn("compliance_rate_pct", ratio_pct("compliant_rows", "observations")))


def sector_compliance_rate(t: Tables, start=None, end=None) -> DataFrame:
    """Per sector over a span: rows, rows Green or better, and their rate."""
    rows = attach_company_sectors(in_span(t.snapshots, start, end), t.companies, t.sectors,
                                  sector_cols=("sector_name",))
    return _compliance_rate(rows, "sector_name").orderBy(F.desc("compliance_rate_pct"))


def sector_compliance_by_month(t: Tables, start=None, end=None) -> DataFrame:
    """Per sector and month: rows, rows Green or better, and their rate."""
    rows = attach_company_sectors(in_span(t.snapshots, start, end), t.companies, t.sectors,
                                  sector_cols=("sector_name",))
    return _compliance_rate(rows, "snapshot_month", "sector_name")


def compliance_by_size(t: Tables, start=None, end=None) -> DataFrame:
    """Per stored size label over a span: rows, rows Green or better, and their rate."""
    rows = attach_companies(in_span(t.snapshots, start, end), t.companies, ("size_cat",))
    return _compliance_rate(rows, "size_cat")


def compliance_by_city(t: Tables, start=None, end=None) -> DataFrame:
    """Per stored city value over a span: rows, rows Green or better, and their rate."""
    rows = attach_companies(in_span(t.snapshots, start, end), t.companies, ("city",))
    return _compliance_rate(rows, "city")


def sector_monthly_trend(t: Tables, start=None, end=None) -> DataFrame:
    """Per sector and month: summed staff and the pooled share to 2 decimals."""
    rows = attach_company_sectors(in_span(t.snapshots, start, end), t.companies, t.sectors,
                                  sector_cols=("sector_name",))
    return (rows.groupBy("snapshot_month", "sector_name").agg(
        F.sum("total_headcount").alias("total_workers"),
        F.sum("national_headcount").alias("national_workers"))
        .withColumn("national_pct", ratio_pct("national_workers", "total_workers", 2)))


def exact_quantiles(values: DataFrame, key: str, value: str, quantiles: dict) -> DataFrame:
    """Per ``key``, the smallest ``value`` v with at least ``q * n`` rows <= v,
    for each ``name: q`` in ``quantiles`` (q given in hundredths).

    Rows are counted per distinct (key, value) first, so the ranking window
    sees one row per distinct value rather than every row.
    """
    counts = values.groupBy(key, value).agg(F.count("*").alias("_n"))
    running = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    counts = (counts.withColumn("_cum", F.sum("_n").over(running))
              .withColumn("_total", F.sum("_n").over(Window.partitionBy(key))))
    aggs = [F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * hundredths, F.col(value))).alias(name)
            for name, hundredths in quantiles.items()]
    return counts.groupBy(key).agg(F.max("_total").alias("n_rows"), *aggs)


def sector_median_share(t: Tables, month=DEFAULT_MONTH) -> DataFrame:
    """Per sector in one month, the exact quartiles of row shares."""
    rows = attach_company_sectors(in_month(t.snapshots, month), t.companies, t.sectors,
                                  sector_cols=("sector_name",))
    values = rows.select("sector_name", share_bp().alias("share_bp")).where(F.col("share_bp").isNotNull())
    qs = exact_quantiles(values, "sector_name", "share_bp", {"p25": 25, "p50": 50, "p75": 75})
    return qs.select("sector_name", "n_rows", bp_pct("p25").alias("p25_pct"),
                     bp_pct("p50").alias("median_pct"), bp_pct("p75").alias("p75_pct"))


def run_sector_benchmark(spark: SparkSession, path: str) -> DataFrame:
    return sector_benchmark(read_tables(spark, path))


def run_noncompliance_by_sector(spark: SparkSession, path: str) -> DataFrame:
    return noncompliance_by_sector(read_tables(spark, path))


def run_sector_compliance_rate(spark: SparkSession, path: str) -> DataFrame:
    return sector_compliance_rate(read_tables(spark, path))


def run_sector_compliance_by_month(spark: SparkSession, path: str) -> DataFrame:
    return sector_compliance_by_month(read_tables(spark, path))


def run_compliance_by_size(spark: SparkSession, path: str) -> DataFrame:
    return compliance_by_size(read_tables(spark, path))


def run_compliance_by_city(spark: SparkSession, path: str) -> DataFrame:
    return compliance_by_city(read_tables(spark, path))


def run_sector_monthly_trend(spark: SparkSession, path: str) -> DataFrame:
    return sector_monthly_trend(read_tables(spark, path))


def run_sector_median_share(spark: SparkSession, path: str) -> DataFrame:
    return sector_median_share(read_tables(spark, path))


_WIDE = """FROM monthly_snapshots s
JOIN companies c ON c.company_id = s.company_id
JOIN sectors k ON k.sector_id = c.sector_id"""
_SHARE = q.share_bp("s.national_headcount", "s.total_headcount")
_COMPLIANT = "count(*) FILTER (WHERE s.band IN ('Platinum', 'High Green', 'Green'))"

SECTOR_BENCHMARK_SQL = f"""
SELECT sector_name, num_companies,
       CASE WHEN n_bp > 0 THEN CAST({q.half_up('sum_bp', '10 * n_bp')} AS DOUBLE) / 10 END AS avg_pct,
       {q.bp_pct('min_bp')} AS min_pct, {q.bp_pct('max_bp')} AS max_pct
FROM (SELECT k.sector_name, count(DISTINCT s.company_id) AS num_companies,
             sum({_SHARE}) AS sum_bp, count({_SHARE}) AS n_bp,
             min({_SHARE}) AS min_bp, max({_SHARE}) AS max_bp
      {_WIDE}
      WHERE s.snapshot_month = DATE '2023-12-01'
      GROUP BY k.sector_name)
"""

NONCOMPLIANCE_BY_SECTOR_SQL = f"""
SELECT k.sector_name, count(*) AS noncompliant_rows, count(DISTINCT s.company_id) AS distinct_companies
{_WIDE}
WHERE s.band IN ('Yellow', 'Red')
GROUP BY k.sector_name
"""


def _rate_sql(keys: str, source: str) -> str:
    return f"""
SELECT {keys}, observations, compliant_rows,
       {q.ratio_pct('compliant_rows', 'observations')} AS compliance_rate_pct
FROM (SELECT {keys}, count(*) AS observations, {_COMPLIANT} AS compliant_rows
      {source}
      GROUP BY {keys})
"""


SECTOR_COMPLIANCE_RATE_SQL = _rate_sql("sector_name", _WIDE)
SECTOR_COMPLIANCE_BY_MONTH_SQL = _rate_sql("snapshot_month, sector_name", _WIDE)
COMPLIANCE_BY_SIZE_SQL = _rate_sql(
    "size_cat", "FROM monthly_snapshots s JOIN companies c ON c.company_id = s.company_id")
COMPLIANCE_BY_CITY_SQL = _rate_sql(
    "city", "FROM monthly_snapshots s JOIN companies c ON c.company_id = s.company_id")

SECTOR_MONTHLY_TREND_SQL = f"""
SELECT snapshot_month, sector_name, total_workers, national_workers,
       {q.ratio_pct('national_workers', 'total_workers', 2)} AS national_pct
FROM (SELECT s.snapshot_month, k.sector_name,
             CAST(sum(s.total_headcount) AS BIGINT) AS total_workers,
             CAST(sum(s.national_headcount) AS BIGINT) AS national_workers
      {_WIDE}
      GROUP BY s.snapshot_month, k.sector_name)
"""

SECTOR_MEDIAN_SHARE_SQL = f"""
WITH v AS (
  SELECT k.sector_name, {_SHARE} AS share_bp
  {_WIDE}
  WHERE s.snapshot_month = DATE '2023-12-01' AND {_SHARE} IS NOT NULL),
ranked AS (
  SELECT sector_name, share_bp,
         row_number() OVER (PARTITION BY sector_name ORDER BY share_bp) AS pos,
         count(*) OVER (PARTITION BY sector_name) AS n
  FROM v)
SELECT sector_name, n AS n_rows,
       {q.bp_pct('min(share_bp) FILTER (WHERE 4 * pos >= n)')} AS p25_pct,
       {q.bp_pct('min(share_bp) FILTER (WHERE 2 * pos >= n)')} AS median_pct,
       {q.bp_pct('min(share_bp) FILTER (WHERE 4 * pos >= 3 * n)')} AS p75_pct
FROM ranked GROUP BY sector_name, n
"""
