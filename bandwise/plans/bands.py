"""How stored bands are distributed: per month, per sector, and as a share
histogram.  Labels are grouped as exact text, so NULL, unknown and mis-cased
labels show up as their own groups.

Percent-of-group denominators come from a window over the already grouped
rows (a handful per group), never over the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.functions import sqltext as q
from bandwise.functions.bands import band_rank, is_compliant
from bandwise.functions.exact import bp_pct, ratio_pct, share_bp
from bandwise.operators.enrich import (DEFAULT_MONTH, attach_company_sectors, in_month,
                                       in_span)
from bandwise.sources.tables import Tables, read_tables


def company_bands(t: Tables, month=DEFAULT_MONTH) -> DataFrame:
    """Each company's national share and stored band in one month, best band first."""
    rows = attach_company_sectors(in_month(t.snapshots, month), t.companies, t.sectors,
                                  ("company_name", "city"), ("sector_name",))
    return (rows.select("company_id", "company_name", "city", "sector_name",
                        bp_pct(share_bp()).alias("national_pct"), "band")
            .orderBy(F.asc_nulls_last(band_rank("band")), "company_id"))


def _with_share_of(grouped: DataFrame, count: str, partition, name: str) -> DataFrame:
    window = Window.partitionBy(*partition)
    return grouped.withColumn(name, ratio_pct(count, F.sum(count).over(window)))


def band_distribution(t: Tables, month=DEFAULT_MONTH) -> DataFrame:
    """Snapshot rows of one month per stored band and their percent of the month."""
    grouped = (in_month(t.snapshots, month).groupBy("band")
               .agg(F.count("*").alias("num_companies")))
    return (_with_share_of(grouped, "num_companies", [], "pct_of_total")
            .orderBy(F.asc_nulls_last(band_rank("band")), "band"))


def band_distribution_history(t: Tables, start=None, end=None) -> DataFrame:
    """Stored band counts and percents for every month of a span."""
    grouped = (in_span(t.snapshots, start, end).groupBy("snapshot_month", "band")
               .agg(F.count("*").alias("num_rows")))
    return _with_share_of(grouped, "num_rows", ["snapshot_month"], "pct_of_month")


def compliance_summary(t: Tables, month=DEFAULT_MONTH) -> DataFrame:
    """Compliant (Green or better, exact labels) and non-compliant rows of one
    month with their percent of the month."""
    status = (F.when(is_compliant("band"), F.lit("Compliant"))
              .otherwise(F.lit("Non-Compliant")).alias("compliance_status"))
    grouped = in_month(t.snapshots, month).groupBy(status).agg(F.count("*").alias("num_companies"))
    return _with_share_of(grouped, "num_companies", [], "pct")


def sector_band_matrix(t: Tables, month=DEFAULT_MONTH) -> DataFrame:
    """Rows per sector and stored band in one month, with their percent of the sector."""
    rows = attach_company_sectors(in_month(t.snapshots, month), t.companies, t.sectors,
                                  sector_cols=("sector_name",))
    grouped = rows.groupBy("sector_name", "band").agg(F.count("*").alias("num_rows"))
    return _with_share_of(grouped, "num_rows", ["sector_name"], "pct_of_sector")


def share_histogram(t: Tables, month=DEFAULT_MONTH) -> DataFrame:
    """Rows of one month per five-point bucket of national share."""
    rows = in_month(t.snapshots, month).select(share_bp().alias("share_bp")).where(
        F.col("share_bp").isNotNull())
    bucket = (F.floor(F.col("share_bp") / 500) * 5).cast("long").alias("bucket_start_pct")
    return rows.groupBy(bucket).agg(F.count("*").alias("num_rows")).orderBy("bucket_start_pct")


def run_company_bands(spark: SparkSession, path: str) -> DataFrame:
    return company_bands(read_tables(spark, path))


def run_band_distribution(spark: SparkSession, path: str) -> DataFrame:
    return band_distribution(read_tables(spark, path))


def run_band_distribution_history(spark: SparkSession, path: str) -> DataFrame:
    return band_distribution_history(read_tables(spark, path))


def run_compliance_summary(spark: SparkSession, path: str) -> DataFrame:
    return compliance_summary(read_tables(spark, path))


def run_sector_band_matrix(spark: SparkSession, path: str) -> DataFrame:
    return sector_band_matrix(read_tables(spark, path))


def run_share_histogram(spark: SparkSession, path: str) -> DataFrame:
    return share_histogram(read_tables(spark, path))


_WIDE = """FROM monthly_snapshots s
JOIN companies c ON c.company_id = s.company_id
JOIN sectors k ON k.sector_id = c.sector_id"""
_SHARE = q.share_bp("s.national_headcount", "s.total_headcount")

COMPANY_BANDS_SQL = f"""
SELECT s.company_id, c.company_name, c.city, k.sector_name, {q.bp_pct(_SHARE)} AS national_pct, s.band
{_WIDE}
WHERE s.snapshot_month = DATE '2023-12-01'
"""

BAND_DISTRIBUTION_SQL = f"""
SELECT band, num_companies, {q.ratio_pct('num_companies', 'month_rows')} AS pct_of_total
FROM (SELECT band, count(*) AS num_companies, sum(count(*)) OVER () AS month_rows
      FROM monthly_snapshots WHERE snapshot_month = DATE '2023-12-01' GROUP BY band)
"""

BAND_DISTRIBUTION_HISTORY_SQL = f"""
SELECT snapshot_month, band, num_rows, {q.ratio_pct('num_rows', 'month_rows')} AS pct_of_month
FROM (SELECT snapshot_month, band, count(*) AS num_rows,
             sum(count(*)) OVER (PARTITION BY snapshot_month) AS month_rows
      FROM monthly_snapshots GROUP BY snapshot_month, band)
"""

COMPLIANCE_SUMMARY_SQL = f"""
SELECT compliance_status, num_companies, {q.ratio_pct('num_companies', 'month_rows')} AS pct
FROM (SELECT CASE WHEN band IN ('Platinum', 'High Green', 'Green') THEN 'Compliant'
                  ELSE 'Non-Compliant' END AS compliance_status,
             count(*) AS num_companies, sum(count(*)) OVER () AS month_rows
      FROM monthly_snapshots WHERE snapshot_month = DATE '2023-12-01' GROUP BY 1)
"""

SECTOR_BAND_MATRIX_SQL = f"""
SELECT sector_name, band, num_rows, {q.ratio_pct('num_rows', 'sector_rows')} AS pct_of_sector
FROM (SELECT k.sector_name, s.band, count(*) AS num_rows,
             sum(count(*)) OVER (PARTITION BY k.sector_name) AS sector_rows
      {_WIDE}
      WHERE s.snapshot_month = DATE '2023-12-01' GROUP BY k.sector_name, s.band)
"""

SHARE_HISTOGRAM_SQL = f"""
SELECT CAST(5 * floor(share_bp / 500.0) AS BIGINT) AS bucket_start_pct, count(*) AS num_rows
FROM (SELECT {_SHARE} AS share_bp FROM monthly_snapshots s WHERE s.snapshot_month = DATE '2023-12-01')
WHERE share_bp IS NOT NULL
GROUP BY 1
"""
