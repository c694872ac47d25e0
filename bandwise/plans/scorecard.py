"""One row per company summarizing its compliance history.

Built from per-company aggregates that are each reduced to one row per
company before they meet, so the joins that combine them are on company id
alone and carry no more rows than there are companies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.functions import sqltext as q
from bandwise.functions.bands import BELOW_GREEN_BANDS, is_compliant, rule_band
from bandwise.functions.exact import ratio_pct, replacement_gap
from bandwise.functions.validity import is_first_of_month
from bandwise.operators.enrich import attach_company_sectors, company_sectors
from bandwise.plans.trends import company_month_statement, noncompliant_streaks
from bandwise.sources.tables import Tables, read_tables

_THRESHOLDS = ("yellow_bp", "green_bp", "high_green_bp")


def company_scorecard(t: Tables) -> DataFrame:
    """Per company of a known sector with snapshot rows: rows and the percent
    with a compliant stored band, first-of-month months reported, the latest
    reported month's rule band and replacement hire gap (0 when Green or
    better), and the longest run of consecutive
    non-compliant months (0 when none)."""
    history = t.snapshots.groupBy("company_id").agg(
        F.count("*").alias("observations"),
        F.count_if(is_compliant("band")).alias("compliant_rows"),
        F.count_distinct(F.when(is_first_of_month(), F.col("snapshot_month"))).alias("months_reported"))
    history = attach_company_sectors(history, t.companies, t.sectors, ("company_name",), ("sector_name",))
    latest = (company_month_statement(t.snapshots).groupBy("company_id")
              .agg(F.max(F.struct("snapshot_month", "total", "national")).alias("l"))
              .select("company_id", F.col("l.snapshot_month").alias("latest_month"),
                      F.col("l.total").alias("total_headcount"),
                      F.col("l.national").alias("national_headcount"))
              .join(company_sectors(t.companies, t.sectors, sector_cols=_THRESHOLDS), "company_id")
              .withColumn("latest_rule_band", rule_band()))
    latest = latest.select(
        "company_id", "latest_month", "latest_rule_band",
        F.when(F.col("latest_rule_band").isin(BELOW_GREEN_BANDS),
               replacement_gap("total_headcount", "national_headcount", "green_bp"))
        .when(F.col("latest_rule_band").isNotNull(), F.lit(0).cast("long")).alias("latest_hire_gap"))
    streaks = noncompliant_streaks(t).select("company_id", "longest_run")
    return (history.join(latest, "company_id", "left").join(streaks, "company_id", "left")
            .select("company_id", "company_name", "sector_name", "observations",
                    ratio_pct("compliant_rows", "observations").alias("compliance_rate_pct"),
                    "months_reported", "latest_month", "latest_rule_band", "latest_hire_gap",
                    F.coalesce("longest_run", F.lit(0).cast("long")).alias("longest_noncompliant_run")))


def run_company_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return company_scorecard(read_tables(spark, path))


_RULE = q.rule_band("l.national", "l.total", "k.yellow_threshold", "k.green_threshold",
                    "k.high_green_threshold")
_NEEDED = q.ceil_div(f"l.total * {q.threshold_bp('k.green_threshold')}", "10000")

COMPANY_SCORECARD_SQL = f"""
WITH wide AS (
  SELECT s.*, c.company_name, k.sector_name FROM monthly_snapshots s
  JOIN companies c ON c.company_id = s.company_id JOIN sectors k ON k.sector_id = c.sector_id),
history AS (
  SELECT company_id, company_name, sector_name, count(*) AS observations,
         count(*) FILTER (WHERE band IN ('Platinum', 'High Green', 'Green')) AS compliant_rows,
         count(DISTINCT CASE WHEN day(snapshot_month) = 1 THEN snapshot_month END) AS months_reported
  FROM wide GROUP BY 1, 2, 3),
stated AS (
  SELECT company_id, snapshot_month, total_headcount AS total, national_headcount AS national
  FROM monthly_snapshots
  WHERE day(snapshot_month) = 1 AND total_headcount IS NOT NULL AND national_headcount IS NOT NULL),
latest AS (
  SELECT l.company_id, l.snapshot_month AS latest_month, {_RULE} AS latest_rule_band,
         CASE WHEN {_RULE} IN ('Yellow', 'Red') THEN greatest(0, {_NEEDED} - l.national)
              WHEN {_RULE} IS NOT NULL THEN 0 END AS latest_hire_gap
  FROM (SELECT *, row_number() OVER (PARTITION BY company_id
                                           ORDER BY snapshot_month DESC, total DESC, national DESC) AS pos
        FROM stated) l
  JOIN companies c ON c.company_id = l.company_id JOIN sectors k ON k.sector_id = c.sector_id
  WHERE l.pos = 1),
bad AS (
  SELECT DISTINCT company_id, year(snapshot_month) * 12 + month(snapshot_month) AS n
  FROM monthly_snapshots
  WHERE day(snapshot_month) = 1 AND (band IS NULL OR band NOT IN ('Platinum', 'High Green', 'Green'))),
runs AS (
  SELECT company_id, count(*) AS len
  FROM (SELECT company_id, n - row_number() OVER (PARTITION BY company_id ORDER BY n) AS run FROM bad)
  GROUP BY company_id, run),
streaks AS (SELECT company_id, max(len) AS longest FROM runs GROUP BY company_id)
SELECT h.company_id, h.company_name, h.sector_name, h.observations,
       {q.ratio_pct('h.compliant_rows', 'h.observations')} AS compliance_rate_pct, h.months_reported,
       l.latest_month, l.latest_rule_band, CAST(l.latest_hire_gap AS BIGINT) AS latest_hire_gap,
       coalesce(s.longest, 0) AS longest_noncompliant_run
FROM history h LEFT JOIN latest l ON l.company_id = h.company_id
LEFT JOIN streaks s ON s.company_id = h.company_id
"""
