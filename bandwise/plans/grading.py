"""Grading snapshot rows by the sector rule, and auditing stored bands.

The rule band is recomputed from the counts on every run.  ``classify_band`` grades all
history by today's thresholds; ``policy_history_grading`` grades each month by those in
force then, so a new set of thresholds changes no earlier grade.  See :func:`bandwise.functions.bands.rule_band` for the rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.functions import sqltext as q
from bandwise.functions.bands import rule_band
from bandwise.functions.exact import threshold_bp
from bandwise.operators.enrich import DEFAULT_MONTH, attach_company_sectors, in_month
from bandwise.operators.policy import with_policy
from bandwise.sources.tables import Tables, read_tables

_THRESHOLDS = ("yellow_bp", "green_bp", "high_green_bp")


def classify_band(t: Tables) -> DataFrame:
    """Every snapshot row of a known company in a known sector with its rule band."""
    rows = attach_company_sectors(t.snapshots, t.companies, t.sectors, sector_cols=_THRESHOLDS)
    return rows.select("company_id", "snapshot_month", "total_headcount", "national_headcount",
                       rule_band().alias("rule_band"))


def policy_history_grading(t: Tables) -> DataFrame:
    """Every snapshot row of a known company with the threshold set its sector had in that
    month and the band under it; both NULL where the sector had none."""
    return with_policy(t.snapshots, t.companies, t.policies).select(
        "company_id", "snapshot_month", "total_headcount", "national_headcount", "policy_id",
        rule_band().alias("rule_band"))


def band_consistency(t: Tables) -> DataFrame:
    """Gradable rows whose stored label is not exactly their rule band."""
    rows = attach_company_sectors(
        t.snapshots.where(F.col("total_headcount").isNotNull()
                          & F.col("national_headcount").isNotNull()
                          & (F.col("total_headcount") > 0)),
        t.companies, t.sectors, sector_cols=_THRESHOLDS)
    rows = rows.withColumn("rule_band", rule_band())
    return (rows.where(~F.col("band").eqNullSafe(F.col("rule_band")))
            .select("company_id", "snapshot_month", "total_headcount", "national_headcount",
                    "band", "rule_band"))


def tightened_policy(sectors: DataFrame, points: float = 0.02) -> DataFrame:
    """Every sector's three thresholds raised by ``points`` (a fraction)."""
    return sectors.select(
        "sector_id", (F.col("yellow_threshold") + points).alias("yellow"),
        (F.col("green_threshold") + points).alias("green"),
        (F.col("high_green_threshold") + points).alias("high_green"))


def policy_change_impact(t: Tables, policy: DataFrame, month=DEFAULT_MONTH) -> DataFrame:
    """Regrades one month under ``policy`` (rows of sector_id, yellow, green,
    high_green as fractions; unlisted sectors keep their thresholds) and counts
    rows per sector and (old band, new band)."""
    alt = F.broadcast(policy.select(
        "sector_id", threshold_bp("yellow").alias("new_yellow_bp"),
        threshold_bp("green").alias("new_green_bp"),
        threshold_bp("high_green").alias("new_high_green_bp")))
    rows = in_month(t.snapshots, month).where(
        F.col("total_headcount").isNotNull() & F.col("national_headcount").isNotNull()
        & (F.col("total_headcount") > 0))
    rows = attach_company_sectors(rows, t.companies, t.sectors, ("sector_id",),
                                  ("sector_name",) + _THRESHOLDS)
    rows = rows.join(alt, "sector_id", "left")
    new_band = rule_band(yellow_bp=F.coalesce("new_yellow_bp", "yellow_bp"),
                         green_bp=F.coalesce("new_green_bp", "green_bp"),
                         high_green_bp=F.coalesce("new_high_green_bp", "high_green_bp"))
    return (rows.groupBy("sector_name", rule_band().alias("old_band"), new_band.alias("new_band"))
            .agg(F.count("*").alias("num_rows")))


def run_classify_band(spark: SparkSession, path: str) -> DataFrame:
    return classify_band(read_tables(spark, path))


def run_policy_history_grading(spark: SparkSession, path: str) -> DataFrame:
    return policy_history_grading(read_tables(spark, path))


def run_band_consistency(spark: SparkSession, path: str) -> DataFrame:
    return band_consistency(read_tables(spark, path))


def run_policy_change_impact(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return policy_change_impact(t, tightened_policy(t.sectors))


_WIDE = """FROM monthly_snapshots s
JOIN companies c ON c.company_id = s.company_id
JOIN sectors k ON k.sector_id = c.sector_id"""
_RULE = q.rule_band("s.national_headcount", "s.total_headcount", "k.yellow_threshold",
                    "k.green_threshold", "k.high_green_threshold")

CLASSIFY_BAND_SQL = f"""
SELECT s.company_id, s.snapshot_month, s.total_headcount, s.national_headcount, {_RULE} AS rule_band
{_WIDE}
"""

POLICY_HISTORY_GRADING_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS rn FROM monthly_snapshots),
choice AS (
  SELECT s.*, p.policy_id, p.yellow_threshold, p.green_threshold, p.high_green_threshold,
         row_number() OVER (PARTITION BY s.rn ORDER BY p.effective_from DESC NULLS LAST, p.policy_id DESC) AS pick
  FROM numbered s
  JOIN companies c ON c.company_id = s.company_id
  LEFT JOIN sector_policies p ON p.sector_id = c.sector_id
       AND date_trunc('month', p.effective_from) <= date_trunc('month', s.snapshot_month)
       AND (p.effective_to IS NULL OR date_trunc('month', p.effective_to) >= date_trunc('month', s.snapshot_month))
  WHERE c.sector_id IN (SELECT sector_id FROM sector_policies))
SELECT company_id, snapshot_month, total_headcount, national_headcount, policy_id,
       CASE WHEN policy_id IS NOT NULL THEN {q.rule_band("national_headcount", "total_headcount", "yellow_threshold",
                                                         "green_threshold", "high_green_threshold")} END AS rule_band
FROM choice WHERE pick = 1
"""

BAND_CONSISTENCY_SQL = f"""
SELECT * FROM (
  SELECT s.company_id, s.snapshot_month, s.total_headcount, s.national_headcount, s.band,
         {_RULE} AS rule_band
  {_WIDE}
  WHERE s.total_headcount IS NOT NULL AND s.national_headcount IS NOT NULL AND s.total_headcount > 0)
WHERE band IS DISTINCT FROM rule_band
"""

POLICY_CHANGE_IMPACT_SQL = f"""
SELECT k.sector_name, {_RULE} AS old_band,
       {q.rule_band("s.national_headcount", "s.total_headcount", "(k.yellow_threshold + 0.02)",
                    "(k.green_threshold + 0.02)", "(k.high_green_threshold + 0.02)")} AS new_band,
       count(*) AS num_rows
{_WIDE}
WHERE s.snapshot_month = DATE '2023-12-01' AND s.total_headcount IS NOT NULL
  AND s.national_headcount IS NOT NULL AND s.total_headcount > 0
GROUP BY 1, 2, 3
"""
