"""Compliance gaps: hires owed by companies below Green, and share falls that
put a company near a lower band.

Gap arithmetic is exact on integers (see :mod:`bandwise.functions.exact`).
Two notions of the gap exist: *replacements* keep the total fixed, so each
national hire replaces someone (``hire_gap``); *additions* grow the staff by
each hire (``hire_gap_with_growth``).  48 nationals of 758 staff at a 10 percent
Green bound owe 28 replacements or 31 additions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.functions import sqltext as q
from bandwise.functions.bands import BELOW_GREEN_BANDS
from bandwise.functions.exact import (addition_gap, bp_pct, change_pp, national_needed,
                                      replacement_gap, share_bp)
from bandwise.operators.enrich import (DEFAULT_MONTH, DEFAULT_PREV, as_date,
                                       attach_company_sectors, in_month, in_span)
from bandwise.sources.tables import Tables, read_tables


def _below_green(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("band").isin(BELOW_GREEN_BANDS))


def hire_gap(t: Tables, month=DEFAULT_MONTH) -> DataFrame:
    """Yellow and Red rows of a month with the national staff needed for Green
    at the current total and the replacements that takes, largest gap first.
    Both are NULL if a count is missing."""
    rows = _below_green(attach_company_sectors(
        in_month(t.snapshots, month), t.companies, t.sectors, ("company_name", "city"),
        ("sector_name", "green_bp")))
    return (rows.select(
        "company_id", "company_name", "city", "sector_name", "total_headcount",
        "national_headcount", bp_pct(share_bp()).alias("current_pct"),
        (F.col("green_bp") / 100).cast("double").alias("green_pct"), "band",
        F.when(F.col("national_headcount").isNotNull(),
               national_needed("total_headcount", "green_bp")).alias("national_needed"),
        replacement_gap("total_headcount", "national_headcount", "green_bp").alias("hire_gap"))
        .orderBy(F.desc_nulls_last("hire_gap"), "company_id"))


def hire_gap_with_growth(t: Tables, month=DEFAULT_MONTH) -> DataFrame:
    """Yellow and Red rows of a month with both gap notions: replacements at a
    fixed total and additions that grow the staff."""
    rows = _below_green(attach_company_sectors(
        in_month(t.snapshots, month), t.companies, t.sectors,
        sector_cols=("sector_name", "green_bp")))
    rows = rows.where(F.col("total_headcount").isNotNull() & F.col("national_headcount").isNotNull()
                      & (F.col("total_headcount") > 0))
    return rows.select(
        "company_id", "snapshot_month", "sector_name", "total_headcount", "national_headcount",
        "band",
        replacement_gap("total_headcount", "national_headcount", "green_bp").alias("replacements"),
        addition_gap("total_headcount", "national_headcount", "green_bp").alias("additions"))


def _gap_rows(t: Tables, rows: DataFrame, company_cols=()) -> DataFrame:
    rows = _below_green(attach_company_sectors(rows, t.companies, t.sectors, company_cols,
                                               ("sector_name", "green_bp")))
    return (rows.withColumn("needed", national_needed("total_headcount", "green_bp"))
            .withColumn("gap", replacement_gap("total_headcount", "national_headcount", "green_bp")))


def hire_gap_by_sector(t: Tables, month=DEFAULT_MONTH) -> DataFrame:
    """Per sector in one month: Yellow or Red rows, national staff they need
    for Green and the total replacement gap."""
    return (_gap_rows(t, in_month(t.snapshots, month))
            .groupBy("sector_name").agg(
                F.count("*").alias("below_green_rows"),
                F.sum("needed").alias("total_needed"),
                F.sum("gap").alias("total_hire_gap")))


def hire_gap_trend(t: Tables, start=None, end=None) -> DataFrame:
    """Per sector and month of a span: Yellow or Red rows and their total
    replacement gap."""
    return (_gap_rows(t, in_span(t.snapshots, start, end))
            .groupBy("snapshot_month", "sector_name").agg(
                F.count("*").alias("below_green_rows"),
                F.coalesce(F.sum("gap"), F.lit(0).cast("long")).alias("total_hire_gap")))


def top_hire_gap_per_sector(t: Tables, month=DEFAULT_MONTH, k: int = 3) -> DataFrame:
    """The ``k`` largest replacement gaps of each sector in one month.

    The row-number filter lets Spark keep only ``k`` rows per sector in each
    task before the shuffle, so a large sector never reaches one task whole.
    """
    rows = _gap_rows(t, in_month(t.snapshots, month).where(
        F.col("total_headcount").isNotNull() & F.col("national_headcount").isNotNull()),
        ("company_name",))
    order = Window.partitionBy("sector_name").orderBy(
        F.desc("gap"), F.asc("company_id"), F.asc("national_headcount"))
    return (rows.withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= k)
            .select("sector_name", F.col("position").cast("int").alias("position"), "company_id",
                    "company_name", "total_headcount", "national_headcount",
                    F.col("gap").alias("hire_gap")))


def _risk_flag(band: str, share: str, yellow: str):
    margin = F.col(share) - F.col(yellow)
    return (F.when((F.col(band) == "Green") & (margin < 200), F.lit("At risk: near Yellow"))
            .when((F.col(band) == "Yellow") & (margin < 100), F.lit("At risk: near Red"))
            .otherwise(F.lit("Stable")))


def downgrade_risk(t: Tables, month=DEFAULT_MONTH, prev=DEFAULT_PREV) -> DataFrame:
    """Companies whose share fell from ``prev`` to ``month``, flagged when the
    new share sits within 2 points (Green) or 1 point (Yellow) of the Yellow
    bound.  Every pair of rows of the two months counts; biggest fall first."""
    curr = attach_company_sectors(in_month(t.snapshots, month), t.companies, t.sectors,
                                  ("company_name", "city"), ("yellow_bp",))
    curr = curr.select("company_id", "company_name", "city", "band", "yellow_bp",
                       share_bp().alias("curr_bp"))
    before = in_month(t.snapshots, prev).select("company_id", share_bp().alias("prev_bp"))
    pairs = curr.join(before, "company_id").where(F.col("curr_bp") < F.col("prev_bp"))
    return (pairs.select(
        "company_id", "company_name", "city", bp_pct("prev_bp").alias("prev_pct"),
        bp_pct("curr_bp").alias("curr_pct"), change_pp("curr_bp", "prev_bp").alias("change_pp"),
        "band", _risk_flag("band", "curr_bp", "yellow_bp").alias("risk_flag"))
        .orderBy("change_pp", "company_id"))


def downgrade_risk_history(t: Tables, start=None, end=None) -> DataFrame:
    """:func:`downgrade_risk` for every first-of-month ``m`` of a span against
    the calendar month before it, as one equi-join on company and month."""
    first = t.snapshots.where(F.dayofmonth("snapshot_month") == 1)
    curr = attach_company_sectors(in_span(first, start, end), t.companies, t.sectors,
                                  sector_cols=("yellow_bp",))
    curr = curr.select("company_id", "snapshot_month", "band", "yellow_bp",
                       share_bp().alias("curr_bp"))
    shifted = lambda d: None if d is None else F.add_months(F.lit(as_date(d)), -1)
    before = first
    if start is not None:
        before = before.where(F.col("snapshot_month") >= shifted(start))
    if end is not None:
        before = before.where(F.col("snapshot_month") <= shifted(end))
    before = before.select("company_id", F.add_months("snapshot_month", 1).alias("snapshot_month"),
                           share_bp().alias("prev_bp"))
    pairs = curr.join(before, ["company_id", "snapshot_month"]).where(F.col("curr_bp") < F.col("prev_bp"))
    return pairs.select(
        "snapshot_month", "company_id", bp_pct("prev_bp").alias("prev_pct"),
        bp_pct("curr_bp").alias("curr_pct"), change_pp("curr_bp", "prev_bp").alias("change_pp"),
        "band", _risk_flag("band", "curr_bp", "yellow_bp").alias("risk_flag"))


def run_hire_gap(spark: SparkSession, path: str) -> DataFrame:
    return hire_gap(read_tables(spark, path))


def run_hire_gap_with_growth(spark: SparkSession, path: str) -> DataFrame:
    return hire_gap_with_growth(read_tables(spark, path))


def run_hire_gap_by_sector(spark: SparkSession, path: str) -> DataFrame:
    return hire_gap_by_sector(read_tables(spark, path))


def run_hire_gap_trend(spark: SparkSession, path: str) -> DataFrame:
    return hire_gap_trend(read_tables(spark, path))


def run_top_hire_gap_per_sector(spark: SparkSession, path: str) -> DataFrame:
    return top_hire_gap_per_sector(read_tables(spark, path))


def run_downgrade_risk(spark: SparkSession, path: str) -> DataFrame:
    return downgrade_risk(read_tables(spark, path))


def run_downgrade_risk_history(spark: SparkSession, path: str) -> DataFrame:
    return downgrade_risk_history(read_tables(spark, path))


_WIDE = """FROM monthly_snapshots s
JOIN companies c ON c.company_id = s.company_id
JOIN sectors k ON k.sector_id = c.sector_id"""
_SHARE = q.share_bp("s.national_headcount", "s.total_headcount")
_GREEN = q.threshold_bp("k.green_threshold")
_NEEDED = q.ceil_div(f"s.total_headcount * {_GREEN}", "10000")
_GAP = (f"(CASE WHEN s.total_headcount IS NOT NULL AND s.national_headcount IS NOT NULL "
        f"THEN greatest(0, {_NEEDED} - s.national_headcount) END)")

HIRE_GAP_SQL = f"""
SELECT s.company_id, c.company_name, c.city, k.sector_name, s.total_headcount,
       s.national_headcount, {q.bp_pct(_SHARE)} AS current_pct,
       CAST({_GREEN} AS DOUBLE) / 100 AS green_pct, s.band,
       CASE WHEN s.national_headcount IS NOT NULL THEN CAST({_NEEDED} AS BIGINT) END AS national_needed, CAST({_GAP} AS BIGINT) AS hire_gap
{_WIDE}
WHERE s.snapshot_month = DATE '2023-12-01' AND s.band IN ('Yellow', 'Red')
"""

HIRE_GAP_WITH_GROWTH_SQL = f"""
SELECT s.company_id, s.snapshot_month, k.sector_name, s.total_headcount, s.national_headcount,
       s.band, CAST({_GAP} AS BIGINT) AS replacements,
       CAST(CASE WHEN {_GREEN} * s.total_headcount - 10000 * s.national_headcount <= 0 THEN 0
            ELSE {q.ceil_div(f"({_GREEN} * s.total_headcount - 10000 * s.national_headcount)", f"(10000 - {_GREEN})")}
            END AS BIGINT) AS additions
{_WIDE}
WHERE s.snapshot_month = DATE '2023-12-01' AND s.band IN ('Yellow', 'Red')
  AND s.total_headcount IS NOT NULL AND s.national_headcount IS NOT NULL AND s.total_headcount > 0
"""

HIRE_GAP_BY_SECTOR_SQL = f"""
SELECT k.sector_name, count(*) AS below_green_rows,
       CAST(sum({_NEEDED}) AS BIGINT) AS total_needed, CAST(sum({_GAP}) AS BIGINT) AS total_hire_gap
{_WIDE}
WHERE s.snapshot_month = DATE '2023-12-01' AND s.band IN ('Yellow', 'Red')
GROUP BY k.sector_name
"""

HIRE_GAP_TREND_SQL = f"""
SELECT s.snapshot_month, k.sector_name, count(*) AS below_green_rows,
       CAST(coalesce(sum({_GAP}), 0) AS BIGINT) AS total_hire_gap
{_WIDE}
WHERE s.band IN ('Yellow', 'Red')
GROUP BY s.snapshot_month, k.sector_name
"""

TOP_HIRE_GAP_PER_SECTOR_SQL = f"""
SELECT sector_name, position, company_id, company_name, total_headcount, national_headcount, hire_gap
FROM (SELECT k.sector_name, s.company_id, c.company_name, s.total_headcount, s.national_headcount,
             CAST({_GAP} AS BIGINT) AS hire_gap,
             CAST(row_number() OVER (PARTITION BY k.sector_name
                  ORDER BY {_GAP} DESC, s.company_id, s.national_headcount) AS INTEGER) AS position
      {_WIDE}
      WHERE s.snapshot_month = DATE '2023-12-01' AND s.band IN ('Yellow', 'Red')
        AND s.total_headcount IS NOT NULL AND s.national_headcount IS NOT NULL)
WHERE position <= 3
"""

_RISK = """CASE WHEN band = 'Green' AND curr_bp - yellow_bp < 200 THEN 'At risk: near Yellow'
            WHEN band = 'Yellow' AND curr_bp - yellow_bp < 100 THEN 'At risk: near Red'
            ELSE 'Stable' END"""

DOWNGRADE_RISK_SQL = f"""
WITH curr AS (
  SELECT s.company_id, c.company_name, c.city, s.band, {q.threshold_bp('k.yellow_threshold')} AS yellow_bp,
         {_SHARE} AS curr_bp
  {_WIDE}
  WHERE s.snapshot_month = DATE '2023-12-01'),
prev AS (
  SELECT s.company_id, {_SHARE} AS prev_bp FROM monthly_snapshots s
  WHERE s.snapshot_month = DATE '2023-11-01')
SELECT curr.company_id, company_name, city, {q.bp_pct('prev_bp')} AS prev_pct,
       {q.bp_pct('curr_bp')} AS curr_pct, CAST(curr_bp - prev_bp AS DOUBLE) / 100 AS change_pp,
       band, {_RISK} AS risk_flag
FROM curr JOIN prev ON prev.company_id = curr.company_id
WHERE curr_bp < prev_bp
"""

DOWNGRADE_RISK_HISTORY_SQL = f"""
WITH curr AS (
  SELECT s.company_id, s.snapshot_month, s.band, {q.threshold_bp('k.yellow_threshold')} AS yellow_bp,
         {_SHARE} AS curr_bp
  {_WIDE}
  WHERE day(s.snapshot_month) = 1),
prev AS (
  SELECT s.company_id, s.snapshot_month, {_SHARE} AS prev_bp FROM monthly_snapshots s
  WHERE day(s.snapshot_month) = 1)
SELECT curr.snapshot_month, curr.company_id, {q.bp_pct('prev_bp')} AS prev_pct,
       {q.bp_pct('curr_bp')} AS curr_pct, CAST(curr_bp - prev_bp AS DOUBLE) / 100 AS change_pp,
       band, {_RISK} AS risk_flag
FROM curr JOIN prev ON prev.company_id = curr.company_id
 AND prev.snapshot_month = CAST(curr.snapshot_month - INTERVAL 1 MONTH AS DATE)
WHERE curr_bp < prev_bp
"""
