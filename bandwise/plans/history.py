"""What was known, and when: band periods of each company, months closed at their deadline,
and how a month's compliance settles while late and corrected filings come in.

All of them take the current filing of a company-month as the valid one filed last (ties to
the larger filing number) and grade it by the sector's thresholds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.functions import sqltext as q
from bandwise.functions.bands import is_compliant, rule_band
from bandwise.functions.exact import ratio_pct
from bandwise.functions.validity import is_valid_counts
from bandwise.operators.enrich import DEFAULT_MONTH, as_date, attach_company_sectors, company_sectors
from bandwise.operators.filings import KEY, latest_valid_filings
from bandwise.plans.trends import month_number
from bandwise.session import fresh_dir
from bandwise.sources.sinks import replace_partition, write_table
from bandwise.sources.tables import Tables, read_tables

_THRESHOLDS = ("yellow_bp", "green_bp", "high_green_bp")
_COUNTS = ("total_headcount", "national_headcount")
# Ages, in months after the end of the month reported on, at which vintages are taken.
MAX_AGE = 12


def company_band_periods(t: Tables, out: str | None = None) -> DataFrame:
    """Each company's band history as periods of consecutive months with one band.

    A month without a filing ends a period, so periods of a company never overlap and every
    current filing lies in exactly one.  With ``out`` set the periods are written there,
    replacing an earlier build, and the stored table is returned.  Join it to other rows with
    :func:`with_band_in_force`.
    """
    rows = attach_company_sectors(latest_valid_filings(t.filings, _COUNTS), t.companies, t.sectors,
                                  sector_cols=_THRESHOLDS)
    rows = rows.select(*KEY, rule_band().alias("rule_band"), month_number().alias("n"))
    # Months of one band that follow each other keep the same distance from their rank.
    rank = F.row_number().over(Window.partitionBy("company_id", "rule_band").orderBy("n"))
    periods = (rows.withColumn("run", F.col("n") - rank)
               .groupBy("company_id", "rule_band", "run").agg(
                   F.min("snapshot_month").alias("valid_from"), F.max("snapshot_month").alias("valid_to"),
                   F.count("*").alias("months"))
               .select("company_id", "valid_from", "valid_to", "rule_band", "months"))
    return write_table(periods, out) if out else periods


def with_band_in_force(rows: DataFrame, periods: DataFrame, month: str = "snapshot_month") -> DataFrame:
    """``rows`` (with ``company_id`` and a date ``month``) with the band of the period that
    their month lies in, NULL outside every period; no row is repeated or lost."""
    of = F.trunc(F.col(month), "month")
    p = periods.select(F.col("company_id").alias("_company"), "valid_from", "valid_to", "rule_band")
    within = (F.col("company_id") == F.col("_company")) & of.between(F.col("valid_from"), F.col("valid_to"))
    return rows.join(p, within, "left").select(*[rows[c] for c in rows.columns], "rule_band")


def month_as_closed(t: Tables, month=DEFAULT_MONTH, deadline_days: int = 30) -> DataFrame:
    """Every known company's band in ``month`` by the filings received up to ``deadline_days``
    after its end, with the band of the month before by the same filings.  Companies without
    such a filing are 'missing'.  Filings that come later change nothing."""
    month = as_date(month)
    first_after = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    before = (month - dt.timedelta(days=1)).replace(day=1)
    closing = dt.datetime.combine(first_after, dt.time()) + dt.timedelta(days=deadline_days)
    received = t.filings.where(F.col("snapshot_month").isin(month, before) & is_valid_counts()
                               & (F.col("filed_at") <= F.lit(closing).cast("timestamp_ntz")))
    statement = F.struct("filed_at", "filing_id", *_COUNTS)

    def latest(of):
        return F.max(F.when(F.col("snapshot_month") == F.lit(of), statement))

    filed = received.groupBy("company_id").agg(latest(month).alias("f"), latest(before).alias("p"))
    known = company_sectors(t.companies, t.sectors, sector_cols=_THRESHOLDS)
    return known.join(filed, "company_id", "left").select(
        "company_id", F.lit(month).alias("snapshot_month"),
        F.when(F.col("f").isNull(), "missing").otherwise("filed").alias("status"),
        "f.filing_id", *[f"f.{c}" for c in _COUNTS],
        rule_band("f.national_headcount", "f.total_headcount").alias("rule_band"),
        rule_band("p.national_headcount", "p.total_headcount").alias("prev_band"))


def close_month(t: Tables, table: str, month=DEFAULT_MONTH, deadline_days: int = 30) -> DataFrame:
    """Freezes ``month`` in the table of closed months at ``table`` and returns its rows.

    Other closed months stay as they are, and closing a month again leaves one copy of it.
    """
    return replace_partition(month_as_closed(t, month, deadline_days), table, "snapshot_month",
                             as_date(month))


def compliance_vintages(t: Tables) -> DataFrame:
    """Companies and compliance rate of each month as known 1 to 12 months after its end.

    One pass over the filings: a company-month keeps its last filing of each age (at most
    twelve), each of which holds until the next one.  Only the changes that a filing makes to
    the month's counts are then added up over the ages.
    """
    filings = t.filings.where(is_valid_counts())
    age = F.greatest(month_number(F.col("filed_at")) - month_number(), F.lit(1).cast("long"))
    latest = F.max(F.struct("filed_at", "filing_id", *_COUNTS)).alias("f")
    by_age = (filings.withColumn("age", age).where(F.col("age") <= MAX_AGE)
              .groupBy(*KEY, "age").agg(latest))
    rows = attach_company_sectors(by_age, t.companies, t.sectors, sector_cols=_THRESHOLDS)
    compliant = is_compliant(rule_band("f.national_headcount", "f.total_headcount")).cast("long")
    earlier = F.lag("compliant").over(Window.partitionBy(*KEY).orderBy("age"))
    changes = (rows.select(*KEY, "age", compliant.alias("compliant")).withColumn("earlier", earlier)
               .groupBy("snapshot_month", "age").agg(
                   F.count_if(F.col("earlier").isNull()).alias("joined"),
                   F.sum(F.col("compliant") - F.coalesce("earlier", F.lit(0))).alias("turned")))
    held = F.explode(F.sequence("age", F.lit(MAX_AGE).cast("long"))).alias("age_months")
    return (changes.select("snapshot_month", held, "joined", "turned")
            .groupBy("snapshot_month", "age_months").agg(
                F.sum("joined").alias("companies"), F.sum("turned").alias("compliant"))
            .withColumn("compliance_rate_pct", ratio_pct("compliant", "companies")))


def run_company_band_periods(spark: SparkSession, path: str) -> DataFrame:
    return company_band_periods(read_tables(spark, path), fresh_dir(spark, "band-periods"))


def run_close_month(spark: SparkSession, path: str) -> DataFrame:
    return close_month(read_tables(spark, path), fresh_dir(spark, "closed-months"))


def run_compliance_vintages(spark: SparkSession, path: str) -> DataFrame:
    return compliance_vintages(read_tables(spark, path))


_POLICY = "JOIN companies c USING (company_id) JOIN sectors k ON k.sector_id = c.sector_id"
_RULE = q.rule_band("national_headcount", "total_headcount", "yellow_threshold", "green_threshold",
                    "high_green_threshold")


def _latest_sql(key: str, condition: str = "TRUE") -> str:
    return (f"(SELECT * FROM headcount_filings WHERE {q.valid_counts()} AND {condition} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY filed_at DESC, filing_id DESC) = 1)")


COMPANY_BAND_PERIODS_SQL = f"""
WITH g AS (
  SELECT company_id, snapshot_month, {_RULE} AS rule_band
  FROM {_latest_sql('company_id, snapshot_month')} {_POLICY}),
s AS (
  SELECT *, CASE WHEN lag(rule_band) OVER w = rule_band
                      AND lag(snapshot_month) OVER w = snapshot_month - INTERVAL 1 MONTH THEN 0 ELSE 1 END AS starts
  FROM g WINDOW w AS (PARTITION BY company_id ORDER BY snapshot_month)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY company_id ORDER BY snapshot_month) AS run FROM s)
SELECT company_id, min(snapshot_month) AS valid_from, max(snapshot_month) AS valid_to, any_value(rule_band) AS rule_band,
       count(*) AS months
FROM r GROUP BY company_id, run
"""

_CLOSED = "filed_at <= TIMESTAMP '2024-01-31 00:00:00'"
CLOSE_MONTH_SQL = f"""
WITH f AS {_latest_sql('company_id', f"{_CLOSED} AND snapshot_month = DATE '2023-12-01'")},
p AS (SELECT company_id, {_RULE} AS prev_band
      FROM {_latest_sql('company_id', f"{_CLOSED} AND snapshot_month = DATE '2023-11-01'")} {_POLICY})
SELECT c.company_id, DATE '2023-12-01' AS snapshot_month,
       CASE WHEN f.filing_id IS NULL THEN 'missing' ELSE 'filed' END AS status,
       f.filing_id, f.total_headcount, f.national_headcount, {_RULE} AS rule_band, p.prev_band
FROM companies c JOIN sectors k ON k.sector_id = c.sector_id
LEFT JOIN f ON f.company_id = c.company_id
LEFT JOIN p ON p.company_id = c.company_id
"""

COMPLIANCE_VINTAGES_SQL = f"""
WITH ages AS (SELECT CAST(unnest(range(1, 13)) AS BIGINT) AS age_months),
known AS (
  SELECT f.*, age_months,
         row_number() OVER (PARTITION BY company_id, snapshot_month, age_months
                            ORDER BY filed_at DESC, filing_id DESC) AS pick
  FROM headcount_filings f
  JOIN ages ON filed_at < snapshot_month + to_months(CAST(age_months + 1 AS INTEGER))
  WHERE {q.valid_counts()}),
g AS (SELECT snapshot_month, age_months, {_RULE} AS rule_band FROM known {_POLICY} WHERE pick = 1),
n AS (SELECT snapshot_month, age_months, count(*) AS companies,
             count(*) FILTER (WHERE rule_band IN ('Platinum', 'High Green', 'Green')) AS compliant
      FROM g GROUP BY 1, 2)
SELECT *, {q.ratio_pct('compliant', 'companies')} AS compliance_rate_pct FROM n
"""
