"""Jobs on the filing feed: merging it into the snapshot table, rejected
filings, refiling audits, late first filings, daily intake and companies that
file an outsized share of all deliveries.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.functions import sqltext as q
from bandwise.functions.bands import COMPLIANT_BANDS, band_rank, rule_band
from bandwise.functions.exact import ratio_pct
from bandwise.functions.validity import is_valid_counts, rejection_reason
from bandwise.operators.enrich import attach_company_sectors
from bandwise.operators.filings import (FILED, KEY, current_rows, distinct_filings,
                                        latest_valid_filings)
from bandwise.session import fresh_dir
from bandwise.sources.sinks import write_table
from bandwise.sources.tables import Tables, read_tables

MERGED_COLUMNS = [*KEY, *FILED, "source", "filing_id", "filed_at"]
_THRESHOLDS = ("yellow_bp", "green_bp", "high_green_bp")


def filing_rejections(t: Tables) -> DataFrame:
    """Each distinct filing that fails a validity rule, with the first rule failed.

    Repeated deliveries are identical, so only the few that fail are shuffled."""
    return distinct_filings(
        t.filings.select("filing_id", "company_id", "snapshot_month", rejection_reason().alias("reason"))
        .where(F.col("reason").isNotNull()))


def merge_filings_into_snapshots(t: Tables, out: str) -> DataFrame:
    """Upserts the filing feed into the snapshot table and writes the result.

    The merged table goes to ``out/snapshots`` partitioned by month, and the
    rejected filings with their reason to ``out/quarantine``.  The merge keeps
    the latest valid filing per key whatever the arrival order, so merging the
    same filings again changes nothing.  Returns the written table.
    """
    write_table(filing_rejections(t), f"{out}/quarantine")
    merged = current_rows(t.snapshots, t.filings).select(*MERGED_COLUMNS)
    return write_table(merged, f"{out}/snapshots", partition_by="snapshot_month",
                       cluster_by=("company_id",))


def current_compliance_summary(t: Tables) -> DataFrame:
    """After the merge, valid rows per month and whether their rule band is
    compliant."""
    rows = current_rows(t.snapshots, t.filings).where(is_valid_counts())
    rows = attach_company_sectors(rows, t.companies, t.sectors, sector_cols=_THRESHOLDS)
    compliant = rule_band().isin(COMPLIANT_BANDS).alias("compliant")
    return rows.groupBy("snapshot_month", compliant).agg(F.count("*").alias("num_rows"))


def correction_band_changes(t: Tables) -> DataFrame:
    """Valid loaded rows whose rule band differs from that of the key's
    current filing."""
    latest = latest_valid_filings(t.filings).select(
        *KEY, "filing_id", F.col("total_headcount").alias("f_total"),
        F.col("national_headcount").alias("f_national"))
    loaded = t.snapshots.where(is_valid_counts()).select(*KEY, "total_headcount", "national_headcount")
    pairs = attach_company_sectors(loaded.join(latest, KEY), t.companies, t.sectors,
                                   sector_cols=_THRESHOLDS)
    pairs = pairs.select(*KEY, "filing_id", rule_band().alias("loaded_band"),
                         rule_band("f_national", "f_total").alias("filed_band"))
    return pairs.where(F.col("loaded_band") != F.col("filed_band"))


def filing_revisions(t: Tables) -> DataFrame:
    """Per company-month: distinct filings and the count changes from the
    first filing to the last."""
    rows = distinct_filings(t.filings).where(
        F.col("company_id").isNotNull() & F.col("snapshot_month").isNotNull())
    first = F.min(F.struct("filed_at", "filing_id", "total_headcount", "national_headcount"))
    last = F.max(F.struct("filed_at", "filing_id", "total_headcount", "national_headcount"))
    per_key = rows.groupBy(*KEY).agg(F.count("*").alias("filings"), first.alias("f"), last.alias("l"))
    return per_key.select(
        *KEY, "filings", F.col("f.filed_at").alias("first_filed_at"),
        F.col("l.filed_at").alias("last_filed_at"),
        (F.col("l.total_headcount") - F.col("f.total_headcount")).alias("total_change"),
        (F.col("l.national_headcount") - F.col("f.national_headcount")).alias("national_change"))


def _first_filings(t: Tables, deadline_days: int) -> DataFrame:
    """When each company-month was first filed and when it was due."""
    firsts = (t.filings.where(F.col("company_id").isNotNull() & F.col("snapshot_month").isNotNull())
              .groupBy(*KEY).agg(F.min("filed_at").alias("first_filed_at")))
    due_date = F.date_add(F.add_months(F.trunc("snapshot_month", "month"), 1), deadline_days)
    return firsts.withColumn("due_date", due_date).withColumn(
        "due_at", F.col("due_date").cast("timestamp_ntz"))


def late_filings(t: Tables, deadline_days: int = 30) -> DataFrame:
    """Company-months first filed after the deadline: ``deadline_days`` after
    the end of the month."""
    return (_first_filings(t, deadline_days).where(F.col("first_filed_at") > F.col("due_at"))
            .select(*KEY, "first_filed_at", "due_at",
                    F.datediff(F.to_date("first_filed_at"), "due_date").cast("long").alias("days_late")))


def intake_counts(filings: DataFrame) -> DataFrame:
    """Deliveries, distinct filings, repeats and companies per filing day and channel.

    Deliveries of one filing id are identical copies, so they are first
    reduced to one row per filing (a combinable aggregate that also collapses
    bulk resends); filings and companies are then counted on those rows."""
    per_filing = (filings.groupBy(F.to_date("filed_at").alias("filed_date"), "channel", "filing_id",
                                  "company_id")
                  .agg(F.count("*").alias("n")))
    return (per_filing.groupBy("filed_date", "channel").agg(
        F.sum("n").alias("deliveries"), F.count("*").alias("filings"),
        F.count_distinct("company_id").alias("companies"))
        .select("filed_date", "channel", "deliveries", "filings",
                (F.col("deliveries") - F.col("filings")).alias("repeated_deliveries"), "companies"))


def filing_intake_by_day(t: Tables) -> DataFrame:
    """Daily filing intake per channel."""
    return intake_counts(t.filings)


def approx_frequent_filers(t: Tables, phi: float = 0.01) -> DataFrame:
    """Companies with more than ``phi`` of all deliveries.

    Counts per company are exact (map-side combined, so the largest sender is
    summed in parts), which meets the error bound of a heavy-hitters sketch
    with none of its error; the total is a scalar subquery, not a driver round trip.
    """
    n = t.filings.agg(F.count("*")).scalar()
    counts = (t.filings.where(F.col("company_id").isNotNull())
              .groupBy("company_id").agg(F.count("*").alias("approx_rows")))
    bound = F.lit(Decimal(str(phi))) * n
    return counts.where(F.col("approx_rows").cast("decimal(38,0)") > bound)


def filing_channel_quality(t: Tables) -> DataFrame:
    """Per filing month and channel: distinct filings, those failing a
    validity rule and their percent, and repeated deliveries, to see which
    intake path brings bad data."""
    month = F.trunc(F.to_date("filed_at"), "month").alias("filed_month")
    per_filing = (t.filings.where(F.col("filed_at").isNotNull() & F.col("channel").isNotNull())
                  .groupBy("filing_id", month, "channel", rejection_reason().isNotNull().alias("rejected"))
                  .agg(F.count("*").alias("deliveries")))
    per_channel = per_filing.groupBy("filed_month", "channel").agg(
        F.count("*").alias("filings"), F.count_if("rejected").alias("rejected_filings"),
        F.sum("deliveries").alias("deliveries"))
    return per_channel.select(
        "filed_month", "channel", "filings", "rejected_filings",
        ratio_pct("rejected_filings", "filings").alias("rejected_pct"),
        (F.col("deliveries") - F.col("filings")).alias("repeated_deliveries"))


def run_filing_channel_quality(spark: SparkSession, path: str) -> DataFrame:
    return filing_channel_quality(read_tables(spark, path))


def correction_impact_by_month(t: Tables) -> DataFrame:
    """Per month: valid loaded rows whose rule band the current filing
    changes, and how many of those it improves or worsens."""
    changes = correction_band_changes(t)
    before, after = band_rank("loaded_band"), band_rank("filed_band")
    return changes.groupBy("snapshot_month").agg(
        F.count("*").alias("changed_rows"), F.count_if(after < before).alias("improved"),
        F.count_if(after > before).alias("declined"))


def late_filing_rate_by_month(t: Tables, deadline_days: int = 30) -> DataFrame:
    """Per month: filed company-months and the percent first filed after the
    deadline (``deadline_days`` after the month ends)."""
    return (_first_filings(t, deadline_days).groupBy("snapshot_month")
            .agg(F.count("*").alias("company_months"),
                 F.count_if(F.col("first_filed_at") > F.col("due_at")).alias("late_company_months"))
            .withColumn("late_pct", ratio_pct("late_company_months", "company_months")))


def run_correction_impact_by_month(spark: SparkSession, path: str) -> DataFrame:
    return correction_impact_by_month(read_tables(spark, path))


def run_late_filing_rate_by_month(spark: SparkSession, path: str) -> DataFrame:
    return late_filing_rate_by_month(read_tables(spark, path))


def run_filing_rejections(spark: SparkSession, path: str) -> DataFrame:
    return filing_rejections(read_tables(spark, path))


def run_merge_filings_into_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return merge_filings_into_snapshots(read_tables(spark, path), fresh_dir(spark, "merged"))


def run_current_compliance_summary(spark: SparkSession, path: str) -> DataFrame:
    return current_compliance_summary(read_tables(spark, path))


def run_correction_band_changes(spark: SparkSession, path: str) -> DataFrame:
    return correction_band_changes(read_tables(spark, path))


def run_filing_revisions(spark: SparkSession, path: str) -> DataFrame:
    return filing_revisions(read_tables(spark, path))


def run_late_filings(spark: SparkSession, path: str) -> DataFrame:
    return late_filings(read_tables(spark, path))


def run_filing_intake_by_day(spark: SparkSession, path: str) -> DataFrame:
    return filing_intake_by_day(read_tables(spark, path))


def run_approx_frequent_filers(spark: SparkSession, path: str) -> DataFrame:
    return approx_frequent_filers(read_tables(spark, path))


_VALID = q.valid_counts()
_LATEST = f"""
  SELECT company_id, snapshot_month, filing_id, filed_at, total_headcount, national_headcount, band
  FROM (SELECT *, row_number() OVER (PARTITION BY company_id, snapshot_month
                                     ORDER BY filed_at DESC, filing_id DESC) AS pos
        FROM headcount_filings WHERE {_VALID})
  WHERE pos = 1"""
_DISTINCT = "(SELECT DISTINCT * FROM headcount_filings)"

FILING_REJECTIONS_SQL = f"""
SELECT filing_id, company_id, snapshot_month,
       CASE WHEN company_id IS NULL THEN 'missing_company'
            WHEN snapshot_month IS NULL THEN 'missing_month'
            WHEN total_headcount IS NULL OR national_headcount IS NULL THEN 'missing_count'
            WHEN day(snapshot_month) <> 1 THEN 'month_not_first_day'
            WHEN total_headcount <= 0 THEN 'nonpositive_total'
            WHEN national_headcount < 0 OR national_headcount > total_headcount THEN 'national_out_of_range'
       END AS reason
FROM {_DISTINCT}
WHERE NOT {_VALID}
"""

MERGE_FILINGS_INTO_SNAPSHOTS_SQL = f"""
WITH w AS ({_LATEST})
SELECT company_id, snapshot_month, total_headcount, national_headcount, band, 'filing' AS source,
       filing_id, filed_at FROM w
UNION ALL
SELECT s.company_id, s.snapshot_month, s.total_headcount, s.national_headcount, s.band,
       'snapshot' AS source, CAST(NULL AS BIGINT) AS filing_id, CAST(NULL AS TIMESTAMP) AS filed_at
FROM monthly_snapshots s
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.company_id = s.company_id AND w.snapshot_month = s.snapshot_month)
"""

_RULE = q.rule_band("r.national_headcount", "r.total_headcount", "k.yellow_threshold",
                    "k.green_threshold", "k.high_green_threshold")

CURRENT_COMPLIANCE_SUMMARY_SQL = f"""
WITH r AS ({MERGE_FILINGS_INTO_SNAPSHOTS_SQL})
SELECT r.snapshot_month, {_RULE} IN ('Platinum', 'High Green', 'Green') AS compliant, count(*) AS num_rows
FROM r JOIN companies c ON c.company_id = r.company_id JOIN sectors k ON k.sector_id = c.sector_id
WHERE {q.valid_counts('r.')}
GROUP BY 1, 2
"""

CORRECTION_BAND_CHANGES_SQL = f"""
WITH w AS ({_LATEST}),
pairs AS (
  SELECT s.company_id, s.snapshot_month, w.filing_id,
         {q.rule_band("s.national_headcount", "s.total_headcount", "k.yellow_threshold",
                      "k.green_threshold", "k.high_green_threshold")} AS loaded_band,
         {q.rule_band("w.national_headcount", "w.total_headcount", "k.yellow_threshold",
                      "k.green_threshold", "k.high_green_threshold")} AS filed_band
  FROM monthly_snapshots s
  JOIN w ON w.company_id = s.company_id AND w.snapshot_month = s.snapshot_month
  JOIN companies c ON c.company_id = s.company_id JOIN sectors k ON k.sector_id = c.sector_id
  WHERE {q.valid_counts('s.')})
SELECT * FROM pairs WHERE loaded_band <> filed_band
"""

FILING_REVISIONS_SQL = f"""
WITH d AS (SELECT * FROM {_DISTINCT} WHERE company_id IS NOT NULL AND snapshot_month IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY company_id, snapshot_month ORDER BY filed_at, filing_id) AS a,
             row_number() OVER (PARTITION BY company_id, snapshot_month ORDER BY filed_at DESC, filing_id DESC) AS z
      FROM d)
SELECT company_id, snapshot_month, count(*) AS filings,
       max(filed_at) FILTER (WHERE a = 1) AS first_filed_at,
       max(filed_at) FILTER (WHERE z = 1) AS last_filed_at,
       max(total_headcount) FILTER (WHERE z = 1) - max(total_headcount) FILTER (WHERE a = 1) AS total_change,
       max(national_headcount) FILTER (WHERE z = 1) - max(national_headcount) FILTER (WHERE a = 1) AS national_change
FROM r GROUP BY company_id, snapshot_month
"""

LATE_FILINGS_SQL = """
WITH f AS (SELECT company_id, snapshot_month, min(filed_at) AS first_filed_at
           FROM headcount_filings WHERE company_id IS NOT NULL AND snapshot_month IS NOT NULL
           GROUP BY company_id, snapshot_month),
d AS (SELECT *, CAST(date_trunc('month', snapshot_month) + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMP) AS due_at
      FROM f)
SELECT company_id, snapshot_month, first_filed_at, due_at,
       CAST(floor(epoch(first_filed_at - due_at) / 86400) AS BIGINT) AS days_late
FROM d WHERE first_filed_at > due_at
"""

FILING_INTAKE_BY_DAY_SQL = """
SELECT CAST(filed_at AS DATE) AS filed_date, channel, count(*) AS deliveries,
       count(DISTINCT filing_id) AS filings, count(*) - count(DISTINCT filing_id) AS repeated_deliveries,
       count(DISTINCT company_id) AS companies
FROM headcount_filings GROUP BY 1, 2
"""

APPROX_FREQUENT_FILERS_SQL = """
SELECT company_id, count(*) AS approx_rows FROM headcount_filings
WHERE company_id IS NOT NULL
GROUP BY company_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM headcount_filings)
"""

FILING_CHANNEL_QUALITY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM headcount_filings),
f AS (SELECT CAST(date_trunc('month', filed_at) AS DATE) AS filed_month, channel, count(*) AS filings,
             count(*) FILTER (WHERE NOT {_VALID}) AS rejected_filings
      FROM d GROUP BY 1, 2),
r AS (SELECT CAST(date_trunc('month', filed_at) AS DATE) AS filed_month, channel, count(*) AS deliveries
      FROM headcount_filings GROUP BY 1, 2)
SELECT f.filed_month, f.channel, f.filings, f.rejected_filings,
       {q.ratio_pct('f.rejected_filings', 'f.filings')} AS rejected_pct,
       r.deliveries - f.filings AS repeated_deliveries
FROM f JOIN r USING (filed_month, channel)
"""

_RANK = """CASE {0} WHEN 'Platinum' THEN 1 WHEN 'High Green' THEN 2 WHEN 'Green' THEN 3
             WHEN 'Yellow' THEN 4 WHEN 'Red' THEN 5 END"""

CORRECTION_IMPACT_BY_MONTH_SQL = f"""
SELECT snapshot_month, count(*) AS changed_rows,
       count(*) FILTER (WHERE {_RANK.format('filed_band')} < {_RANK.format('loaded_band')}) AS improved,
       count(*) FILTER (WHERE {_RANK.format('filed_band')} > {_RANK.format('loaded_band')}) AS declined
FROM ({CORRECTION_BAND_CHANGES_SQL}) GROUP BY snapshot_month
"""

LATE_FILING_RATE_BY_MONTH_SQL = f"""
WITH filed AS (SELECT snapshot_month, count(*) AS company_months
               FROM (SELECT DISTINCT company_id, snapshot_month FROM headcount_filings
                     WHERE company_id IS NOT NULL AND snapshot_month IS NOT NULL)
               GROUP BY snapshot_month),
late AS (SELECT snapshot_month, count(*) AS n FROM ({LATE_FILINGS_SQL}) GROUP BY snapshot_month)
SELECT f.snapshot_month, f.company_months, coalesce(l.n, 0) AS late_company_months,
       {q.ratio_pct('coalesce(l.n, 0)', 'f.company_months')} AS late_pct
FROM filed f LEFT JOIN late l USING (snapshot_month)
"""
