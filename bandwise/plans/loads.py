"""Building and maintaining the graded snapshot table.

The graded table holds every valid snapshot row with a snapshot key, its
share in basis points, the stored band and the rule band, partitioned by
month.  Invalid rows go to a quarantine with the first rule they fail; they
are never graded.  Faults in company columns (name, city, size) reject nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.functions import sqltext as q
from bandwise.functions.bands import rule_band
from bandwise.functions.exact import share_bp
from bandwise.functions.validity import rejection_reason
from bandwise.operators.enrich import DEFAULT_MONTH, as_date, in_month, sector_policy
from bandwise.session import fresh_dir
from bandwise.sources.sinks import replace_partition, write_table
from bandwise.sources.tables import Tables, read_tables


def snapshot_key(company="company_id", month="snapshot_month"):
    """``company_id * 1000000 + year * 100 + month``: unique per company-month
    and rising by company, then month, with no shuffle to assign it."""
    m = F.col(month)
    return F.col(company) * 1000000 + F.year(m) * 100 + F.month(m)


def grading_reasons(t: Tables, snapshots: DataFrame) -> DataFrame:
    """Snapshot rows with sector thresholds and ``reason``: the first rule they
    fail, or NULL for rows to grade."""
    policy = F.broadcast(sector_policy(t.sectors).drop("sector_name")
                         .withColumn("known_sector", F.lit(True)))
    companies = (t.companies.select("company_id", "sector_id").join(policy, "sector_id", "left")
                 .drop("sector_id").withColumn("known_company", F.lit(True)))
    rows = snapshots.join(companies, "company_id", "left")
    reason = (F.coalesce(rejection_reason(),
                         F.when(F.col("known_company").isNull(), F.lit("unknown_company"))
                         .when(F.col("known_sector").isNull(), F.lit("unknown_sector"))))
    return rows.withColumn("reason", reason)


def graded_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reason").isNull()).select(
        snapshot_key().cast("long").alias("snapshot_key"), "company_id", "snapshot_month",
        "total_headcount", "national_headcount", share_bp().alias("share_bp"), "band",
        rule_band().alias("rule_band"))


def quarantined_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reason").isNotNull()).select(
        "company_id", "snapshot_month", "total_headcount", "national_headcount", "band", "reason")


def load_graded_snapshots(t: Tables, out: str) -> DataFrame:
    """Builds the graded table at ``out/graded`` (replacing an earlier build),
    the quarantine at ``out/quarantine`` and row counts at ``out/load_report``.

    A rerun on the same input writes the same table.  Returns the graded table.
    """
    rows = grading_reasons(t, t.snapshots)
    graded = write_table(graded_rows(rows), f"{out}/graded", partition_by="snapshot_month",
                         cluster_by=("company_id",))
    quarantine = write_table(quarantined_rows(rows), f"{out}/quarantine")
    spark = t.spark
    report = spark.createDataFrame(
        [("sectors", t.sectors.count()), ("companies", t.companies.count()),
         ("monthly_snapshots", t.snapshots.count()), ("graded", graded.count()),
         ("quarantine", quarantine.count())], "table_name string, row_count long")
    write_table(report, f"{out}/load_report")
    return graded


def append_month(t: Tables, table: str, month=DEFAULT_MONTH) -> DataFrame:
    """Replaces one month of the graded table at ``table`` with the graded
    supplied rows of that month; other months are untouched.  The month's
    invalid rows go to ``table``'s sibling ``quarantine/<month>`` folder.
    Returns the new rows of that month."""
    month = as_date(month)
    rows = grading_reasons(t, in_month(t.snapshots, month))
    write_table(quarantined_rows(rows), f"{table.rstrip('/')}_quarantine/snapshot_month={month}")
    return replace_partition(graded_rows(rows), table, "snapshot_month", month)


def run_load_graded_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return load_graded_snapshots(read_tables(spark, path), fresh_dir(spark, "graded"))


def run_append_month(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    out = fresh_dir(spark, "graded")
    load_graded_snapshots(t, out)
    return append_month(t, f"{out}/graded")


_RULE = q.rule_band("s.national_headcount", "s.total_headcount", "k.yellow_threshold",
                    "k.green_threshold", "k.high_green_threshold")
_GRADED_SELECT = f"""
SELECT s.company_id * 1000000 + year(s.snapshot_month) * 100 + month(s.snapshot_month) AS snapshot_key,
       s.company_id, s.snapshot_month, s.total_headcount, s.national_headcount,
       {q.share_bp('s.national_headcount', 's.total_headcount')} AS share_bp, s.band, {_RULE} AS rule_band
FROM monthly_snapshots s
JOIN companies c ON c.company_id = s.company_id
JOIN sectors k ON k.sector_id = c.sector_id
WHERE {q.valid_counts('s.')}"""

LOAD_GRADED_SNAPSHOTS_SQL = _GRADED_SELECT
APPEND_MONTH_SQL = _GRADED_SELECT + " AND s.snapshot_month = DATE '2023-12-01'"
