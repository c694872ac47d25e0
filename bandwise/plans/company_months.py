"""One row per company and month: the table that reports run on, months that companies
skipped, and headcounts that break with a company's own past.

Filings are reduced to the current one of each company-month first, so whatever follows per
company sees one row a month, however often a company files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.functions import sqltext as q
from bandwise.functions.bands import rule_band
from bandwise.functions.exact import half_up
from bandwise.functions.validity import is_valid_counts
from bandwise.operators.filings import KEY, latest_valid_filings
from bandwise.operators.policy import with_policy
from bandwise.plans.trends import month_number
from bandwise.session import fresh_dir
from bandwise.sources.sinks import clustered, write_table
from bandwise.sources.tables import Tables, read_tables

_COUNTS = ("total_headcount", "national_headcount")


def _company_months(snapshots: DataFrame, t: Tables, filings: DataFrame) -> DataFrame:
    filed = F.struct("filed_at", "filing_id", *_COUNTS)
    loaded = F.struct("national_headcount", "total_headcount")
    rows = filings.where(is_valid_counts()).select(*KEY, filed.alias("filed")).unionByName(
        snapshots.where(is_valid_counts()).select(*KEY, loaded.alias("loaded")), allowMissingColumns=True)
    rows = rows.groupBy(*KEY).agg(F.max("filed").alias("filed"), F.min("loaded").alias("loaded"))
    rows = rows.select(*KEY, *(F.coalesce(f"filed.{c}", f"loaded.{c}").alias(c) for c in _COUNTS), "filed.filing_id")
    return with_policy(rows, t.companies, t.policies).select(
        *KEY, *_COUNTS, "filing_id", "policy_id", rule_band().alias("rule_band"))


def build_company_months(t: Tables, out: str) -> DataFrame:
    """Writes one row per company and month to ``out``, by month, and returns the table.

    Counts are those of the current valid filing; without one, those of the loaded row with
    the fewest nationals, then the smallest total.  They are graded by the thresholds in force
    in that month.  Companies that are unknown, or whose sector never had thresholds, are left out."""
    return write_table(_company_months(t.snapshots, t, t.filings), out, "snapshot_month", ("company_id",))


def update_company_months(t: Tables, new_filings: DataFrame, out: str) -> DataFrame:
    """Takes ``new_filings``, which ``t`` already holds, into the table at ``out``.

    Only the months that they report on are read and replaced.  The result is that of a new
    build, also if the update is repeated or follows one that failed."""
    months = [r[0] for r in new_filings.where(is_valid_counts()).select("snapshot_month").distinct().collect()]
    of_months = F.col("snapshot_month").isin(months)
    rows = _company_months(t.snapshots.where(of_months), t, t.filings.where(of_months))
    (clustered(rows, "snapshot_month", ("company_id",)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_month").parquet(out))
    return rows.sparkSession.read.schema(rows.schema).parquet(out).select(*rows.columns)


def fill_missing_months(t: Tables) -> DataFrame:
    """Every month from a company's first filed month to its last; counts of months in
    between without a filing lie on the line between their neighbours, rounded half up."""
    by_month = Window.partitionBy("company_id").orderBy("snapshot_month")
    known = latest_valid_filings(t.filings, _COUNTS).withColumns(
        {f"next_{c}": F.lead(c).over(by_month) for c in ("snapshot_month", *_COUNTS)})
    known = known.withColumn("gap", F.coalesce(month_number("next_snapshot_month") - month_number(), F.lit(1)))
    months = known.withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("gap") - 1)))

    def on_line(c):
        between = half_up(F.col(c) * F.col("gap") + (F.col(f"next_{c}") - F.col(c)) * F.col("k"), "gap")
        return F.when(F.col("k") == 0, F.col(c)).otherwise(between).alias(c)

    return months.select("company_id", F.add_months("snapshot_month", F.col("k").cast("int")).alias("snapshot_month"),
                         *map(on_line, _COUNTS), (F.col("k") > 0).alias("estimated"))


def _median(ordered: Column) -> Column:
    """The median of a sorted array that has no NULL; of an even number, the mean of the middle two."""
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / F.lit(2.0)


def unusual_headcounts(t: Tables, limit: float = 10, months: int = 12, least_months: int = 6) -> DataFrame:
    """Current filings with a count further than ``limit`` times the usual spread from the
    company's median of the ``months`` months before, of which ``least_months`` must be filed.

    Medians, unlike means, aren't moved by an earlier slip.  Only earlier months count, so a
    month once judged is judged alike later."""
    before = Window.partitionBy("company_id").orderBy("month_number").rangeBetween(-months, -1)
    filed = latest_valid_filings(t.filings, _COUNTS).withColumn("month_number", month_number())
    found = F.array(*(F.struct(F.lit(name).alias("measure"), F.col(c).alias("value"), F.sort_array(f"past_{c}").alias("past"))
                      for name, c in (("total", "total_headcount"), ("national", "national_headcount"))))
    # Each step works on the values of the one before.  As columns, Spark would put their
    # formulas into each other and compute a median anew wherever it is used.
    found = F.transform(found, lambda m: m.withField("usual", _median(m["past"])))
    # A spread is at least 1, so most months are settled by their distance alone.
    found = F.filter(found, lambda m: F.abs(m["value"] - m["usual"]) > limit)
    found = F.transform(found, lambda m: m.withField(
        "distances", F.sort_array(F.transform(m["past"], lambda v: F.abs(v - m["usual"])))))
    found = F.transform(found, lambda m: m.withField("spread", F.greatest(_median(m["distances"]), F.lit(1.0))))
    found = F.filter(found, lambda m: F.abs(m["value"] - m["usual"]) > limit * m["spread"])
    return (filed.withColumns({f"past_{c}": F.collect_list(c).over(before) for c in _COUNTS})
            .where(F.size("past_total_headcount") >= least_months)
            .select(*KEY, "filing_id", F.explode(found).alias("m"))
            .select(*KEY, "m.measure", "filing_id", "m.value", "m.usual", "m.spread"))


def run_build_company_months(spark: SparkSession, path: str) -> DataFrame:
    return build_company_months(read_tables(spark, path), fresh_dir(spark, "company-months"))


def run_fill_missing_months(spark: SparkSession, path: str) -> DataFrame:
    return fill_missing_months(read_tables(spark, path))


def run_unusual_headcounts(spark: SparkSession, path: str) -> DataFrame:
    return unusual_headcounts(read_tables(spark, path))


_CURRENT = f"""current_filings AS (
  SELECT * FROM headcount_filings WHERE {q.valid_counts()}
  QUALIFY row_number() OVER (PARTITION BY company_id, snapshot_month ORDER BY filed_at DESC, filing_id DESC) = 1)"""

BUILD_COMPANY_MONTHS_SQL = f"""
WITH {_CURRENT},
loaded AS (
  SELECT * FROM monthly_snapshots s WHERE {q.valid_counts()}
  AND NOT EXISTS (FROM current_filings f WHERE f.company_id = s.company_id AND f.snapshot_month = s.snapshot_month)
  QUALIFY row_number() OVER (PARTITION BY company_id, snapshot_month ORDER BY national_headcount, total_headcount) = 1),
counts AS (
  SELECT company_id, snapshot_month, total_headcount, national_headcount, filing_id FROM current_filings
  UNION ALL SELECT company_id, snapshot_month, total_headcount, national_headcount, NULL FROM loaded)
SELECT n.*, p.policy_id, CASE WHEN p.policy_id IS NOT NULL THEN {q.rule_band(
    "national_headcount", "total_headcount", "yellow_threshold", "green_threshold", "high_green_threshold")} END AS rule_band
FROM counts n JOIN companies c ON c.company_id = n.company_id
LEFT JOIN sector_policies p ON p.sector_id = c.sector_id AND date_trunc('month', p.effective_from) <= n.snapshot_month
  AND (p.effective_to IS NULL OR date_trunc('month', p.effective_to) >= n.snapshot_month)
WHERE c.sector_id IN (SELECT sector_id FROM sector_policies)
QUALIFY row_number() OVER (PARTITION BY n.company_id, n.snapshot_month ORDER BY p.effective_from DESC, p.policy_id DESC) = 1
"""


def _line_sql(c: str) -> str:
    between = q.half_up(f"({c} * gap + (next_{c} - {c}) * k)", "gap")
    return f"CAST(CASE WHEN k = 0 THEN {c} ELSE {between} END AS BIGINT) AS {c}"


FILL_MISSING_MONTHS_SQL = f"""
WITH {_CURRENT},
known AS (
  SELECT *, lead(total_headcount) OVER w AS next_total_headcount, lead(national_headcount) OVER w AS next_national_headcount,
         coalesce(date_diff('month', snapshot_month, lead(snapshot_month) OVER w), 1) AS gap
  FROM current_filings WINDOW w AS (PARTITION BY company_id ORDER BY snapshot_month)),
months AS (SELECT *, unnest(range(gap)) AS k FROM known)
SELECT company_id, CAST(snapshot_month + to_months(CAST(k AS INTEGER)) AS DATE) AS snapshot_month,
       {_line_sql('total_headcount')}, {_line_sql('national_headcount')}, k > 0 AS estimated
FROM months
"""

UNUSUAL_HEADCOUNTS_SQL = f"""
WITH {_CURRENT},
measured AS (
  SELECT company_id, snapshot_month, 'total' AS measure, filing_id, total_headcount AS value FROM current_filings
  UNION ALL SELECT company_id, snapshot_month, 'national', filing_id, national_headcount FROM current_filings),
pairs AS (
  SELECT m.*, b.value AS earlier FROM measured m JOIN measured b ON b.company_id = m.company_id AND b.measure = m.measure
   AND b.snapshot_month < m.snapshot_month AND b.snapshot_month >= m.snapshot_month - INTERVAL 12 MONTH),
middle AS (
  SELECT *, median(earlier) OVER w AS usual, count(*) OVER w AS n FROM pairs
  WINDOW w AS (PARTITION BY company_id, snapshot_month, measure))
SELECT company_id, snapshot_month, measure, filing_id, value, usual, greatest(median(abs(earlier - usual)), 1.0) AS spread
FROM middle WHERE n >= 6 GROUP BY ALL HAVING abs(value - usual) > 10 * spread
"""
