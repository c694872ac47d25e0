"""What lies behind the figures: which companies moved the overall share, which attributes
compliance goes with, and how long companies stay below Green."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.functions import sqltext as q
from bandwise.functions.bands import is_compliant
from bandwise.functions.validity import is_first_of_month, is_valid_counts
from bandwise.operators.enrich import (DEFAULT_MONTH, DEFAULT_START, as_date, attach_company_sectors,
                                       company_sectors, in_span)
from bandwise.plans.trends import month_number
from bandwise.sources.tables import Tables, read_tables


def share_change_drivers(t: Tables, start=DEFAULT_START, month=DEFAULT_MONTH) -> DataFrame:
    """Splits the change of the overall national share from ``start`` to ``month``, in points,
    into companies' own changes, shifts of staff between companies, and companies that joined
    or left.  The parts add up to the whole change; no rows if either month has no filings.

    Each company's weight and share enter only through sums, so both months are reduced to one
    row per company and then to at most four rows, which hold all that the formulas need.
    """
    statement = F.struct("filed_at", "filing_id", F.col("total_headcount").alias("t"),
                         F.col("national_headcount").alias("n"))

    def latest(of):
        return F.max(F.when(F.col("snapshot_month") == F.lit(as_date(of)), statement))

    filed = (t.filings.where(F.col("snapshot_month").isin(as_date(start), as_date(month)) & is_valid_counts())
             .groupBy("company_id").agg(latest(start).alias("a"), latest(month).alias("b"))
             .select(F.col("a.t").alias("t0"), F.col("a.n").alias("n0"),
                     F.col("b.t").alias("t1"), F.col("b.n").alias("n1")))
    s0, s1 = F.col("n0") / F.col("t0"), F.col("n1") / F.col("t1")
    component = F.when(F.col("t0").isNull(), "joined").when(F.col("t1").isNull(), "left").otherwise("both")
    sums = filed.groupBy(component.alias("kind")).agg(
        F.count("*").alias("companies"), *[F.sum(c).alias(c) for c in ("t0", "n0", "t1", "n1")],
        F.sum(F.col("t0") * (s1 - s0)).alias("own0"), F.sum(F.col("t1") * (s1 - s0)).alias("own1"),
        F.sum(F.col("t0") * (s0 + s1) / 2).alias("mid0"), F.sum(F.col("t1") * (s0 + s1) / 2).alias("mid1"))
    whole = Window.partitionBy()
    sums = sums.select("*", *[F.sum(c).over(whole).alias(f"all_{c}") for c in ("t0", "n0", "t1", "n1")])
    sums = sums.where((F.col("all_t0") > 0) & (F.col("all_t1") > 0))
    w0, w1 = F.col("t0") / F.col("all_t0"), F.col("t1") / F.col("all_t1")
    mean = (F.col("all_n0") / F.col("all_t0") + F.col("all_n1") / F.col("all_t1")) / 2
    own = (F.col("own0") / F.col("all_t0") + F.col("own1") / F.col("all_t1")) / 2
    shift = F.col("mid1") / F.col("all_t1") - F.col("mid0") / F.col("all_t0") - mean * (w1 - w0)
    joined = F.col("n1") / F.col("all_t1") - mean * w1
    left = mean * w0 - F.col("n0") / F.col("all_t0")
    parts = F.when(F.col("kind") == "both", F.array(
        F.struct(F.lit("own_change").alias("component"), own.alias("change")),
        F.struct(F.lit("staff_shift").alias("component"), shift.alias("change")))).otherwise(F.array(
            F.struct(F.col("kind").alias("component"),
                     F.when(F.col("kind") == "joined", joined).otherwise(left).alias("change"))))
    return (sums.select("companies", F.explode(parts).alias("p"))
            .select("p.component", "companies", (100 * F.col("p.change")).alias("contribution_pp")))


ATTRIBUTES = {"sector": "sector_name", "size": "size_cat", "city": "city"}


def compliance_drivers(t: Tables, start=None, end=None) -> DataFrame:
    """How much of the variance of compliance lies between sectors, between size categories and
    between cities: 0 if all groups comply alike, 1 if the group decides it.

    Rows are counted once per combination of the three; the grouping sets then work on these
    counts, not on three copies of all rows.
    """
    rows = attach_company_sectors(in_span(t.snapshots, start, end), t.companies, t.sectors,
                                  ("city", "size_cat"), ("sector_name",))
    columns = list(ATTRIBUTES.values())
    counts = rows.groupBy(*columns).agg(F.count("*").alias("n"), F.count_if(is_compliant("band")).alias("c"))
    # The bit of a column is 1 in the grouping id where the column is summed over.
    masks = {name: 7 - (4 >> i) for i, name in enumerate(ATTRIBUTES)}
    groups = (counts.groupingSets([[c] for c in columns], *columns)
              .agg(F.grouping_id().alias("mask"), F.sum("n").alias("n"), F.sum("c").alias("c")))
    attribute = F.coalesce(*[F.when(F.col("mask") == m, F.lit(a)) for a, m in masks.items()])
    n, c = F.sum("n").cast("double"), F.sum("c").cast("double")
    between = F.sum(F.col("c").cast("double") * F.col("c") / F.col("n")) - c * c / n
    spread = c * (n - c) / n
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), between / F.when(spread > 0, spread)))
    return groups.groupBy(attribute.alias("attribute")).agg(
        F.count("*").alias("num_groups"), F.when(spread > 0, share).alias("explained_share"))


def recovery_curve(t: Tables) -> DataFrame:
    """Per sector, the estimated share of companies still below Green after each number of
    months there (a survival estimate).

    A spell starts after a compliant month.  One whose next month is unseen counts as at risk
    for as long as it was seen, but not as a recovery, so companies that stop reporting
    don't make recoveries look slower or faster than they are.
    """
    sector = company_sectors(t.companies, t.sectors, sector_cols=("sector_name",))
    months = (t.snapshots.where(is_first_of_month()).groupBy("company_id", "snapshot_month")
              .agg(F.max(~is_compliant("band")).alias("below")).withColumn("n", month_number()))
    order = Window.partitionBy("company_id").orderBy("n")

    def neighbour(move, distance):
        return F.when(move("n").over(order) == F.col("n") + distance, move("below").over(order))

    months = months.select("company_id", "n", "below", neighbour(F.lag, -1).alias("before"),
                           neighbour(F.lead, 1).alias("after"))
    starts = F.when(F.col("before"), 0).otherwise(1)
    spells = (months.where("below").withColumn("spell", F.sum(starts).over(order))
              .groupBy("company_id", "spell").agg(
                  F.count("*").alias("length"), F.max(~F.col("before")).alias("seen_start"),
                  F.max(~F.col("after")).alias("recovers"))
              .where("seen_start"))
    lengths = (spells.join(sector, "company_id").groupBy("sector_name", "length").agg(
        F.count("*").alias("spells"), F.count_if("recovers").alias("recovered")))
    reached = F.explode(F.sequence(F.lit(1).cast("long"), "length")).alias("months_below")
    ended = F.when(F.col("length") == F.col("months_below"), F.col("recovered")).otherwise(0)
    risk = (lengths.select("*", reached).groupBy("sector_name", "months_below").agg(
        F.sum("spells").alias("at_risk"), F.sum(ended).alias("recovered")))
    so_far = Window.partitionBy("sector_name").orderBy("months_below")
    return risk.withColumn("still_below", F.product(1 - F.col("recovered") / F.col("at_risk")).over(so_far))


def run_share_change_drivers(spark: SparkSession, path: str) -> DataFrame:
    return share_change_drivers(read_tables(spark, path))


def run_compliance_drivers(spark: SparkSession, path: str) -> DataFrame:
    return compliance_drivers(read_tables(spark, path))


def run_recovery_curve(spark: SparkSession, path: str) -> DataFrame:
    return recovery_curve(read_tables(spark, path))


def _filed_sql(month: str) -> str:
    return (f"(SELECT company_id, total_headcount AS t, national_headcount / total_headcount AS s "
            f"FROM headcount_filings WHERE {q.valid_counts()} AND snapshot_month = DATE '{month}' "
            f"QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY filed_at DESC, filing_id DESC) = 1)")


SHARE_CHANGE_DRIVERS_SQL = f"""
WITH a AS {_filed_sql('2023-01-01')}, b AS {_filed_sql('2023-12-01')},
j AS (
  SELECT a.t / (SELECT sum(t) FROM a) AS w0, b.t / (SELECT sum(t) FROM b) AS w1, a.s AS s0, b.s AS s1,
         ((SELECT sum(t * s) / sum(t) FROM a) + (SELECT sum(t * s) / sum(t) FROM b)) / 2 AS m
  FROM a FULL JOIN b ON a.company_id = b.company_id),
p AS (
  SELECT 'own_change' AS component, (w0 + w1) / 2 * (s1 - s0) AS d FROM j WHERE s0 IS NOT NULL AND s1 IS NOT NULL
  UNION ALL SELECT 'staff_shift', (w1 - w0) * ((s0 + s1) / 2 - m) FROM j WHERE s0 IS NOT NULL AND s1 IS NOT NULL
  UNION ALL SELECT 'joined', w1 * (s1 - m) FROM j WHERE s0 IS NULL
  UNION ALL SELECT 'left', w0 * (m - s0) FROM j WHERE s1 IS NULL)
SELECT component, count(*) AS companies, 100 * sum(d) AS contribution_pp
FROM p WHERE (SELECT count(*) FROM a) > 0 AND (SELECT count(*) FROM b) > 0 GROUP BY component
"""

_COMPLIANT = "CASE WHEN band IN ('Platinum', 'High Green', 'Green') THEN 1 ELSE 0 END"
_ROWS = "monthly_snapshots JOIN companies c USING (company_id) JOIN sectors k ON k.sector_id = c.sector_id"


def _explained_sql(attribute: str, column: str) -> str:
    return f"""
SELECT '{attribute}' AS attribute, count(*) AS num_groups,
       sum(n * (m - a) * (m - a)) / nullif(any_value(total * a * (1 - a)), 0) AS explained_share
FROM (SELECT count(*) AS n, avg(y) AS m FROM r GROUP BY {column}),
     (SELECT count(*) AS total, avg(y) AS a FROM r)
HAVING count(*) > 0"""


COMPLIANCE_DRIVERS_SQL = (
    f"WITH r AS (SELECT sector_name, size_cat, city, {_COMPLIANT} AS y FROM {_ROWS})"
    + " UNION ALL ".join(_explained_sql(a, c) for a, c in ATTRIBUTES.items()))

RECOVERY_CURVE_SQL = f"""
WITH m AS (
  SELECT company_id, any_value(sector_name) AS sector_name, snapshot_month AS d, min({_COMPLIANT}) = 0 AS below
  FROM {_ROWS} WHERE day(snapshot_month) = 1 GROUP BY company_id, snapshot_month),
first AS (
  SELECT x.company_id, x.sector_name, x.d FROM m x
  JOIN m y ON y.company_id = x.company_id AND y.d = x.d - INTERVAL 1 MONTH AND NOT y.below WHERE x.below),
ends AS (
  SELECT x.company_id, x.d, z.below IS NOT NULL AS recovers FROM m x
  LEFT JOIN m z ON z.company_id = x.company_id AND z.d = x.d + INTERVAL 1 MONTH
  WHERE x.below AND (z.below IS NULL OR NOT z.below)),
spells AS (
  SELECT f.sector_name, datediff('month', f.d, min(e.d)) + 1 AS length, arg_min(e.recovers, e.d) AS recovers
  FROM first f JOIN ends e ON e.company_id = f.company_id AND e.d >= f.d
  GROUP BY f.sector_name, f.company_id, f.d),
risk AS (
  SELECT sector_name, months_below, count(*) AS at_risk,
         count(*) FILTER (WHERE length = months_below AND recovers) AS recovered
  FROM (SELECT *, unnest(range(1, length + 1)) AS months_below FROM spells) GROUP BY ALL)
SELECT *, product(1 - recovered / at_risk) OVER (PARTITION BY sector_name ORDER BY months_below) AS still_below
FROM risk
"""
