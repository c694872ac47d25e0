"""Companies among their peers: their place in the sector, and the few that hold most of the
hiring gap.  Sectors can hold a third of all companies, so no sector is sorted as a whole."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.functions import sqltext as q
from bandwise.functions.bands import is_below_green
from bandwise.functions.exact import bp_pct, change_pp, ratio_pct, replacement_gap, share_bp
from bandwise.operators.enrich import DEFAULT_MONTH, attach_company_sectors, in_month
from bandwise.operators.running import with_running_totals
from bandwise.session import fresh_dir
from bandwise.sources.tables import Tables, read_tables


def peer_benchmark(t: Tables, month=DEFAULT_MONTH) -> DataFrame:
    """Each row of a month with its position by national share in its sector, the number of
    peers and the distance to the sector's median share.  Equal shares have equal positions.

    Rows are counted per sector and distinct share, of which a sector has about ten thousand
    at most; positions and medians come from these counts and are joined back.
    """
    rows = attach_company_sectors(in_month(t.snapshots, month), t.companies, t.sectors,
                                  ("company_name",), ("sector_name",))
    rows = (rows.select("company_id", "company_name", "sector_name", share_bp().alias("share_bp"))
            .where(F.col("share_bp").isNotNull()))
    sector = Window.partitionBy("sector_name")
    up_to = sector.orderBy("share_bp").rowsBetween(Window.unboundedPreceding, 0)
    places = (rows.groupBy("sector_name", "share_bp").agg(F.count("*").alias("n"))
              .withColumn("peers", F.sum("n").over(sector)).withColumn("up_to", F.sum("n").over(up_to)))
    half = F.when(2 * F.col("up_to") >= F.col("peers"), F.col("share_bp"))
    places = places.select("sector_name", "share_bp", "peers",
                           (1 + F.col("peers") - F.col("up_to")).alias("position"),
                           F.min(half).over(sector).alias("median_bp"))
    return rows.join(places, ["sector_name", "share_bp"]).select(
        "company_id", "company_name", "sector_name", bp_pct("share_bp").alias("national_pct"), "position",
        "peers", change_pp("share_bp", "median_bp").alias("median_gap_pp"))


def hire_gap_concentration(t: Tables, scratch: str, month=DEFAULT_MONTH, portion: float = 0.5) -> DataFrame:
    """The fewest companies that together owe more than ``portion`` of all national hires needed
    for Green in a month, largest gap first (ties: smaller company id), with running sums.
    ``scratch`` is a new folder for the ordered rows."""
    rows = attach_company_sectors(
        in_month(t.snapshots, month).where(is_below_green("band")), t.companies, t.sectors,
        ("company_name",), ("sector_name", "green_bp"))
    gaps = rows.select("company_id", "company_name", "sector_name", replacement_gap(
        "total_headcount", "national_headcount", "green_bp").alias("hire_gap")).where(F.col("hire_gap") > 0)
    ordered = with_running_totals(gaps, [F.desc("hire_gap"), F.asc("company_id")], "hire_gap", scratch)
    reached = (F.col("running") - F.col("hire_gap")).cast("decimal(38,0)")
    needed = F.lit(Decimal(str(portion))) * F.col("total").cast("decimal(30,0)")
    return ordered.where(reached <= needed).select(
        F.col("position").cast("long").alias("position"), "company_id", "company_name", "sector_name",
        "hire_gap", F.col("running").alias("cumulative_gap"), ratio_pct("running", "total").alias("cumulative_pct"))


def run_peer_benchmark(spark: SparkSession, path: str) -> DataFrame:
    return peer_benchmark(read_tables(spark, path))


def run_hire_gap_concentration(spark: SparkSession, path: str) -> DataFrame:
    return hire_gap_concentration(read_tables(spark, path), fresh_dir(spark, "ordered-gaps"))


_ROWS = """monthly_snapshots s JOIN companies c ON c.company_id = s.company_id
  JOIN sectors k ON k.sector_id = c.sector_id WHERE s.snapshot_month = DATE '2023-12-01'"""

PEER_BENCHMARK_SQL = f"""
WITH r AS (
  SELECT s.company_id, company_name, sector_name, CAST({q.share_bp()} AS BIGINT) AS share_bp FROM {_ROWS}),
p AS (
  SELECT *, rank() OVER (PARTITION BY sector_name ORDER BY share_bp DESC) AS position,
         count(*) OVER (PARTITION BY sector_name) AS peers,
         quantile_disc(share_bp, 0.5) OVER (PARTITION BY sector_name) AS m
  FROM r WHERE share_bp IS NOT NULL)
SELECT company_id, company_name, sector_name, {q.bp_pct('share_bp')} AS national_pct, position, peers,
       (share_bp - m) / 100 AS median_gap_pp
FROM p
"""

HIRE_GAP_CONCENTRATION_SQL = f"""
WITH g AS (
  SELECT s.company_id, company_name, sector_name,
         {q.ceil_div(f"(total_headcount * {q.threshold_bp('green_threshold')})", "10000")} - national_headcount AS hire_gap
  FROM {_ROWS} AND band IN ('Yellow', 'Red') AND total_headcount IS NOT NULL AND national_headcount IS NOT NULL),
o AS (
  SELECT *, row_number() OVER w AS position, CAST(sum(hire_gap) OVER w AS BIGINT) AS cumulative_gap,
         CAST(sum(hire_gap) OVER () AS BIGINT) AS total
  FROM g WHERE hire_gap > 0 WINDOW w AS (ORDER BY hire_gap DESC, company_id ROWS UNBOUNDED PRECEDING))
SELECT position, company_id, company_name, sector_name, hire_gap, cumulative_gap,
       {q.ratio_pct('cumulative_gap', 'total')} AS cumulative_pct
FROM o WHERE 2 * (cumulative_gap - hire_gap) <= total
"""
