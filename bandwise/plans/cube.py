"""One table for dashboards: companies, staff and compliance of each month for every
combination of sector, city and size, with all subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.functions import sqltext as q
from bandwise.functions.bands import is_compliant
from bandwise.functions.exact import ratio_pct
from bandwise.operators.enrich import attach_company_sectors
from bandwise.session import fresh_dir
from bandwise.sources.sinks import write_table
from bandwise.sources.tables import Tables, read_tables

_SUMS = ("num_companies", "observations", "compliant_rows", "total_workers", "national_workers")
# Each attribute with the column that tells whether a row is split by it.
SPLITS = {"sector_name": "by_sector", "city": "by_city", "size_cat": "by_size"}


def compliance_cube(t: Tables, out: str) -> DataFrame:
    """Writes the table to ``out`` and returns it.

    Rows are first summed per company-month.  A company has one sector, city and size, so from
    there on companies are counted by plain sums, and only the sums of the finest
    combinations, not the rows, are repeated for the subtotals."""
    per_company = t.snapshots.groupBy("snapshot_month", "company_id").agg(
        F.count("*").alias("observations"), F.count_if(is_compliant("band")).alias("compliant_rows"),
        F.sum("total_headcount").alias("total_workers"), F.sum("national_headcount").alias("national_workers"))
    cells = (attach_company_sectors(per_company, t.companies, t.sectors, ("city", "size_cat"), ("sector_name",))
             .withColumn("num_companies", F.lit(1).cast("long"))
             .groupBy("snapshot_month", *SPLITS).agg(*(F.sum(c).alias(c) for c in _SUMS)))
    subsets = [["snapshot_month", *chosen] for n in range(len(SPLITS) + 1) for chosen in combinations(SPLITS, n)]
    cube = cells.groupingSets(subsets, "snapshot_month", *SPLITS).agg(
        *((F.grouping(c) == 0).alias(by) for c, by in SPLITS.items()), *(F.sum(c).alias(c) for c in _SUMS))
    cube = cube.select(
        "snapshot_month", *SPLITS.values(), *SPLITS, *_SUMS,
        ratio_pct("compliant_rows", "observations").alias("compliance_rate_pct"),
        ratio_pct("national_workers", "total_workers").alias("national_pct"))
    return write_table(cube, out)


def run_compliance_cube(spark: SparkSession, path: str) -> DataFrame:
    return compliance_cube(read_tables(spark, path), fresh_dir(spark, "compliance-cube"))


COMPLIANCE_CUBE_SQL = f"""
WITH cube AS (
  SELECT snapshot_month, grouping(sector_name) = 0 AS by_sector, grouping(city) = 0 AS by_city, grouping(size_cat) = 0 AS by_size,
         sector_name, city, size_cat, count(DISTINCT s.company_id) AS num_companies, count(*) AS observations,
         count(*) FILTER (band IN ('Platinum', 'High Green', 'Green')) AS compliant_rows,
         CAST(sum(total_headcount) AS BIGINT) AS total_workers, CAST(sum(national_headcount) AS BIGINT) AS national_workers
  FROM monthly_snapshots s JOIN companies c ON c.company_id = s.company_id JOIN sectors k ON k.sector_id = c.sector_id
  GROUP BY snapshot_month, CUBE (sector_name, city, size_cat))
SELECT *, {q.ratio_pct('compliant_rows', 'observations')} AS compliance_rate_pct,
       {q.ratio_pct('national_workers', 'total_workers')} AS national_pct
FROM cube
"""
