"""The sixteen compliance reports for one set of months, written together.

Reports that read the same month share nothing at run time but their scan:
each is an independent Spark plan written to ``out/<report>``.  The summary
returned lists each report with the rows it wrote, read back from the files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.operators.enrich import DEFAULT_MONTH, DEFAULT_PREV, DEFAULT_START
from bandwise.plans import bands, gaps, sectors, trends, workforce
from bandwise.session import fresh_dir
from bandwise.sources.tables import Tables, read_tables


def compliance_reports(t: Tables, month=DEFAULT_MONTH, prev=DEFAULT_PREV, start=DEFAULT_START,
                       span_start=None, span_end=None) -> dict[str, DataFrame]:
    """The sixteen reports, by name: one-month reports for ``month``, the
    risk report against ``prev``, movement from ``start``, and range reports
    over ``span_start`` to ``span_end`` (open bounds by default)."""
    return {
        "headcount_snapshot": workforce.headcount_snapshot(t, month),
        "workforce_by_city": workforce.workforce_by_city(t, month),
        "largest_employers": workforce.largest_employers(t, month),
        "company_bands": bands.company_bands(t, month),
        "band_distribution": bands.band_distribution(t, month),
        "sector_benchmark": sectors.sector_benchmark(t, month),
        "hire_gap": gaps.hire_gap(t, month),
        "downgrade_risk": gaps.downgrade_risk(t, month, prev),
        "compliance_summary": bands.compliance_summary(t, month),
        "workforce_by_sector": workforce.workforce_by_sector(t, month),
        "noncompliance_by_sector": sectors.noncompliance_by_sector(t, span_start, span_end),
        "sector_compliance_rate": sectors.sector_compliance_rate(t, span_start, span_end),
        "monthly_trend": trends.monthly_trend(t, span_start, span_end),
        "month_over_month": trends.month_over_month(t, span_start, span_end),
        "band_movement": trends.band_movement(t, start, month),
        "best_worst_month": trends.best_worst_month(t, span_start, span_end),
    }


def report_suite(t: Tables, out: str, parallelism: int = 4, **months) -> DataFrame:
    """Writes every report to ``out/<name>`` and returns (report, path, num_rows).

    The reports are independent jobs, so up to ``parallelism`` of them are
    submitted at once from separate threads; Spark schedules their tasks side
    by side instead of leaving cores idle at the tail of each small job.
    """
    from concurrent.futures import ThreadPoolExecutor

    spark = t.spark
    reports = compliance_reports(t, **months)

    def write(item):
        name, report = item
        path = f"{out}/{name}"
        report.write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        written = list(pool.map(write, reports.items()))
    counts = [spark.read.parquet(path).agg(F.count("*").alias("num_rows"))
              .select(F.lit(name).alias("report"), F.lit(path).alias("path"), "num_rows")
              for name, path in written]
    return reduce(DataFrame.unionByName, counts)


def run_report_suite(spark: SparkSession, path: str) -> DataFrame:
    return report_suite(read_tables(spark, path), fresh_dir(spark, "reports"))
