"""Approximate statistics that stay cheap at any scale: quantiles from
Spark's mergeable quantile summaries (``percentile_approx``) and distinct
counts from HyperLogLog++ sketches (``approx_count_distinct``).  Both are
partial aggregates: each task summarizes its rows and only the small
summaries are shuffled, so a sector or city holding a third of all rows costs
no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.functions.exact import share_bp
from bandwise.operators.enrich import (DEFAULT_MONTH, attach_companies, attach_company_sectors,
                                       in_month)
from bandwise.sources.tables import Tables, read_tables

# Rank error of at most n / QUANTILE_ACCURACY rows, well inside 1 percent.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_sector_share_quantiles(t: Tables, month=DEFAULT_MONTH) -> DataFrame:
    """Per sector in one month: exact row count and approximate quartiles and
    90th percentile of row shares in basis points."""
    rows = attach_company_sectors(in_month(t.snapshots, month), t.companies, t.sectors,
                                  sector_cols=("sector_name",))
    rows = rows.select("sector_name", share_bp().alias("share_bp")).where(F.col("share_bp").isNotNull())
    qs = F.percentile_approx("share_bp", [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("sector_name").agg(F.count("*").alias("n_rows"), qs.alias("q"))
            .select("sector_name", "n_rows", *[F.col("q")[i].cast("long").alias(name) for i, name in
                                               enumerate(["p25_bp", "p50_bp", "p75_bp", "p90_bp"])]))


def approx_distinct_companies_by_city(t: Tables) -> DataFrame:
    """Per stored city and month: estimated number of distinct reporting companies."""
    rows = attach_companies(t.snapshots, t.companies, ("city",))
    return rows.groupBy("city", "snapshot_month").agg(
        F.approx_count_distinct("company_id", DISTINCT_RSD).alias("approx_companies"))


def approx_headcount_quantiles_by_size(t: Tables) -> DataFrame:
    """Per stored size label: exact row count and approximate median and 90th
    percentile of total headcount over all snapshot rows."""
    rows = attach_companies(t.snapshots.where(F.col("total_headcount").isNotNull()), t.companies,
                            ("size_cat",))
    qs = F.percentile_approx("total_headcount", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("size_cat").agg(F.count("*").alias("n_rows"), qs.alias("q"))
            .select("size_cat", "n_rows", F.col("q")[0].cast("long").alias("p50_total"),
                    F.col("q")[1].cast("long").alias("p90_total")))


def run_approx_sector_share_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return approx_sector_share_quantiles(read_tables(spark, path))


def run_approx_distinct_companies_by_city(spark: SparkSession, path: str) -> DataFrame:
    return approx_distinct_companies_by_city(read_tables(spark, path))


def run_approx_headcount_quantiles_by_size(spark: SparkSession, path: str) -> DataFrame:
    return approx_headcount_quantiles_by_size(read_tables(spark, path))
