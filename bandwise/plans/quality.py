"""Data-quality jobs: constraint violations, duplicated company-months and
names, city spelling variants, the company × month panel and load counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.operators.enrich import as_date
from bandwise.operators.quality import input_violations, tagged
from bandwise.session import fresh_dir
from bandwise.sources.tables import Tables, read_tables

DEFAULT_GRID_START = "2023-01-01"
DEFAULT_GRID_END = "2023-12-01"


def validate_inputs(t: Tables, quarantine: str | None = None) -> DataFrame:
    """Violations per (table, rule, column) of sectors, companies and snapshots.

    With ``quarantine`` set, every violating row is first written there with
    its table, rule and column (the row itself as JSON).  A repeated key counts
    once, but all rows that hold it are in the quarantine.
    """
    violations = tagged(input_violations(t.sectors, t.companies, t.snapshots))
    if quarantine:
        violations.write.mode("overwrite").partitionBy("table_name").parquet(quarantine)
        violations = t.spark.read.schema(violations.schema).parquet(quarantine)
    return (violations.groupBy("table_name", "rule", "column_name")
            .agg(F.when(F.col("rule") == "duplicate_key", F.count_distinct("key"))
                 .otherwise(F.count("*")).alias("violations")))


def duplicate_company_months(t: Tables) -> DataFrame:
    """Company-months with two or more rows, and how many distinct versions
    (total, national, band) they hold."""
    versions = (t.snapshots.groupBy("company_id", "snapshot_month", "total_headcount",
                                    "national_headcount", "band")
                .agg(F.count("*").alias("n")))
    return (versions.groupBy("company_id", "snapshot_month")
            .agg(F.sum("n").alias("occurrences"), F.count("*").alias("versions"))
            .where(F.col("occurrences") >= 2)
            .withColumn("conflicting", F.col("versions") > 1))


def duplicate_company_names(t: Tables) -> DataFrame:
    """Exact company names held by more than one company, with their ids."""
    return (t.companies.where(F.col("company_name").isNotNull())
            .groupBy("company_name")
            .agg(F.count("*").alias("num_companies"),
                 F.array_sort(F.collect_list("company_id")).alias("company_ids"))
            .where(F.col("num_companies") >= 2))


def normalized_city(city="city"):
    """White space of any kind collapsed, then trimmed, lower-cased."""
    c = F.col(city) if isinstance(city, str) else city
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def city_name_variants(t: Tables) -> DataFrame:
    """Cities stored under several spellings that differ only in case or spacing."""
    return (t.companies.where(F.col("city").isNotNull())
            .groupBy(normalized_city().alias("city_key"))
            .agg(F.array_sort(F.collect_set("city")).alias("spellings"),
                 F.count("*").alias("num_companies"))
            .where(F.size("spellings") >= 2))


def panel_grid(t: Tables, start=DEFAULT_GRID_START, end=DEFAULT_GRID_END) -> DataFrame:
    """Every known company × month of a span, flagging months without rows."""
    months = F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)),
                                  F.expr("interval 1 month")))
    grid = t.companies.select("company_id", months.alias("snapshot_month"))
    counts = (t.snapshots.where(F.col("snapshot_month").between(as_date(start), as_date(end)))
              .groupBy("company_id", "snapshot_month").agg(F.count("*").alias("snapshot_rows")))
    return (grid.join(counts, ["company_id", "snapshot_month"], "left")
            .select("company_id", "snapshot_month",
                    F.coalesce("snapshot_rows", F.lit(0).cast("long")).alias("snapshot_rows"))
            .withColumn("missing", F.col("snapshot_rows") == 0))


LOAD_TABLES = ["sectors", "companies", "monthly_snapshots", "headcount_filings", "filing_uploads"]
_SHORT = {"sectors": "sectors", "companies": "companies", "monthly_snapshots": "snapshots",
          "headcount_filings": "filings", "filing_uploads": "uploads"}


def load_summary(t: Tables, tables=LOAD_TABLES) -> DataFrame:
    """Row count of each listed table."""
    counts = [getattr(t, _SHORT[name]).agg(F.count("*").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in tables]
    return reduce(DataFrame.unionByName, counts)


def run_validate_inputs(spark: SparkSession, path: str) -> DataFrame:
    return validate_inputs(read_tables(spark, path), fresh_dir(spark, "quarantine"))


def run_duplicate_company_months(spark: SparkSession, path: str) -> DataFrame:
    return duplicate_company_months(read_tables(spark, path))


def run_duplicate_company_names(spark: SparkSession, path: str) -> DataFrame:
    return duplicate_company_names(read_tables(spark, path))


def run_city_name_variants(spark: SparkSession, path: str) -> DataFrame:
    return city_name_variants(read_tables(spark, path))


def run_panel_grid(spark: SparkSession, path: str) -> DataFrame:
    return panel_grid(read_tables(spark, path))


def run_load_summary(spark: SparkSession, path: str) -> DataFrame:
    return load_summary(read_tables(spark, path))


def _not_null_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
        f"count(*) AS violations FROM {table} WHERE {c} IS NULL" for c in columns)


VALIDATE_INPUTS_SQL = f"""
SELECT * FROM (
{_not_null_sql('sectors', ['sector_id', 'sector_name', 'sector_code', 'yellow_threshold', 'green_threshold', 'high_green_threshold'])}
UNION ALL
{_not_null_sql('companies', ['company_id', 'company_name', 'city', 'sector_id', 'size_cat'])}
UNION ALL
{_not_null_sql('monthly_snapshots', ['company_id', 'snapshot_month', 'total_headcount', 'national_headcount', 'band'])}
UNION ALL
SELECT 'sectors', 'duplicate_key', 'sector_id', count(*) FROM
  (SELECT sector_id FROM sectors WHERE sector_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'companies', 'duplicate_key', 'company_id', count(*) FROM
  (SELECT company_id FROM companies WHERE company_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'monthly_snapshots', 'duplicate_key', 'company_id,snapshot_month', count(*) FROM
  (SELECT company_id, snapshot_month FROM monthly_snapshots
   WHERE company_id IS NOT NULL AND snapshot_month IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
UNION ALL
SELECT 'companies', 'orphan', 'sector_id', count(*) FROM companies c
  WHERE c.sector_id IS NOT NULL AND c.sector_id NOT IN (SELECT sector_id FROM sectors WHERE sector_id IS NOT NULL)
UNION ALL
SELECT 'monthly_snapshots', 'orphan', 'company_id', count(*) FROM monthly_snapshots s
  WHERE s.company_id IS NOT NULL
    AND s.company_id NOT IN (SELECT company_id FROM companies WHERE company_id IS NOT NULL)
UNION ALL
SELECT 'companies', 'domain', 'size_cat', count(*) FROM companies
  WHERE size_cat NOT IN ('Small', 'Medium', 'Large')
UNION ALL
SELECT 'monthly_snapshots', 'domain', 'total_headcount', count(*) FROM monthly_snapshots
  WHERE total_headcount <= 0
UNION ALL
SELECT 'monthly_snapshots', 'domain', 'national_headcount', count(*) FROM monthly_snapshots
  WHERE national_headcount < 0 OR national_headcount > total_headcount
UNION ALL
SELECT 'monthly_snapshots', 'domain', 'snapshot_month', count(*) FROM monthly_snapshots
  WHERE day(snapshot_month) <> 1)
WHERE violations > 0
"""

DUPLICATE_COMPANY_MONTHS_SQL = """
SELECT company_id, snapshot_month, CAST(sum(n) AS BIGINT) AS occurrences, count(*) AS versions,
       count(*) > 1 AS conflicting
FROM (SELECT company_id, snapshot_month, total_headcount, national_headcount, band, count(*) AS n
      FROM monthly_snapshots GROUP BY ALL)
GROUP BY company_id, snapshot_month
HAVING sum(n) >= 2
"""

DUPLICATE_COMPANY_NAMES_SQL = """
SELECT company_name, count(*) AS num_companies, list_sort(list(company_id)) AS company_ids
FROM companies WHERE company_name IS NOT NULL
GROUP BY company_name HAVING count(*) >= 2
"""

CITY_NAME_VARIANTS_SQL = """
SELECT lower(trim(regexp_replace(city, '\\s+', ' ', 'g'))) AS city_key,
       list_sort(list(DISTINCT city)) AS spellings, count(*) AS num_companies
FROM companies WHERE city IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT city) >= 2
"""

PANEL_GRID_SQL = """
WITH months AS (SELECT CAST(m AS DATE) AS snapshot_month
                FROM range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) t(m)),
counts AS (SELECT company_id, snapshot_month, count(*) AS n FROM monthly_snapshots GROUP BY 1, 2)
SELECT c.company_id, m.snapshot_month, coalesce(n.n, 0) AS snapshot_rows, coalesce(n.n, 0) = 0 AS missing
FROM companies c CROSS JOIN months m
LEFT JOIN counts n ON n.company_id = c.company_id AND n.snapshot_month = m.snapshot_month
"""

LOAD_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in LOAD_TABLES)
