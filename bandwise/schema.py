"""Declared schemas of the input tables and of the tables the jobs write."""

from pyspark.sql.types import (DateType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SECTORS = _struct(
    ("sector_id", LongType()), ("sector_name", StringType()), ("sector_code", StringType()),
    ("yellow_threshold", DoubleType()), ("green_threshold", DoubleType()),
    ("high_green_threshold", DoubleType()),
)

SECTOR_POLICIES = _struct(
    ("policy_id", LongType()), ("sector_id", LongType()),
    ("effective_from", DateType()), ("effective_to", DateType()),
    ("yellow_threshold", DoubleType()), ("green_threshold", DoubleType()),
    ("high_green_threshold", DoubleType()),
)

COMPANIES = _struct(
    ("company_id", LongType()), ("company_name", StringType()), ("city", StringType()),
    ("sector_id", LongType()), ("size_cat", StringType()),
)

SNAPSHOTS = _struct(
    ("company_id", LongType()), ("snapshot_month", DateType()),
    ("total_headcount", LongType()), ("national_headcount", LongType()), ("band", StringType()),
)

FILINGS = _struct(
    ("filing_id", LongType()), ("company_id", LongType()), ("snapshot_month", DateType()),
    ("total_headcount", LongType()), ("national_headcount", LongType()), ("band", StringType()),
    ("filed_at", TimestampNTZType()), ("channel", StringType()), ("remarks", StringType()),
)

UPLOADS = _struct(
    ("line_id", LongType()), ("file_name", StringType()), ("line_no", LongType()),
    ("line", StringType()), ("uploaded_at", TimestampNTZType()),
)

GRADED = _struct(
    ("snapshot_key", LongType()), ("company_id", LongType()), ("snapshot_month", DateType()),
    ("total_headcount", LongType()), ("national_headcount", LongType()),
    ("share_bp", LongType()), ("band", StringType()), ("rule_band", StringType()),
)

# Parquet file of each input table, by its short name.
TABLE_FILES = {
    "sectors": "sectors",
    "policies": "sector_policies",
    "companies": "companies",
    "snapshots": "monthly_snapshots",
    "filings": "headcount_filings",
    "uploads": "filing_uploads",
}

TABLE_SCHEMAS = {
    "sectors": SECTORS,
    "policies": SECTOR_POLICIES,
    "companies": COMPANIES,
    "snapshots": SNAPSHOTS,
    "filings": FILINGS,
    "uploads": UPLOADS,
}
