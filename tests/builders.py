"""Small hand-built tables for rule tests (all values are made up for the tests)."""

import datetime as dt

from bandwise.schema import COMPANIES, FILINGS, SECTOR_POLICIES, SECTORS, SNAPSHOTS, UPLOADS
from bandwise.sources.tables import Tables

# Sector policies used by the rule tests: (id, name, code, yellow, green, high green).
POLICY = [
    (1, "Building", "B", 0.06, 0.10, 0.18),
    (2, "Metals", "M", 0.05, 0.10, 0.18),
    (7, "Banking", "K", 0.25, 0.35, 0.45),
    (90, "Narrow", "N", 0.06, 0.07, 0.18),
]

DEC = dt.date(2023, 12, 1)
NOV = dt.date(2023, 11, 1)
JAN = dt.date(2023, 1, 1)


def month(y, m, d=1):
    return dt.date(y, m, d)


def tables(spark, snapshots=(), companies=None, sectors=POLICY, filings=(), uploads=(),
           policies=()):
    """Tables from row tuples.  Snapshot rows are (company, month, total,
    national, band); without ``companies`` every snapshot company is a Small
    company of sector 1 named after its id."""
    if companies is None:
        ids = sorted({r[0] for r in snapshots})
        companies = [(c, f"Co {c}", "City", 1, "Small") for c in ids]
    return Tables(
        sectors=spark.createDataFrame(list(sectors), SECTORS),
        policies=spark.createDataFrame(list(policies), SECTOR_POLICIES),
        companies=spark.createDataFrame(list(companies), COMPANIES),
        snapshots=spark.createDataFrame(list(snapshots), SNAPSHOTS),
        filings=spark.createDataFrame(list(filings), FILINGS),
        uploads=spark.createDataFrame(list(uploads), UPLOADS),
    )
