"""Choosing the current filing of each company-month.

A company-month may be filed several times and each filing may be delivered
more than once.  The current filing is the valid one with the latest
``filed_at``, ties to the larger ``filing_id``.  It is picked with
``max(struct(filed_at, filing_id, ...))`` per key: an ordinary aggregate that
Spark combines map-side, so a company that resends in bulk never brings all
its deliveries into one task the way a per-key window would.  Repeated
deliveries are identical, so they cannot change a maximum and need no
separate de-duplication here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwise.functions.validity import is_valid_counts

KEY = ["company_id", "snapshot_month"]
FILED = ["total_headcount", "national_headcount", "band"]


def distinct_filings(filings: DataFrame) -> DataFrame:
    """One row per filing_id (repeated deliveries are identical copies)."""
    return filings.dropDuplicates(["filing_id"])


def latest_valid_filings(filings: DataFrame, columns=FILED) -> DataFrame:
    """The current valid filing of each company-month with ``filing_id``,
    ``filed_at`` and the chosen filed columns."""
    latest = F.max(F.struct("filed_at", "filing_id", *columns)).alias("w")
    return (filings.where(is_valid_counts()).groupBy(*KEY).agg(latest)
            .select(*KEY, "w.filing_id", "w.filed_at", *[f"w.{c}" for c in columns]))


def current_rows(snapshots: DataFrame, filings: DataFrame) -> DataFrame:
    """Snapshot rows after the filing feed is merged in: the current valid
    filing of a key replaces all its loaded rows; other keys keep theirs.

    Columns: the key, counts, band, ``source`` ('filing' or 'snapshot'),
    ``filing_id`` and ``filed_at`` (NULL for loaded rows).
    """
    winners = latest_valid_filings(filings).withColumn("source", F.lit("filing"))
    kept = (snapshots.join(winners.select(*KEY), KEY, "left_anti")
            .select(*KEY, *FILED, F.lit("snapshot").alias("source"),
                    F.lit(None).cast("long").alias("filing_id"),
                    F.lit(None).cast("timestamp_ntz").alias("filed_at")))
    return winners.select(*KEY, *FILED, "source", "filing_id", "filed_at").unionByName(kept)
