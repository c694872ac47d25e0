"""Constraint checks that the Parquet inputs cannot enforce themselves.

Each check returns the offending rows with a ``rule`` and ``column_name``, so
the same rows can be counted and written to a quarantine.  Rows of a repeated key
carry that ``key``, so keys can be counted too.  NULL values fail
only ``not_null``; the other checks treat them as passing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwise.functions.validity import is_first_of_month

SIZE_LABELS = ["Small", "Medium", "Large"]


def _json(columns: list[str]):
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row")


def _tag(rows: DataFrame, rule: str, column: str, columns: list[str], key=None) -> DataFrame:
    return rows.select(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), _json(columns),
                       (F.lit(None).cast("string") if key is None else key).alias("key"))


def row_violations(df: DataFrame, domain: list[tuple[str, object]] = ()) -> DataFrame:
    """Every NULL column (``not_null``) and every failed ``(column, allowed)``
    domain rule of each row, in one pass over ``df``: the failed checks of a
    row are gathered into an array and exploded.  A NULL outcome of ``allowed``
    passes, so NULL values fail only ``not_null``."""
    checks = [(F.col(c).isNull(), "not_null", c) for c in df.columns]
    checks += [(~F.coalesce(allowed, F.lit(True)), "domain", c) for c, allowed in domain]
    failed = F.filter(F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"),
                                                       F.lit(col).alias("column_name")))
                                 for cond, rule, col in checks]), lambda x: x.isNotNull())
    rows = df.select(F.explode(failed).alias("v"), _json(df.columns))
    return rows.select("v.rule", "v.column_name", "row", F.lit(None).cast("string").alias("key"))


def duplicate_key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """All rows whose key (all parts non-NULL) occurs more than once."""
    present = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    repeated = present.groupBy(*keys).agg(F.count("*").alias("copies")).where(F.col("copies") > 1).select(*keys)
    return _tag(present.join(repeated, keys), "duplicate_key", ",".join(keys), df.columns, _json(keys))


def orphan_violations(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key is missing from the parent."""
    rows = child.where(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti")
    return _tag(rows, "orphan", key, child.columns)


def input_violations(sectors: DataFrame, companies: DataFrame,
                     snapshots: DataFrame) -> dict[str, list[DataFrame]]:
    """All violations of the three tables, by table name: per table one pass
    for the row checks, one aggregate for duplicate keys and one anti-join for
    orphans."""
    return {
        "sectors": [row_violations(sectors), duplicate_key_violations(sectors, ["sector_id"])],
        "companies": [
            row_violations(companies, [("size_cat", F.col("size_cat").isin(SIZE_LABELS))]),
            duplicate_key_violations(companies, ["company_id"]),
            orphan_violations(companies, sectors, "sector_id"),
        ],
        "monthly_snapshots": [
            row_violations(snapshots, [
                ("total_headcount", F.col("total_headcount") > 0),
                ("national_headcount", (F.col("national_headcount") >= 0)
                 & (F.col("national_headcount") <= F.col("total_headcount"))),
                ("snapshot_month", is_first_of_month()),
            ]),
            duplicate_key_violations(snapshots, ["company_id", "snapshot_month"]),
            orphan_violations(snapshots, companies, "company_id"),
        ],
    }


def tagged(violations: dict[str, list[DataFrame]]) -> DataFrame:
    """All violations as one table of (table_name, rule, column_name, row, key)."""
    parts = [v.select(F.lit(table).alias("table_name"), "rule", "column_name", "row", "key")
             for table, checks in violations.items() for v in checks]
    return reduce(DataFrame.unionByName, parts)
