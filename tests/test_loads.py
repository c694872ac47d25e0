"""Graded-table loads and quarantines on hand-built tables."""

from pyspark.sql import functions as F

from bandwise.plans import loads, quality
from tests.builders import DEC, NOV, month, tables

ROWS = [
    (1, NOV, 100, 10, "Green"), (1, DEC, 100, 12, "Green"), (1, DEC, 100, 12, "Green"),  # a repeat stays
    (2, DEC, 0, 0, "Red"),                  # no staff
    (2, month(2023, 12, 15), 50, 5, "Red"),  # not a first of month
    (3, DEC, 40, 50, "Red"),                # more nationals than staff
    (4, DEC, 40, None, "Red"),              # missing count
    (99, DEC, 40, 4, "Red"),                # unknown company
    (5, DEC, 40, 4, "Red"),                 # company of an unknown sector
]
COMPANIES = [(c, f"Co {c}", "City", 1, "Small") for c in (1, 2, 3, 4)] + [(5, "Co 5", "City", 77, "Small")]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_grades_valid_rows_and_quarantines_the_rest(spark, tmp_path):
    t = tables(spark, ROWS, COMPANIES)
    graded = loads.load_graded_snapshots(t, str(tmp_path))
    assert sorted((r.company_id, r.snapshot_month, r.share_bp, r.rule_band, r.snapshot_key)
                  for r in graded.collect()) == [
        (1, NOV, 1000, "Green", 1202311), (1, DEC, 1200, "Green", 1202312),
        (1, DEC, 1200, "Green", 1202312)]
    reasons = sorted(r.reason for r in spark.read.parquet(str(tmp_path / "quarantine")).collect())
    assert reasons == ["missing_count", "month_not_first_day", "national_out_of_range",
                       "nonpositive_total", "unknown_company", "unknown_sector"]
    report = {r.table_name: r.row_count for r in spark.read.parquet(str(tmp_path / "load_report")).collect()}
    assert report["graded"] == 3 and report["quarantine"] == 6 and report["monthly_snapshots"] == 9
    # Partitioned by month on disk.
    assert sorted(p.name for p in (tmp_path / "graded").iterdir() if p.is_dir()) == [
        "snapshot_month=2023-11-01", "snapshot_month=2023-12-01"]


def test_rerun_writes_the_same_table(spark, tmp_path):
    t = tables(spark, ROWS, COMPANIES)
    first = _rows(loads.load_graded_snapshots(t, str(tmp_path)))
    assert _rows(loads.load_graded_snapshots(t, str(tmp_path))) == first


def test_append_month_replaces_only_that_month_and_is_repeatable(spark, tmp_path):
    t = tables(spark, ROWS, COMPANIES)
    loads.load_graded_snapshots(t, str(tmp_path))
    table = str(tmp_path / "graded")
    revised = tables(spark, [(1, DEC, 100, 40, "Platinum"), (2, DEC, 100, 2, "Red")], COMPANIES)
    for _ in range(2):
        new = loads.append_month(revised, table, DEC)
    assert sorted((r.company_id, r.rule_band) for r in new.collect()) == [(1, "Platinum"), (2, "Red")]
    stored = spark.read.parquet(table)
    assert stored.where(F.col("snapshot_month") == DEC).count() == 2
    assert stored.where(F.col("snapshot_month") == NOV).count() == 1


def test_append_month_without_valid_rows_empties_it(spark, tmp_path):
    t = tables(spark, ROWS, COMPANIES)
    loads.load_graded_snapshots(t, str(tmp_path))
    table = str(tmp_path / "graded")
    nothing_valid = tables(spark, [(1, DEC, 0, 0, "Red")], COMPANIES)
    assert loads.append_month(nothing_valid, table, DEC).count() == 0
    stored = spark.read.parquet(table)
    assert stored.where(F.col("snapshot_month") == DEC).count() == 0
    assert stored.where(F.col("snapshot_month") == NOV).count() == 1
    quarantined = spark.read.parquet(f"{table}_quarantine/snapshot_month={DEC}")
    assert [r.reason for r in quarantined.collect()] == ["nonpositive_total"]


def test_validation_quarantine_holds_each_violating_row(spark, tmp_path):
    t = tables(spark, ROWS, COMPANIES)
    counts = {(r.table_name, r.rule, r.column_name): r.violations
              for r in quality.validate_inputs(t, str(tmp_path)).collect()}
    stored = spark.read.parquet(str(tmp_path))
    by_rule = {(r.table_name, r.rule, r.column_name): r["count"]
               for r in stored.groupBy("table_name", "rule", "column_name").count().collect()}
    assert {k: n for k, n in by_rule.items() if k[1] != "duplicate_key"} == {
        k: n for k, n in counts.items() if k[1] != "duplicate_key"}
    assert counts[("monthly_snapshots", "orphan", "company_id")] == 1
    assert counts[("monthly_snapshots", "domain", "snapshot_month")] == 1
    assert counts[("companies", "orphan", "sector_id")] == 1


def test_quarantine_holds_all_rows_of_a_repeated_key(spark, tmp_path):
    rows = [(1, DEC, 100, 10, None), (1, DEC, 100, 11, "Green"), (1, DEC, 100, 11, "Green")]
    counts = {r.rule: r.violations for r in quality.validate_inputs(tables(spark, rows), str(tmp_path)).collect()}
    assert counts == {"duplicate_key": 1, "not_null": 1}
    kept = spark.read.parquet(str(tmp_path)).where("rule = 'duplicate_key'").collect()
    assert len(kept) == 3 and any('"band":null' in r.row for r in kept)
