"""Dated policies, band periods, closed months and vintages on hand-worked tables."""

import datetime as dt

from pyspark.sql import functions as F

from bandwise.__main__ import main
from bandwise.plans import grading, history
from tests.builders import DEC, JAN, NOV, month, tables

FEB, MAR, APR, MAY = (month(2023, m) for m in (2, 3, 4, 5))


def filing(number, company, of, total, national, filed=(2023, 12, 31), hour=0):
    """A filing by the portal; its declared band is left empty, as no job here reads it."""
    return (number, company, of, total, national, None, dt.datetime(*filed, hour), "portal", None)


def companies(*ids, sector=1):
    return [(c, f"Co {c}", "City", sector, "Small") for c in ids]


def policy(number, sector, start, end, yellow, green, high):
    return (number, sector, start, end, yellow, green, high)


def grades(t):
    return {(r.company_id, r.snapshot_month): (r.policy_id, r.rule_band)
            for r in grading.policy_history_grading(t).collect()}


def test_grades_by_the_set_in_force_then(spark):
    rows = [(1, JAN, 100, 12, None), (1, month(2023, 3, 15), 100, 12, None), (1, MAY, 100, 12, None),
            (2, MAY, 0, 0, None), (3, MAY, 100, 12, None)]
    sets = [policy(1, 1, JAN, FEB, 0.02, 0.05, 0.10), policy(2, 1, FEB, MAR, 0.05, 0.20, 0.30),
            policy(3, 2, JAN, None, 0.02, 0.05, 0.10)]
    people = companies(1, 2) + companies(3, sector=9)
    t = tables(spark, rows, people, policies=sets)
    # April and May have no set; sector 9 never had one, so company 3 is left out.
    assert grades(t) == {(1, JAN): (1, "High Green"), (1, month(2023, 3, 15)): (2, "Yellow"),
                         (1, MAY): (None, None), (2, MAY): (None, None)}
    later = tables(spark, rows, people, policies=sets + [policy(4, 1, APR, None, 0.5, 0.6, 0.7)])
    assert grades(later) == grades(t) | {(1, MAY): (4, "Red"), (2, MAY): (4, None)}


def test_of_overlapping_sets_the_latest_counts(spark):
    sets = [policy(5, 1, JAN, None, 0.02, 0.05, 0.10), policy(2, 1, FEB, MAR, 0.05, 0.20, 0.30),
            policy(3, 1, FEB, FEB, 0.01, 0.02, 0.03)]
    rows = [(1, m, 100, 12, None) for m in (JAN, FEB, MAR, APR)]
    t = tables(spark, rows, companies(1), policies=sets)
    assert [grades(t)[1, m][0] for m in (JAN, FEB, MAR, APR)] == [5, 3, 2, 5]


def periods_table(spark):
    filings = [filing(1, 1, JAN, 100, 12), filing(2, 1, FEB, 100, 13), filing(3, 1, MAR, 100, 7),
               # March is corrected to Green again; April is missing; the later May filing wins.
               filing(4, 1, MAR, 100, 12, hour=1), filing(5, 1, MAY, 100, 12), filing(6, 1, MAY, 100, 50, hour=2),
               filing(7, 2, JAN, 100, 3), filing(8, 2, FEB, 0, 0), filing(9, 99, JAN, 100, 12)]
    return tables(spark, (), companies(1, 2), filings=filings)


def test_band_periods_end_with_the_band_or_a_missing_month(spark, tmp_path):
    out = str(tmp_path / "periods")
    for _ in range(2):  # a second build replaces the first
        history.company_band_periods(periods_table(spark), out)
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [
        (1, JAN, MAR, "Green", 3), (1, MAY, MAY, "Platinum", 1), (2, JAN, JAN, "Red", 1)]


def test_rows_join_the_band_in_force(spark):
    periods = history.company_band_periods(periods_table(spark))
    events = spark.createDataFrame(
        [("a", 1, month(2023, 2, 20)), ("b", 1, APR), ("c", 1, MAY), ("d", 3, JAN), ("e", None, JAN), ("f", 1, None)],
        "event string, company_id long, day date")
    got = {r.event: r.rule_band for r in history.with_band_in_force(events, periods, "day").collect()}
    assert got == {"a": "Green", "b": None, "c": "Platinum", "d": None, "e": None, "f": None}


def test_periods_cover_each_filing_once(spark, sf001):
    from bandwise import read_tables
    from bandwise.operators.filings import latest_valid_filings

    t = read_tables(spark, sf001)
    periods = history.company_band_periods(t)
    filed = latest_valid_filings(t.filings).select("company_id", "snapshot_month").join(
        periods.select("company_id").distinct(), "company_id", "left_semi")
    joined = history.with_band_in_force(filed, periods)
    assert joined.count() == filed.count() == periods.agg(F.sum("months")).first()[0]
    assert joined.where(F.col("rule_band").isNull()).count() == 0


CLOSING = [filing(1, 1, NOV, 100, 12, (2023, 12, 5)), filing(2, 1, DEC, 100, 7, (2024, 1, 5)),
           filing(3, 1, DEC, 100, 12, (2024, 1, 31)),          # at the closing time: still counts
           filing(4, 1, DEC, 100, 50, (2024, 1, 31), hour=1),  # too late
           filing(5, 2, DEC, 100, 12, (2024, 2, 1)), filing(6, 2, NOV, 100, 3, (2024, 1, 1))]


def test_close_month_freezes_what_was_filed_in_time(spark, tmp_path):
    table = str(tmp_path / "closed")
    t = tables(spark, (), companies(1, 2, 3) + companies(4, sector=77), filings=CLOSING)
    expected = [(1, DEC, "filed", 3, 100, 12, "Green", "Green"), (2, DEC, "missing", None, None, None, None, "Red"),
                (3, DEC, "missing", None, None, None, None, None)]
    for _ in range(2):
        assert sorted(tuple(r) for r in history.close_month(t, table, DEC).collect()) == expected
    history.close_month(t, table, NOV)
    more = tables(spark, (), companies(1, 2, 3), filings=CLOSING + [filing(7, 3, DEC, 10, 5, (2024, 3, 1))])
    assert sorted(tuple(r) for r in history.close_month(more, table, DEC).collect()) == expected
    stored = spark.read.parquet(table)
    assert {(r.snapshot_month, r["count"]) for r in stored.groupBy("snapshot_month").count().collect()} == {
        (DEC, 3), (NOV, 3)}


def test_close_month_from_the_command_line(spark, sf001, tmp_path):
    table = str(tmp_path / "closed")
    main(["close_month", "--data", sf001, "--table", table, "--month", "2023-06-01", "--out", str(tmp_path / "june")])
    main(["close_month", "--data", sf001, "--table", table, "--month", "2023-07-01", "--out", str(tmp_path / "july")])
    months = {r.snapshot_month for r in spark.read.parquet(table).select("snapshot_month").distinct().collect()}
    assert months == {month(2023, 6), month(2023, 7)}


def test_vintages_follow_late_and_corrected_filings(spark):
    filings = [filing(1, 1, JAN, 100, 12, (2023, 2, 10)), filing(2, 2, JAN, 100, 3, (2023, 2, 28), hour=23),
               filing(3, 2, JAN, 100, 50, (2023, 4, 1)),    # a correction, known three months after the end
               filing(4, 3, JAN, 100, 12, (2023, 3, 31)),   # late: known after two months
               filing(5, 1, JAN, 100, 1, (2024, 1, 31)),    # known after twelve months
               filing(6, 1, JAN, 100, 50, (2024, 2, 1))]    # too late for all
    got = [tuple(r)[1:] for r in history.compliance_vintages(tables(spark, (), companies(1, 2, 3), filings=filings))
           .orderBy("age_months").collect()]
    assert got == [(1, 2, 1, 50.0), (2, 3, 2, 66.7)] + [(a, 3, 3, 100.0) for a in range(3, 12)] + [(12, 3, 2, 66.7)]


def test_vintages_never_lose_companies(spark, odd):
    rows = history.run_compliance_vintages(spark, odd).orderBy("snapshot_month", "age_months").collect()
    for a, b in zip(rows, rows[1:]):
        if a.snapshot_month == b.snapshot_month:
            assert a.companies <= b.companies and a.age_months + 1 == b.age_months
