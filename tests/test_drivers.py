"""Drivers, recovery and peers on hand-worked tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bandwise.plans import drivers, peers
from bandwise.sources import uploads
from tests.builders import DEC, JAN, month, tables
from tests.test_history import companies, filing


def changes(t, **months):
    return {r.component: (r.companies, r.contribution_pp) for r in drivers.share_change_drivers(t, **months).collect()}


def test_parts_of_the_share_change_add_up(spark):
    filings = [filing(1, 1, JAN, 100, 10), filing(2, 1, DEC, 300, 60), filing(3, 2, JAN, 100, 30),
               filing(4, 3, DEC, 100, 20), filing(5, 1, DEC, 1, 1, (2023, 1, 1)), filing(6, None, DEC, 100, 99)]
    got = changes(tables(spark, filings=filings))
    # Weights of company 1: 0.5 then 0.75; shares 0.1 then 0.2; overall 0.2 both times.
    assert {k: v[0] for k, v in got.items()} == {"own_change": 1, "staff_shift": 1, "joined": 1, "left": 1}
    assert got["own_change"][1] == pytest.approx(100 * 0.625 * 0.1)
    assert got["staff_shift"][1] == pytest.approx(100 * 0.25 * (0.15 - 0.2))
    assert got["joined"][1] == pytest.approx(0) and got["left"][1] == pytest.approx(-100 * 0.5 * 0.1)
    assert sum(v[1] for v in got.values()) == pytest.approx(0)
    assert changes(tables(spark, filings=filings), start="2020-01-01") == {}


def test_parts_add_up_on_real_tables(spark, sf001):
    from bandwise import read_tables
    from bandwise.operators.filings import latest_valid_filings

    t = read_tables(spark, sf001)
    share = {r.snapshot_month: r.s for r in latest_valid_filings(t.filings).groupBy("snapshot_month").agg(
        (F.sum("national_headcount") / F.sum("total_headcount")).alias("s")).collect()}
    parts = changes(t)
    assert sum(v[1] for v in parts.values()) == pytest.approx(100 * (share[DEC] - share[JAN]))


def test_compliance_drivers_measure_variance_between_groups(spark):
    people = [(1, "A", "North", 1, "Small"), (2, "B", "North", 2, "Small"), (3, "C", "South", 1, None),
              (4, "D", "South", 2, None)]
    rows = [(c, DEC, 10, 1, band) for c, band in ((1, "Green"), (2, "Green"), (3, "Red"), (4, " Green "))]
    got = {r.attribute: (r.num_groups, r.explained_share)
           for r in drivers.compliance_drivers(tables(spark, rows, people)).collect()}
    # City and size decide compliance; both sectors comply alike.
    assert got == {"city": (2, 1.0), "size": (2, 1.0), "sector": (2, 0.0)}
    alike = drivers.compliance_drivers(tables(spark, rows[:2], people)).collect()
    assert [r.explained_share for r in alike] == [None] * 3
    assert drivers.compliance_drivers(tables(spark, rows, people), start="2030-01-01").collect() == []


def months_of(company, start, bands):
    return [(company, month(2023, start + i), 10, 1, band) for i, band in enumerate(bands) if band != "-"]


def curve(t):
    return [(r.months_below, r.at_risk, r.recovered, pytest.approx(r.still_below))
            for r in drivers.recovery_curve(t).orderBy("months_below").collect()]


def test_unfinished_spells_count_while_seen(spark):
    G, R = "Green", "Red"
    recovered = months_of(1, 1, [G, R, G, R, R, G]) + months_of(2, 1, [G, None, "Blue", G])
    unfinished = months_of(3, 1, [G, R, R, R]) + months_of(4, 1, [G, R, "-", G])
    no_start = months_of(5, 1, [R, R, G]) + months_of(6, 1, [G, "-", R, G])
    whole = curve(tables(spark, recovered + unfinished + no_start))
    # Spells: 1 (recovers), 2 (recovers), 2 (recovers), 3 (end unseen), 1 (end unseen).
    assert whole == [(1, 5, 1, 0.8), (2, 3, 2, 0.8 / 3), (3, 1, 0, 0.8 / 3)]
    assert curve(tables(spark, recovered + no_start)) == [(1, 3, 1, 2 / 3), (2, 2, 2, 0.0)]


def test_any_bad_row_makes_a_month_below(spark):
    rows = months_of(1, 1, ["Green", "Green", "Green"]) + [(1, month(2023, 2), 10, 1, "Red")]
    assert curve(tables(spark, rows)) == [(1, 1, 1, 0.0)]


def test_peer_positions_and_median(spark):
    counts = [(1, 50), (2, 30), (3, 30), (4, 10), (4, 10), (5, None)]
    rows = [(c, DEC, 100, n, None) for c, n in counts]
    people = companies(1, 2, 3, 4, 5) + companies(6, sector=2)
    got = peers.peer_benchmark(tables(spark, rows + [(6, DEC, 100, 20, None)], people)).collect()
    assert sorted((r.company_id, r.national_pct, r.position, r.peers, r.median_gap_pp) for r in got) == [
        (1, 50.0, 1, 5, 20.0), (2, 30.0, 2, 5, 0.0), (3, 30.0, 2, 5, 0.0), (4, 10.0, 4, 5, -20.0),
        (4, 10.0, 4, 5, -20.0), (6, 20.0, 1, 1, 0.0)]


def gap_rows():
    # At a Green bound of 10 percent, 1,000 staff without nationals owe 100 hires, and so on.
    return [(c, DEC, 10 * gap, 0, "Red") for c, gap in ((4, 30), (2, 30), (1, 100), (3, 30), (3, 30), (5, 1))] + [
        (6, DEC, 1000, 0, "Blue"), (7, DEC, None, 0, "Red")]


def test_fewest_companies_with_most_of_the_gap(spark, tmp_path):
    t = tables(spark, gap_rows())
    got = peers.hire_gap_concentration(t, str(tmp_path / "a"), portion=0.7).orderBy("position").collect()
    assert [(r.position, r.company_id, r.hire_gap, r.cumulative_gap, r.cumulative_pct) for r in got] == [
        (1, 1, 100, 100, 45.2), (2, 2, 30, 130, 58.8), (3, 3, 30, 160, 72.4)]
    assert peers.hire_gap_concentration(t, str(tmp_path / "b"), portion=1.0).count() == 6


def test_no_window_orders_all_rows(spark, tmp_path):
    df = peers.hire_gap_concentration(tables(spark, gap_rows()), str(tmp_path / "c"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if " Window [" in line]
    # Windows over rows are split by range; the others see one row of sums for each range.
    over_rows = [line for line in windows if "hire_gap" in line or "row_number" in line]
    assert over_rows and all("windowspecdefinition(_range" in line for line in over_rows)
    assert all("sum(_sum" in line or "sum(_rows" in line for line in windows if line not in over_rows)


def test_uploads_are_reconciled_with_the_feed(spark):
    def line(number, text):
        return (number, "f.csv", number, text, dt.datetime(2024, 1, 1))

    lines = [line(1, "﻿company_id,snapshot_month,total_headcount,national_headcount,band"),
             line(2, "1,2023-12-01,100,12,Green\r"), line(3, '"1", 2023-12-01 ,100,13,'),
             line(4, "2,2023-12-01,100,12,Green"), line(5, "1,2023-12-01,100,12,Green"), line(6, "1,2023-12-02,9,1,"),
             line(7, "3,2023-12-01,5,1,")]
    filings = [filing(n, 1, DEC, 100, 12) for n in range(50)] + [filing(90, 1, DEC, 100, 11), filing(91, 3, DEC, None, 1)]
    got = uploads.reconcile_uploads(tables(spark, uploads=lines, filings=filings)).collect()
    assert sorted((r.line_id, r.status) for r in got) == [
        (2, "agrees"), (3, "differs"), (4, "missing"), (5, "agrees"), (7, "differs")]
