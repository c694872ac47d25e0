"""Company-months, filled months, unusual counts and the dashboard table, on hand-worked
tables (made up for the tests) and against SQL."""

import os

import pytest

from bandwise.plans import company_months as cm
from bandwise.plans import cube
from tests.builders import DEC, JAN, NOV, month, tables
from tests.conftest import data_root
from tests.oracle import assert_matches, rows_of
from tests.test_history import companies, filing, policy


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run, sql", [
    (cm.run_build_company_months, cm.BUILD_COMPANY_MONTHS_SQL), (cm.run_fill_missing_months, cm.FILL_MISSING_MONTHS_SQL),
    (cm.run_unusual_headcounts, cm.UNUSUAL_HEADCOUNTS_SQL), (cube.run_compliance_cube, cube.COMPLIANCE_CUBE_SQL)])
def test_results_equal_sql(spark, folder, run, sql):
    path = os.path.join(data_root(), folder)
    assert assert_matches(run(spark, path), path, sql) > 0


def test_missing_months_lie_between_their_neighbours(spark):
    filings = [filing(1, 1, month(2023, 3), 10, 1), filing(2, 1, month(2023, 6), 15, 0), filing(3, 2, JAN, 7, 7)]
    got = sorted(tuple(r) for r in cm.fill_missing_months(tables(spark, filings=filings)).collect())
    assert got == [(1, month(2023, 3), 10, 1, False), (1, month(2023, 4), 12, 1, True), (1, month(2023, 5), 13, 0, True),
                   (1, month(2023, 6), 15, 0, False), (2, JAN, 7, 7, False)]


def test_a_slipped_digit_is_flagged_by_earlier_months_only(spark):
    totals = [100, 102, 98, 100, 101, 99, 1000, 100]
    filings = [filing(i, 1, month(2023, i + 1), total, 10) for i, total in enumerate(totals)]
    got = [tuple(r) for r in cm.unusual_headcounts(tables(spark, filings=filings)).collect()]
    assert got == [(1, month(2023, 7), "total", 6, 1000, 100.0, 1.0)]
    assert cm.unusual_headcounts(tables(spark, filings=filings[1:])).collect() == []


def test_medians_are_worked_out_once(spark):
    plan = cm.unusual_headcounts(tables(spark, filings=[filing(1, 1, DEC, 10, 1)]))._jdf.queryExecution().optimizedPlan().toString()
    # Past totals, past national counts and the distances from their median are sorted.
    assert plan.count("sort_array(") + plan.count("array_sort(") == 3


def test_an_update_equals_a_new_build(spark, tmp_path):
    policies = [policy(1, 1, month(2020, 1), None, 0.05, 0.1, 0.2)]
    loaded = [(1, NOV, 100, 9, "Red"), (1, NOV, 90, 9, "Red"), (1, DEC, 100, 12, "Green"), (2, DEC, 10, 4, None)]
    old = [filing(1, 1, DEC, 100, 3)]
    new = [filing(2, 1, DEC, 100, 15, (2024, 2, 1)), filing(3, 2, JAN, 10, 0), filing(4, 2, DEC, 0, 0)]
    make = lambda filings: tables(spark, loaded, companies=companies(1, 2), filings=filings, policies=policies)
    first = rows_of(cm.build_company_months(make(old), f"{tmp_path}/kept"))
    assert first == {(1, NOV, 90, 9, None, 1, "Green"): 1, (1, DEC, 100, 3, 1, 1, "Red"): 1, (2, DEC, 10, 4, None, 1, "Platinum"): 1}
    for _ in range(2):
        updated = rows_of(cm.update_company_months(make(old + new), make(new).filings, f"{tmp_path}/kept"))
    assert updated == rows_of(cm.build_company_months(make(old + new), f"{tmp_path}/new"))
    assert updated == {(1, NOV, 90, 9, None, 1, "Green"): 1, (1, DEC, 100, 15, 2, 1, "Green"): 1,
                       (2, DEC, 10, 4, None, 1, "Platinum"): 1, (2, JAN, 10, 0, 3, 1, "Red"): 1}


def test_subtotals_add_up(spark, tmp_path):
    people = [(1, "A", "North", 1, "Small"), (2, "B", None, 1, "Small"), (3, "C", "North", 2, None)]
    rows = [(1, DEC, 10, 4, "Green"), (1, DEC, 10, 4, "Red"), (2, DEC, None, 1, "Green"), (3, DEC, 30, 0, "green")]
    got = cube.compliance_cube(tables(spark, rows, companies=people), f"{tmp_path}/cube").collect()
    whole, = (r for r in got if not (r.by_sector or r.by_city or r.by_size))
    assert tuple(whole)[7:] == (3, 4, 2, 50, 9, 50.0, 18.0)
    no_city, = (r for r in got if (r.by_sector, r.by_city, r.by_size, r.city) == (False, True, False, None))
    assert tuple(no_city)[7:] == (1, 1, 1, None, 1, 100.0, None)
    assert sum(r.num_companies for r in got) == 8 * 3
