"""Band rule, exact rounding and report semantics on small hand-built rows."""

import datetime as dt
import random

import pytest

from bandwise.plans import (bands, filings, gaps, grading, loads, quality, sectors, trends,
                            workforce)
from bandwise.sources import uploads
from tests.builders import DEC, JAN, NOV, month, tables


def _by_company(df, *cols):
    return {r["company_id"]: tuple(r[c] for c in cols) for r in df.collect()}


SHARE_CASES = [
    # company, sector, total, national, share bp, percent, rule band
    (1, 1, 100, 0, 0, 0.0, "Red"),
    (2, 1, 100, 5, 500, 5.0, "Red"),
    (3, 1, 100, 6, 600, 6.0, "Yellow"),
    (4, 1, 100, 10, 1000, 10.0, "Green"),
    (5, 1, 100, 18, 1800, 18.0, "High Green"),
    (6, 1, 100, 40, 4000, 40.0, "Platinum"),
    (7, 7, 100, 39, 3900, 39.0, "Green"),
    (8, 7, 100, 42, 4200, 42.0, "Platinum"),         # Platinum below the sector's own High Green bound
    (9, 1, 100000, 39999, 4000, 40.0, "High Green"),  # the ratio is not rounded before grading
    (10, 1, 13, 7, 5385, 53.9, "Platinum"),           # rounded to 4 decimals, then to 1
    (11, 1, 800, 57, 713, 7.1, "Yellow"),             # half away from zero at the fourth decimal
    (12, 1, 0, 0, None, None, None),                  # no staff: no share, no band
]


@pytest.fixture(scope="module")
def share_tables(spark):
    rows = [(c, DEC, total, nat, "Red") for c, _, total, nat, *_ in SHARE_CASES]
    companies = [(c, f"Co {c}", "City", s, "Small") for c, s, *_ in SHARE_CASES]
    return tables(spark, rows, companies)


def test_rule_band_and_share(share_tables):
    bands_ = _by_company(grading.classify_band(share_tables), "rule_band")
    pct = _by_company(workforce.headcount_snapshot(share_tables), "national_pct")
    graded = _by_company(loads.graded_rows(loads.grading_reasons(share_tables, share_tables.snapshots)),
                         "share_bp")
    for c, _, _, _, bp, percent, band in SHARE_CASES:
        assert bands_[c] == (band,), c
        assert pct[c] == (percent,), c
        if bp is not None:
            assert graded[c] == (bp,), c
    assert 12 not in graded


def test_raised_thresholds_regrade_history(spark, share_tables):
    policy = spark.createDataFrame([(1, 0.07, 0.11, 0.19)], "sector_id long, yellow double, green double, high_green double")
    moves = {(r.old_band, r.new_band): r.num_rows
             for r in grading.policy_change_impact(share_tables, policy).collect()
             if r.sector_name == "Building"}
    assert moves[("Yellow", "Red")] == 1      # 6 of 100 falls below 7 percent
    assert moves[("Green", "Yellow")] == 1    # 10 of 100 falls below 11 percent
    assert moves[("High Green", "Green")] == 1


RISK_CASES = [
    # company, sector, previous national, current national, stored band, change, flag (None: no row)
    (1, 2, 70, 59, "Yellow", -1.1, "At risk: near Red"),
    (2, 2, 70, 60, "Yellow", -1.0, "Stable"),          # exactly on the margin is not inside it
    (3, 2, 50, 40, "Red", -1.0, "Stable"),
    (4, 2, 120, 101, "Green", -1.9, "Stable"),         # Green is measured from the Yellow bound
    (5, 90, 90, 75, "Green", -1.5, "At risk: near Yellow"),
    (6, 2, 60, 60, "Yellow", None, None),              # no fall, no row
]


def test_downgrade_risk_flags(spark):
    rows = [(c, NOV, 1000, p, "Green") for c, _, p, *_ in RISK_CASES]
    rows += [(c, DEC, 1000, n, b) for c, _, _, n, b, *_ in RISK_CASES]
    companies = [(c, f"Co {c}", "City", s, "Small") for c, s, *_ in RISK_CASES]
    got = _by_company(gaps.downgrade_risk(tables(spark, rows, companies)), "change_pp", "risk_flag")
    expected = {c: (chg, flag) for c, *_, chg, flag in RISK_CASES if flag}
    assert got == expected


def test_hire_gap_is_exact(spark):
    companies = [(1, "Co 1", "City", 90, "Small"), (2, "Co 2", "City", 1, "Large")]
    t = tables(spark, [(1, DEC, 100, 5, "Red"), (2, DEC, 758, 48, "Yellow")], companies)
    got = _by_company(gaps.hire_gap(t), "national_needed", "hire_gap")
    assert got == {1: (7, 2), 2: (76, 28)}     # 100 x 0.07 is 7, not 8
    growth = _by_company(gaps.hire_gap_with_growth(t), "replacements", "additions")
    assert growth[2] == (28, 31)
    # Hiring the additions reaches Green and one fewer does not.
    assert 10000 * (48 + 31) >= 1000 * (758 + 31) and 10000 * (48 + 30) < 1000 * (758 + 30)


def test_mean_and_pooled_shares_differ(spark):
    t = tables(spark, [(1, DEC, 10, 5, "Platinum"), (2, DEC, 990, 99, "Green")])
    bench = sectors.sector_benchmark(t).first()
    pooled = workforce.workforce_by_sector(t).first()
    assert (bench.avg_pct, bench.min_pct, bench.max_pct) == (30.0, 10.0, 50.0)
    assert pooled.national_pct == 10.4


def test_lag_spans_missing_month_and_grid_flags_it(spark):
    t = tables(spark, [(1, JAN, 100, 10, "Green"), (1, month(2023, 3), 100, 13, "Green")])
    changes = [r.change_pp for r in trends.month_over_month(t).orderBy("snapshot_month").collect()]
    assert changes == [None, 3.0]
    grid = {r.snapshot_month: r.missing for r in quality.panel_grid(t, JAN, month(2023, 3)).collect()}
    assert grid == {JAN: False, month(2023, 2): True, month(2023, 3): False}


def test_ties_go_to_earliest_month_and_lowest_ids(spark):
    same = [(1, month(2023, m), 100, 20, "Green") for m in (3, 1, 2)]
    best = trends.best_worst_month(tables(spark, same)).first()
    assert best.best_month == best.worst_month == JAN
    six = tables(spark, [(c, DEC, 500, 50, "Green") for c in (6, 3, 5, 1, 4, 2)])
    top = [r.company_id for r in workforce.largest_employers(six).orderBy("position").collect()]
    assert top == [1, 2, 3, 4, 5]


def test_companies_sharing_a_name_stay_apart(spark):
    companies = [(1, "Same", "City", 1, "Small"), (2, "Same", "City", 1, "Small")]
    t = tables(spark, [(1, DEC, 100, 10, "Green"), (2, DEC, 100, 20, "High Green")], companies)
    assert trends.best_worst_month(t).count() == 2
    assert quality.duplicate_company_names(t).first().company_ids == [1, 2]


def test_unknown_label_is_non_compliant_and_unchanged(spark):
    t = tables(spark, [(1, JAN, 100, 10, "Blue"), (1, DEC, 100, 4, "Blue"), (2, DEC, 100, 4, "Red"),
                       (3, DEC, 100, 4, None), (4, DEC, 100, 4, " red")])
    summary = {r.compliance_status: r.num_companies for r in bands.compliance_summary(t).collect()}
    assert summary == {"Non-Compliant": 4}
    rate = sectors.sector_compliance_rate(t, DEC, DEC).first()
    assert (rate.observations, rate.compliant_rows) == (4, 0)
    assert [r.company_id for r in gaps.hire_gap(t).collect()] == [2]
    assert sectors.noncompliance_by_sector(t).first().noncompliant_rows == 1
    assert trends.band_movement(t).first().movement == "Unchanged"


def test_empty_month_gives_empty_reports(spark):
    t = tables(spark, [(1, JAN, 100, 10, "Green")])
    empty = month(2020, 6)
    for report in (workforce.headcount_snapshot, bands.band_distribution, gaps.hire_gap,
                   sectors.sector_benchmark, bands.compliance_summary):
        df = report(t, empty)
        assert df.count() == 0 and len(df.columns) > 1


def test_validation_finds_one_violation_each(spark):
    companies = [(1, "Co 1", None, 1, "Small"), (2, "Co 2", "City", 99, "Small"),
                 (3, "Co 3", "City", 1, "Huge")]
    snapshots = [(1, DEC, 100, 10, "Green"), (1, DEC, 100, 10, "Green"), (3, DEC, 100, 10, "Green")]
    got = {(r.table_name, r.rule, r.column_name): r.violations
           for r in quality.validate_inputs(tables(spark, snapshots, companies)).collect()}
    assert got == {("companies", "not_null", "city"): 1, ("companies", "orphan", "sector_id"): 1,
                   ("companies", "domain", "size_cat"): 1,
                   ("monthly_snapshots", "duplicate_key", "company_id,snapshot_month"): 1}


def test_size_label_is_never_derived(spark):
    companies = [(1, "Co 1", "City", 1, "Small")]
    t = tables(spark, [(1, DEC, 600, 60, "Green")], companies)
    assert grading.classify_band(t).first().rule_band == "Green"
    assert sectors.compliance_by_size(t).first().size_cat == "Small"


def test_upload_lines_parse_or_quarantine(spark):
    at = dt.datetime(2024, 1, 5, 8, 0)
    # Made-up upload lines, deliberately malformed for the test.
    lines = ["﻿company_id,snapshot_month,total_headcount,national_headcount,band",
             "7,2023-12-01,100,10,Green\r", ' 8 , 2023-12-01 , 50 , 5 , "Yellow" ', "9,2023-12-01,40,4,",
             "", "10,01/12/2023,40,4,Red", "11,2023-12-01,n/a,4,Red", "12,2023-12-01,40,4",
             "13,2023-12-01,40,4,Red,x", "14,2023-12-01,-40,4,Red", "15,2023-12-01,40,41,Red",
             "16,2023-12-15,40,4,Red", "7,2023-12-01,100,10,Green\r"]
    rows = [(i + 1, "u.csv", i + 1, line, at) for i, line in enumerate(lines)]
    t = tables(spark, uploads=rows)
    parsed = {r.line_no: (r.company_id, r.total_headcount, r.national_headcount, r.band)
              for r in uploads.parse_filing_uploads(t).collect()}
    assert parsed == {2: (7, 100, 10, "Green"), 3: (8, 50, 5, "Yellow"), 4: (9, 40, 4, None),
                      13: (7, 100, 10, "Green")}
    reasons = {r.line_no: r.reason for r in uploads.classified_lines(t.uploads).collect() if r.reason}
    assert reasons == {6: "bad_month", 7: "bad_count", 8: "field_count", 9: "field_count",
                       10: "nonpositive_total", 11: "national_out_of_range", 12: "bad_month"}


def _filing(fid, company, mon, total, national, filed, band="Green"):
    return (fid, company, mon, total, national, band, filed, "portal", None)


def test_merge_is_idempotent_and_order_free(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 10)
    feed = [_filing(1, 1, DEC, 100, 10, t0), _filing(2, 1, DEC, 100, 30, t0 + dt.timedelta(days=9)),
            _filing(3, 1, DEC, 100, 20, t0 + dt.timedelta(days=9)),   # same time, larger id wins
            _filing(3, 1, DEC, 100, 20, t0 + dt.timedelta(days=9)),   # a repeated delivery
            _filing(4, 2, DEC, 0, 0, t0),                              # invalid: changes nothing
            _filing(5, None, DEC, 10, 1, t0)]
    snaps = [(1, DEC, 100, 5, "Red"), (1, DEC, 100, 6, "Red"), (2, DEC, 50, 5, "Yellow")]
    t = tables(spark, snaps, filings=feed)
    merged = filings.merge_filings_into_snapshots(t, str(tmp_path / "a"))
    rows = sorted((r.company_id, r.national_headcount, r.source, r.filing_id) for r in merged.collect())
    assert rows == [(1, 20, "filing", 3), (2, 5, "snapshot", None)]
    shuffled = feed[:]
    random.Random(3).shuffle(shuffled)
    again = tables(spark, snaps, filings=shuffled).with_tables(
        snapshots=merged.select("company_id", "snapshot_month", "total_headcount",
                                "national_headcount", "band"))
    remerged = filings.merge_filings_into_snapshots(again, str(tmp_path / "b"))
    assert sorted(map(tuple, remerged.collect())) == sorted(map(tuple, merged.collect()))
    rejected = {r.filing_id: r.reason for r in filings.filing_rejections(t).collect()}
    assert rejected == {4: "nonpositive_total", 5: "missing_company"}


def test_late_filing_deadline(spark):
    # December is due 30 days after 1 January, at 00:00 of 31 January.
    feed = [_filing(1, 1, DEC, 10, 1, dt.datetime(2024, 1, 30, 23, 0)),   # on time
            _filing(2, 2, DEC, 10, 1, dt.datetime(2024, 1, 31, 0, 0, 1)),  # just late
            _filing(3, 3, DEC, 10, 1, dt.datetime(2024, 3, 5, 12, 0))]
    got = {r.company_id: (r.due_at, r.days_late) for r in filings.late_filings(tables(spark, filings=feed)).collect()}
    assert got == {2: (dt.datetime(2024, 1, 31), 0), 3: (dt.datetime(2024, 1, 31), 34)}


def test_streaks_end_at_gaps_and_compliant_months(spark):
    months = {1: "Red", 2: "Red", 3: "Green", 4: "Red", 5: "Yellow", 6: "Red", 8: "Red", 9: "Red", 10: "Red"}
    rows = [(1, month(2023, m), 100, 1, b) for m, b in months.items()]
    rows.append((1, month(2023, 3), 100, 1, "Red"))   # one non-compliant copy makes March non-compliant
    r = trends.noncompliant_streaks(tables(spark, rows)).first()
    assert (r.noncompliant_months, r.longest_run, r.run_start, r.run_end) == (9, 6, JAN, month(2023, 6))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from bandwise import read_tables
    t = read_tables(spark, sf001)
    split = t.with_tables(snapshots=t.snapshots.repartition(13), companies=t.companies.repartition(5))
    for report in (sectors.sector_benchmark, trends.best_worst_month, gaps.hire_gap):
        assert sorted(map(tuple, report(t).collect())) == sorted(map(tuple, report(split).collect()))


def test_city_variants_ignore_any_white_space(spark):
    companies = [(k, f"Co {k}", city, 1, "Small") for k, city in enumerate(["Ras Sarab", "Ras Sarab\t", "\u00a0ras  sarab"])]
    row = quality.city_name_variants(tables(spark, companies=companies)).collect()
    assert [(r.city_key, r.num_companies) for r in row] == [("ras sarab", 3)]


def test_upload_line_loses_one_carriage_return(spark):
    # A made-up line that ends in two.
    line = "7,2023-12-01,100,10,Green\r\r"
    text = uploads.classified_lines(tables(spark, uploads=[(1, "u.csv", 1, line, dt.datetime(2024, 1, 5))]).uploads)
    assert text.first().text == line[:-1]


def test_a_cluster_session_needs_a_shared_folder():
    import pytest
    from types import SimpleNamespace
    from bandwise.session import shared_dir
    remote = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None),
                             sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(remote)


def test_hire_gap_is_unknown_if_a_count_is(spark):
    rows = [(1, DEC, 100, None, "Red"), (2, DEC, None, 3, "Red"), (3, DEC, 100, 3, "Red")]
    got = _by_company(gaps.hire_gap(tables(spark, rows)), "national_needed", "hire_gap")
    assert got == {1: (None, None), 2: (None, None), 3: (10, 7)}


def test_clean_tables_have_no_violations(spark, tmp_path):
    t = tables(spark, [(1, DEC, 100, 10, "Green")])
    assert quality.validate_inputs(t, str(tmp_path / "quarantine")).collect() == []
