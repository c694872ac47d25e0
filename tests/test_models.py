"""Approximate statistics against exact brute force, and the models against
held-out accuracy and direct numeric checks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bandwise import read_tables
from bandwise.operators.markov import cesaro_limit, long_run_shares
from bandwise.plans import approx, models, suite, trends
from tests.oracle import duck


@pytest.fixture(scope="module")
def t(spark, sf001):
    return read_tables(spark, sf001)


def _within_rank(sorted_values, value, q):
    n = len(sorted_values)
    slack = max(1, 0.01 * n)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - q * n) <= slack for p in positions)


def test_sector_share_quantiles_hold_rank_bound(sf001, t):
    got = approx.approx_sector_share_quantiles(t).toPandas()
    exact = duck(sf001).sql("""
        SELECT k.sector_name, CASE WHEN s.total_headcount > 0 THEN
               sign(s.national_headcount) * ((2 * abs(10000 * s.national_headcount) + s.total_headcount)
               // (2 * s.total_headcount)) END AS bp
        FROM monthly_snapshots s JOIN companies c USING (company_id) JOIN sectors k ON k.sector_id = c.sector_id
        WHERE s.snapshot_month = DATE '2023-12-01'""").df().dropna()
    for row in got.itertuples():
        values = sorted(exact[exact.sector_name == row.sector_name].bp)
        assert row.n_rows == len(values)
        for q, v in [(0.25, row.p25_bp), (0.5, row.p50_bp), (0.75, row.p75_bp), (0.9, row.p90_bp)]:
            assert _within_rank(values, v, q)


def test_headcount_quantiles_hold_rank_bound(sf001, t):
    got = approx.approx_headcount_quantiles_by_size(t).toPandas()
    exact = duck(sf001).sql("""
        SELECT c.size_cat, s.total_headcount FROM monthly_snapshots s JOIN companies c USING (company_id)
        WHERE s.total_headcount IS NOT NULL""").df()
    for row in got.itertuples():
        group = exact[exact.size_cat.isna()] if row.size_cat is None else exact[exact.size_cat == row.size_cat]
        values = sorted(group.total_headcount)
        assert row.n_rows == len(values)
        assert _within_rank(values, row.p50_total, 0.5) and _within_rank(values, row.p90_total, 0.9)


def test_distinct_companies_within_five_percent(sf001, t):
    got = approx.approx_distinct_companies_by_city(t).toPandas()
    exact = duck(sf001).sql("""
        SELECT c.city, s.snapshot_month, count(DISTINCT s.company_id) AS n
        FROM monthly_snapshots s JOIN companies c USING (company_id) GROUP BY 1, 2""").df()
    got["snapshot_month"] = pd.to_datetime(got.snapshot_month)
    exact["snapshot_month"] = pd.to_datetime(exact.snapshot_month)
    merged = got.merge(exact, on=["city", "snapshot_month"], how="outer")
    assert merged.approx_companies.notna().all() and merged.n.notna().all()
    assert ((merged.approx_companies - merged.n).abs() <= np.ceil(0.05 * merged.n)).all()


def test_cesaro_limit_matches_long_average():
    # A periodic chain (0 <-> 1) with an absorbing band 2 reached from band 3.
    p = np.array([[0, 1, 0, 0], [1, 0, 0, 0], [0, 0, 1, 0], [0, 0, 0.5, 0.5]], dtype=float)
    steps, power, total = 20000, np.eye(4), np.zeros((4, 4))
    for _ in range(steps):
        power = power @ p
        total += power
    assert np.allclose(cesaro_limit(p), total / steps, atol=1e-3)


def test_band_without_moves_stays_put():
    counts = pd.DataFrame({"sector_name": ["s"] * 2, "from_band": ["Green", "Red"],
                           "to_band": ["Red", "Red"], "n": [3, 1]})
    out = long_run_shares(counts, ["Platinum", "High Green", "Green", "Yellow", "Red"], "sector_name")
    shares = dict(zip(out.band, out.long_run_share))
    assert shares["Platinum"] == pytest.approx(0.2) and shares["Yellow"] == pytest.approx(0.2)
    assert shares["Red"] == pytest.approx(0.4) and shares["Green"] == pytest.approx(0.0)


def test_stationary_shares_sum_to_one(t):
    out = models.band_stationary_shares(t).toPandas()
    assert len(out) == 5 * out.sector_name.nunique()
    assert np.allclose(out.groupby("sector_name").long_run_share.sum(), 1.0)


def test_band_drop_model_beats_chance_on_held_out_months(t):
    assert models.holdout_auc(t) > 0.7


def test_band_drop_scores_every_company_once(t):
    out = models.band_drop_classifier(t)
    assert out.count() == out.select("company_id").distinct().count() > 0
    assert out.where((F.col("drop_probability") < 0) | (F.col("drop_probability") > 1)).count() == 0


def test_forecast_point_is_last_reported_value(t):
    sums = trends.company_month_statement(t.snapshots).toPandas()
    last = sums.sort_values("snapshot_month").groupby("company_id").tail(1).set_index("company_id")
    got = models.headcount_forecast(t).toPandas().set_index("company_id")
    assert set(got.index) == set(last.index)
    assert (got.total_forecast == last.total.loc[got.index]).all()
    assert (got.national_forecast == last.national.loc[got.index]).all()
    assert (got.forecast_month > got.last_month).all()


def test_forecast_interval_covers_held_out_month(t):
    last = t.snapshots.agg(F.max("snapshot_month")).first()[0]
    history = t.with_tables(snapshots=t.snapshots.where(F.col("snapshot_month") < F.lit(last)))
    actual = trends.company_month_sums(t.snapshots.where(F.col("snapshot_month") == F.lit(last)))
    fc = models.headcount_forecast(history).where(
        (F.col("forecast_month") == F.lit(last)) & F.col("total_low").isNotNull())
    joined = fc.join(actual, "company_id").toPandas()
    inside = (joined.total >= joined.total_low) & (joined.total <= joined.total_high)
    assert len(joined) > 100 and 0.7 <= inside.mean() <= 0.95


def test_report_suite_writes_all_reports(spark, t, tmp_path):
    summary = {r.report: r.num_rows for r in suite.report_suite(t, str(tmp_path)).collect()}
    assert len(summary) == 16 and summary["hire_gap"] > 0 and summary["largest_employers"] == 5


@pytest.mark.parametrize("query", [approx.approx_sector_share_quantiles, approx.approx_distinct_companies_by_city,
                                   approx.approx_headcount_quantiles_by_size, models.band_stationary_shares,
                                   models.band_drop_classifier, models.headcount_forecast],
                         ids=lambda f: f.__name__)
def test_runs_on_odd_rows(spark, odd, query):
    rows = query(read_tables(spark, odd)).collect()
    assert rows
    if query is models.headcount_forecast:
        assert all(r.national_forecast <= r.total_forecast for r in rows)
    if query is models.band_stationary_shares:
        totals = {}
        for r in rows:
            totals[r.sector_name] = totals.get(r.sector_name, 0) + r.long_run_share
        assert all(abs(v - 1) < 1e-9 for v in totals.values())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_transition_counts_equal_explicit_pairs(spark, request, which):
    path = request.getfixturevalue(which)
    got = {(r.sector_name, r.from_band, r.to_band): r.n
           for r in models.band_transitions(read_tables(spark, path)).collect()}
    bands_ = "('Platinum', 'High Green', 'Green', 'Yellow', 'Red')"
    expected = {(s, a, b): n for s, a, b, n in duck(path).sql(f"""
        SELECT k.sector_name, x.band, y.band, count(*)
        FROM monthly_snapshots x
        JOIN monthly_snapshots y ON y.company_id = x.company_id
         AND y.snapshot_month = CAST(x.snapshot_month + INTERVAL 1 MONTH AS DATE)
        JOIN companies c ON c.company_id = x.company_id JOIN sectors k ON k.sector_id = c.sector_id
        WHERE day(x.snapshot_month) = 1 AND day(y.snapshot_month) = 1
          AND x.band IN {bands_} AND y.band IN {bands_}
        GROUP BY 1, 2, 3""").fetchall()}
    assert got == expected


def test_months_loaded_twice_count_once(spark):
    import math

    from bandwise.plans.scorecard import company_scorecard
    from tests.builders import DEC, NOV, tables
    rows = [(1, NOV, 90, 2, "Red"), (1, DEC, 100, 2, "Red"), (1, DEC, 100, 2, "Red"),
            (2, DEC, 100, 4, "Red"), (2, DEC, 100, 3, "Red")]
    t = tables(spark, rows)
    forecast = {r.company_id: (r.total_forecast, r.national_forecast) for r in models.headcount_forecast(t).collect()}
    assert forecast == {1: (100, 2), 2: (100, 4)}
    # Green needs 10 of 100 staff.
    assert {r.company_id: r.latest_hire_gap for r in company_scorecard(t).collect()} == {1: 8, 2: 6}
    assert {r.log_total for r in models.company_month_features(t).where("snapshot_month = '2023-12-01'").collect()} == {
        math.log1p(100)}


def test_scorecard_reduces_rows_before_it_joins_names(spark):
    from bandwise.plans.scorecard import company_scorecard
    from tests.builders import NOV, tables
    plan = company_scorecard(tables(spark, [(1, NOV, 100, 9, "Red")]))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "company_name" in line]
