"""Physical plans: no Python evaluation or cartesian products in the reports,
month filters pushed into the Parquet scan, and the sector policy broadcast."""

import inspect

import pytest

from bandwise import read_tables
from bandwise.plans import approx, bands, drivers, filings, gaps, grading, history, peers, quality, sectors, trends, workforce
from bandwise.sources import uploads

ONE_MONTH = [workforce.headcount_snapshot, workforce.workforce_by_city, workforce.largest_employers,
             workforce.workforce_by_sector, bands.company_bands, bands.band_distribution,
             bands.compliance_summary, bands.sector_band_matrix, bands.share_histogram,
             gaps.hire_gap, gaps.hire_gap_with_growth, gaps.hire_gap_by_sector,
             gaps.top_hire_gap_per_sector, gaps.downgrade_risk, sectors.sector_benchmark,
             sectors.sector_median_share, peers.peer_benchmark, approx.approx_sector_share_quantiles]

WHOLE_TABLE = [bands.band_distribution_history, gaps.hire_gap_trend, gaps.downgrade_risk_history,
               grading.classify_band, grading.band_consistency, sectors.noncompliance_by_sector,
               sectors.sector_compliance_rate, sectors.sector_compliance_by_month,
               sectors.compliance_by_size, sectors.compliance_by_city, sectors.sector_monthly_trend,
               trends.monthly_trend, trends.month_over_month, trends.band_movement,
               trends.band_transition_matrix, trends.best_worst_month, trends.current_company_status,
               trends.band_tenure, trends.noncompliant_streaks, trends.rolling_share_12m,
               trends.year_over_year_change, trends.national_net_hires, trends.company_entries_exits,
               trends.share_trend_slope, filings.filing_rejections, filings.current_compliance_summary,
               filings.correction_band_changes, filings.filing_revisions, filings.late_filings,
               filings.filing_intake_by_day, filings.approx_frequent_filers,
               filings.filing_channel_quality, filings.correction_impact_by_month,
               filings.late_filing_rate_by_month, quality.duplicate_company_months,
               quality.duplicate_company_names, quality.city_name_variants, quality.panel_grid,
               quality.load_summary, approx.approx_distinct_companies_by_city,
               approx.approx_headcount_quantiles_by_size, grading.policy_history_grading,
               history.company_band_periods, history.month_as_closed, history.compliance_vintages,
               drivers.share_change_drivers, drivers.compliance_drivers, drivers.recovery_curve,
               uploads.reconcile_uploads]

SLOW_PATHS = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, sf001):
    return read_tables(spark, sf001)


@pytest.mark.parametrize("report", ONE_MONTH + WHOLE_TABLE, ids=lambda f: f.__name__)
def test_no_python_or_cartesian(t, report):
    plan = plan_of(report(t))
    assert not [p for p in SLOW_PATHS if p in plan]


@pytest.mark.parametrize("report", ONE_MONTH, ids=lambda f: f.__name__)
def test_month_filter_reaches_scan(t, report):
    plan = plan_of(report(t))
    scans = [line for line in plan.splitlines() if "monthly_snapshots.parquet" in line]
    assert scans and all("EqualTo(snapshot_month," in line for line in scans)


@pytest.mark.parametrize("report", [f for f in ONE_MONTH + WHOLE_TABLE
                                    if "sector" in inspect.getsource(f) and "t.sectors" in inspect.getsource(f)],
                         ids=lambda f: f.__name__)
def test_sector_policy_is_broadcast(t, report):
    plan = plan_of(report(t))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "sectors.parquet" in line:
            above = "\n".join(lines[max(0, i - 4):i])
            assert "BroadcastExchange" in above
