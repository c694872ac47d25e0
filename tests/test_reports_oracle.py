"""Each report against an independently written DuckDB statement, on the
regular tables and on the copy with nulls, repeats and odd values."""

import pytest

from bandwise.plans import bands, drivers, gaps, grading, history, peers, scorecard, sectors, trends, workforce
from bandwise.sources import uploads
from tests.oracle import assert_matches

CASES = [
    (workforce.run_headcount_snapshot, workforce.HEADCOUNT_SNAPSHOT_SQL),
    (workforce.run_workforce_by_city, workforce.WORKFORCE_BY_CITY_SQL),
    (workforce.run_largest_employers, workforce.LARGEST_EMPLOYERS_SQL),
    (workforce.run_workforce_by_sector, workforce.WORKFORCE_BY_SECTOR_SQL),
    (gaps.run_hire_gap, gaps.HIRE_GAP_SQL),
    (gaps.run_hire_gap_with_growth, gaps.HIRE_GAP_WITH_GROWTH_SQL),
    (gaps.run_hire_gap_by_sector, gaps.HIRE_GAP_BY_SECTOR_SQL),
    (gaps.run_hire_gap_trend, gaps.HIRE_GAP_TREND_SQL),
    (gaps.run_top_hire_gap_per_sector, gaps.TOP_HIRE_GAP_PER_SECTOR_SQL),
    (gaps.run_downgrade_risk, gaps.DOWNGRADE_RISK_SQL),
    (gaps.run_downgrade_risk_history, gaps.DOWNGRADE_RISK_HISTORY_SQL),
    (bands.run_company_bands, bands.COMPANY_BANDS_SQL),
    (bands.run_band_distribution, bands.BAND_DISTRIBUTION_SQL),
    (bands.run_band_distribution_history, bands.BAND_DISTRIBUTION_HISTORY_SQL),
    (bands.run_compliance_summary, bands.COMPLIANCE_SUMMARY_SQL),
    (bands.run_sector_band_matrix, bands.SECTOR_BAND_MATRIX_SQL),
    (bands.run_share_histogram, bands.SHARE_HISTOGRAM_SQL),
    (grading.run_classify_band, grading.CLASSIFY_BAND_SQL),
    (grading.run_band_consistency, grading.BAND_CONSISTENCY_SQL),
    (grading.run_policy_change_impact, grading.POLICY_CHANGE_IMPACT_SQL),
    (sectors.run_sector_benchmark, sectors.SECTOR_BENCHMARK_SQL),
    (sectors.run_noncompliance_by_sector, sectors.NONCOMPLIANCE_BY_SECTOR_SQL),
    (sectors.run_sector_compliance_rate, sectors.SECTOR_COMPLIANCE_RATE_SQL),
    (sectors.run_sector_compliance_by_month, sectors.SECTOR_COMPLIANCE_BY_MONTH_SQL),
    (sectors.run_compliance_by_size, sectors.COMPLIANCE_BY_SIZE_SQL),
    (sectors.run_compliance_by_city, sectors.COMPLIANCE_BY_CITY_SQL),
    (sectors.run_sector_monthly_trend, sectors.SECTOR_MONTHLY_TREND_SQL),
    (sectors.run_sector_median_share, sectors.SECTOR_MEDIAN_SHARE_SQL),
    (trends.run_monthly_trend, trends.MONTHLY_TREND_SQL),
    (trends.run_month_over_month, trends.MONTH_OVER_MONTH_SQL),
    (trends.run_band_movement, trends.BAND_MOVEMENT_SQL),
    (trends.run_band_transition_matrix, trends.BAND_TRANSITION_MATRIX_SQL),
    (trends.run_best_worst_month, trends.BEST_WORST_MONTH_SQL),
    (trends.run_current_company_status, trends.CURRENT_COMPANY_STATUS_SQL),
    (trends.run_band_tenure, trends.BAND_TENURE_SQL),
    (trends.run_noncompliant_streaks, trends.NONCOMPLIANT_STREAKS_SQL),
    (trends.run_rolling_share_12m, trends.ROLLING_SHARE_12M_SQL),
    (trends.run_year_over_year_change, trends.YEAR_OVER_YEAR_CHANGE_SQL),
    (trends.run_national_net_hires, trends.NATIONAL_NET_HIRES_SQL),
    (trends.run_company_entries_exits, trends.COMPANY_ENTRIES_EXITS_SQL),
    (trends.run_share_trend_slope, trends.SHARE_TREND_SLOPE_SQL),
    (scorecard.run_company_scorecard, scorecard.COMPANY_SCORECARD_SQL),
    (grading.run_policy_history_grading, grading.POLICY_HISTORY_GRADING_SQL),
    (history.run_company_band_periods, history.COMPANY_BAND_PERIODS_SQL),
    (history.run_close_month, history.CLOSE_MONTH_SQL),
    (history.run_compliance_vintages, history.COMPLIANCE_VINTAGES_SQL),
    (drivers.run_share_change_drivers, drivers.SHARE_CHANGE_DRIVERS_SQL),
    (drivers.run_compliance_drivers, drivers.COMPLIANCE_DRIVERS_SQL),
    (drivers.run_recovery_curve, drivers.RECOVERY_CURVE_SQL),
    (peers.run_peer_benchmark, peers.PEER_BENCHMARK_SQL),
    (peers.run_hire_gap_concentration, peers.HIRE_GAP_CONCENTRATION_SQL),
    (uploads.run_reconcile_uploads, uploads.RECONCILE_UPLOADS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, run, sql):
    path = request.getfixturevalue(which)
    n = assert_matches(run(spark, path), path, sql)
    assert n >= 0
