"""Filing-feed jobs against independently written DuckDB statements."""

import pytest

from bandwise.plans import filings
from tests.oracle import assert_matches

CASES = [
    (filings.run_filing_rejections, filings.FILING_REJECTIONS_SQL),
    (filings.run_merge_filings_into_snapshots, filings.MERGE_FILINGS_INTO_SNAPSHOTS_SQL),
    (filings.run_current_compliance_summary, filings.CURRENT_COMPLIANCE_SUMMARY_SQL),
    (filings.run_correction_band_changes, filings.CORRECTION_BAND_CHANGES_SQL),
    (filings.run_filing_revisions, filings.FILING_REVISIONS_SQL),
    (filings.run_late_filings, filings.LATE_FILINGS_SQL),
    (filings.run_filing_intake_by_day, filings.FILING_INTAKE_BY_DAY_SQL),
    (filings.run_approx_frequent_filers, filings.APPROX_FREQUENT_FILERS_SQL),
    (filings.run_filing_channel_quality, filings.FILING_CHANNEL_QUALITY_SQL),
    (filings.run_correction_impact_by_month, filings.CORRECTION_IMPACT_BY_MONTH_SQL),
    (filings.run_late_filing_rate_by_month, filings.LATE_FILING_RATE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, run, sql):
    path = request.getfixturevalue(which)
    assert_matches(run(spark, path), path, sql)
