"""Quality, load and parsing jobs against independently written DuckDB statements."""

import pytest

from bandwise.plans import loads, quality
from bandwise.sources import uploads
from tests.oracle import assert_matches

CASES = [
    (quality.run_validate_inputs, quality.VALIDATE_INPUTS_SQL),
    (quality.run_duplicate_company_months, quality.DUPLICATE_COMPANY_MONTHS_SQL),
    (quality.run_duplicate_company_names, quality.DUPLICATE_COMPANY_NAMES_SQL),
    (quality.run_city_name_variants, quality.CITY_NAME_VARIANTS_SQL),
    (quality.run_panel_grid, quality.PANEL_GRID_SQL),
    (quality.run_load_summary, quality.LOAD_SUMMARY_SQL),
    (loads.run_load_graded_snapshots, loads.LOAD_GRADED_SNAPSHOTS_SQL),
    (loads.run_append_month, loads.APPEND_MONTH_SQL),
    (uploads.run_parse_filing_uploads, uploads.PARSE_FILING_UPLOADS_SQL),
    (uploads.run_upload_file_summary, uploads.UPLOAD_FILE_SUMMARY_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, run, sql):
    path = request.getfixturevalue(which)
    assert_matches(run(spark, path), path, sql)
