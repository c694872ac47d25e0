"""The command-line runner."""

import pytest

from bandwise.__main__ import find_query, main, query_names, report_on
from bandwise.plans import gaps, workforce
from bandwise.sources.tables import read_tables


def test_every_runner_is_listed():
    names = query_names()
    assert "hire_gap" in names and "stream_filings_upsert" in names and len(names) == len(set(names))
    assert find_query("hire_gap") is gaps.run_hire_gap


def test_unknown_query_stops():
    with pytest.raises(SystemExit):
        find_query("no_such_query")


def test_runs_and_writes(spark, sf001, tmp_path):
    main(["hire_gap", "--data", sf001, "--out", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0


def test_reports_on_another_month(spark, sf001, tmp_path):
    main(["headcount_snapshot", "--data", sf001, "--month", "2023-06-01", "--out", str(tmp_path / "out")])
    written = spark.read.parquet(str(tmp_path / "out"))
    june = workforce.headcount_snapshot(read_tables(spark, sf001), month="2023-06-01")
    assert sorted(written.collect(), key=str) == sorted(june.collect(), key=str) != []
    december = workforce.headcount_snapshot(read_tables(spark, sf001))
    assert sorted(written.collect(), key=str) != sorted(december.collect(), key=str)


@pytest.mark.parametrize("name", ["duplicate_company_names", "append_month"])
def test_months_a_query_does_not_take_stop(name):
    with pytest.raises(SystemExit):
        report_on(name, {"month": "2023-06-01"})
