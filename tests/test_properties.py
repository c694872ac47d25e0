"""Properties: the exact helpers against rational arithmetic on random rows,
and reports that must agree with each other on the regular tables."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from bandwise import read_tables
from bandwise.functions.bands import rule_band
from bandwise.functions.exact import (addition_gap, bp_pct, ceil_div, half_up, national_needed,
                                      ratio_pct, replacement_gap, share_bp)
from bandwise.plans import bands, gaps, sectors, trends, workforce


def _half_up(q: Fraction) -> int:
    n = math.floor(abs(q) + Fraction(1, 2))
    return n if q >= 0 else -n


@pytest.fixture(scope="module")
def random_rows(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(3000):
        total = rng.choice([1, 2, 3, 7, 13, 100, 758, 800, 1000, 99991, 10 ** 7, rng.randint(1, 5000)])
        national = rng.choice([0, total, rng.randint(0, total), rng.randint(0, 2 * total)])
        green = rng.choice([500, 700, 1000, 1200, 2200, 3500, rng.randint(1, 9999)])
        rows.append((national, total, green, rng.randint(-10 ** 6, 10 ** 6), rng.randint(1, 10 ** 5)))
    return spark.createDataFrame(rows, "national long, total long, green long, n long, d long")


def test_exact_helpers_match_rational_arithmetic(random_rows):
    got = random_rows.select(
        "national", "total", "green", "n", "d",
        share_bp("national", "total").alias("bp"), half_up("n", "d").alias("h"),
        ceil_div("n", "d").alias("c"), national_needed("total", "green").alias("need"),
        replacement_gap("total", "national", "green").alias("rep"),
        addition_gap("total", "national", "green").alias("add"),
        ratio_pct("national", "total", 2).alias("pct2")).collect()
    for r in got:
        share = Fraction(10000 * r.national, r.total)
        assert r.bp == _half_up(share)
        assert r.h == _half_up(Fraction(r.n, r.d))
        assert r.c == math.ceil(Fraction(r.n, r.d))
        assert r.need == math.ceil(Fraction(r.total * r.green, 10000))
        assert r.rep == max(0, r.need - r.national)
        assert r.pct2 == _half_up(Fraction(10000 * r.national, r.total)) / 100
        # Additions: the least x >= 0 reaching the bound as the staff grows by x.
        x = r.add
        assert 10000 * (r.national + x) >= r.green * (r.total + x)
        assert x == 0 or 10000 * (r.national + x - 1) < r.green * (r.total + x - 1)


def test_rule_band_matches_rational_ratio(random_rows):
    got = random_rows.select("national", "total", rule_band(
        "national", "total", F.lit(600), F.lit(1000), F.lit(1800)).alias("band")).collect()
    for r in got:
        ratio = Fraction(r.national, r.total)
        expected = ("Platinum" if ratio >= Fraction(2, 5) else "High Green" if ratio >= Fraction(18, 100)
                    else "Green" if ratio >= Fraction(1, 10) else "Yellow" if ratio >= Fraction(6, 100)
                    else "Red")
        assert r.band == expected


def test_bp_pct_rounds_twice(spark):
    row = spark.range(1).select(bp_pct(share_bp(F.lit(7), F.lit(13))).alias("p")).first()
    assert row.p == 53.9      # 7/13 is 0.53846...: 5385 bp, then 53.9


@pytest.fixture(scope="module")
def t(spark, sf001):
    return read_tables(spark, sf001)


def test_month_counts_sum_to_the_month_rows(t):
    month_rows = t.snapshots.where(F.col("snapshot_month") == "2023-12-01").count()
    assert bands.band_distribution(t).agg(F.sum("num_companies")).first()[0] == month_rows
    assert bands.compliance_summary(t).agg(F.sum("num_companies")).first()[0] == month_rows
    assert bands.share_histogram(t).agg(F.sum("num_rows")).first()[0] <= month_rows


def test_sector_cuts_agree(t):
    by_month = {(r.snapshot_month, r.sector_name): r.observations
                for r in sectors.sector_compliance_by_month(t).collect()}
    matrix = {}
    for r in bands.sector_band_matrix(t).collect():
        matrix[r.sector_name] = matrix.get(r.sector_name, 0) + r.num_rows
    import datetime as dt
    dec = dt.date(2023, 12, 1)
    assert matrix == {s: n for (m, s), n in by_month.items() if m == dec}
    overall = {r.sector_name: r.observations for r in sectors.sector_compliance_rate(t).collect()}
    summed = {}
    for (m, s), n in by_month.items():
        summed[s] = summed.get(s, 0) + n
    assert overall == summed


def test_city_and_monthly_totals_agree(t):
    known = t.snapshots.join(t.companies.select("company_id"), "company_id")
    dec = known.where(F.col("snapshot_month") == "2023-12-01").agg(F.sum("total_headcount")).first()[0]
    assert workforce.workforce_by_city(t).agg(F.sum("total_workers")).first()[0] == dec
    trend = {r.snapshot_month: r.total_workers for r in trends.monthly_trend(t).collect()}
    per_month = {r.snapshot_month: r.s for r in
                 t.snapshots.groupBy("snapshot_month").agg(F.sum("total_headcount").alias("s")).collect()}
    assert trend == per_month


def test_hire_gap_reaches_green_and_one_fewer_does_not(t):
    for r in gaps.hire_gap(t).where(F.col("hire_gap") > 0).collect():
        green_bp = round(r.green_pct * 100)
        assert 10000 * (r.national_headcount + r.hire_gap) >= green_bp * r.total_headcount
        assert 10000 * (r.national_headcount + r.hire_gap - 1) < green_bp * r.total_headcount
