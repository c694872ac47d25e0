"""Reports across months: trends, month-over-month changes, band movement,
runs, rolling and year-over-year shares, entries and exits, and slopes.

Every cross-month step brings one company's rows together by ``company_id``:
an equi-join of two month slices on (company, month), a window partitioned by
company (one row per company-month, so it never skews), or a grouped
aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.functions import sqltext as q
from bandwise.functions.bands import band_rank, is_compliant
from bandwise.functions.exact import bp_pct, change_pp, half_up, ratio_pct, share_bp
from bandwise.functions.validity import is_first_of_month
from bandwise.operators.enrich import (DEFAULT_MONTH, DEFAULT_START, attach_companies,
                                       attach_company_sectors, in_month, in_span)
from bandwise.sources.tables import Tables, read_tables


def month_number(month="snapshot_month"):
    """Calendar months since year 0: ``year * 12 + month``."""
    month = F.col(month) if isinstance(month, str) else month
    return (F.year(month) * 12 + F.month(month)).cast("long")


def monthly_trend(t: Tables, start=None, end=None) -> DataFrame:
    """Per month: summed staff of all rows and the pooled share to 2 decimals."""
    return (in_span(t.snapshots, start, end).groupBy("snapshot_month").agg(
        F.sum("total_headcount").alias("total_workers"),
        F.sum("national_headcount").alias("national_workers"))
        .withColumn("national_pct", ratio_pct("national_workers", "total_workers", 2))
        .orderBy("snapshot_month"))


def month_over_month(t: Tables, start=None, end=None) -> DataFrame:
    """Per company row: share, change from the company's previous row (which
    may be months earlier) and stored band.

    A company's rows are ordered by month, then share (NULL first), then band
    (NULL first).  The previous row of a month's first row is the last row of
    the company's previous month, whose share is that month's greatest share
    (NULL when it has none).  So the ordering window only spans one
    company-month, and the per-company window sees one row per month: no task
    ever holds all rows of a company.
    """
    rows = attach_companies(in_span(t.snapshots, start, end), t.companies, ("company_name",))
    rows = rows.withColumn("share_bp", share_bp())
    key = ["company_id", "snapshot_month"]
    within = Window.partitionBy(*key).orderBy(F.asc_nulls_first("share_bp"), F.asc_nulls_first("band"))
    rows = (rows.withColumn("prev_in_month", F.lag("share_bp").over(within))
            .withColumn("pos", F.row_number().over(within)))
    months = rows.groupBy(*key).agg(F.max("share_bp").alias("last_bp"))
    months = months.select(*key, F.lag("last_bp").over(
        Window.partitionBy("company_id").orderBy("snapshot_month")).alias("prev_month_bp"))
    rows = rows.join(months, key)
    prev = F.when(F.col("pos") == 1, F.col("prev_month_bp")).otherwise(F.col("prev_in_month"))
    return rows.select(
        "company_id", "company_name", "snapshot_month", bp_pct("share_bp").alias("national_pct"),
        change_pp("share_bp", prev).alias("change_pp"), "band")


def _period_pairs(t: Tables, start, month, company_cols=(), sector_cols=()) -> DataFrame:
    """Each row of ``start`` paired with each row of ``month`` of one company."""
    first = in_month(t.snapshots, start).select(
        "company_id", F.col("band").alias("start_band"), share_bp().alias("start_bp"))
    last = in_month(t.snapshots, month).select(
        "company_id", F.col("band").alias("end_band"), share_bp().alias("end_bp"))
    pairs = first.join(last, "company_id")
    return attach_company_sectors(pairs, t.companies, t.sectors, company_cols, sector_cols)


def band_movement(t: Tables, start=DEFAULT_START, month=DEFAULT_MONTH) -> DataFrame:
    """Each company present in both months: Improved, Declined or Unchanged by
    band rank; unknown labels are Unchanged."""
    pairs = _period_pairs(t, start, month, ("company_name", "city"), ("sector_name",))
    before, after = band_rank("start_band"), band_rank("end_band")
    movement = (F.when(before > after, F.lit("Improved"))
                .when(before < after, F.lit("Declined")).otherwise(F.lit("Unchanged")))
    return (pairs.select("company_id", "company_name", "city", "sector_name", "start_band",
                         "end_band", bp_pct("start_bp").alias("start_pct"),
                         bp_pct("end_bp").alias("end_pct"), movement.alias("movement"))
            .orderBy("movement", "company_name", "company_id"))


def band_transition_matrix(t: Tables, start=DEFAULT_START, month=DEFAULT_MONTH) -> DataFrame:
    """Company row pairs per (start band, end band) of stored labels.

    Pairs are counted, not built: each month's rows are first counted per
    (company, band), and a company's pair count for two labels is the product
    of its two counts, so repeated rows never multiply into pair rows."""
    def per_band(m, name):
        return (in_month(t.snapshots, m).groupBy("company_id", F.col("band").alias(name))
                .agg(F.count("*").alias(f"n_{name}")))
    pairs = per_band(start, "start_band").join(per_band(month, "end_band"), "company_id")
    pairs = attach_company_sectors(pairs, t.companies, t.sectors)
    return (pairs.groupBy("start_band", "end_band")
            .agg(F.sum(F.col("n_start_band") * F.col("n_end_band")).alias("num_pairs")))


def best_worst_month(t: Tables, start=None, end=None) -> DataFrame:
    """Per company: months of its highest and lowest share, ties to the
    earliest month, as one partially aggregated pass."""
    rows = in_span(t.snapshots, start, end).withColumn("share_bp", share_bp()).where(
        F.col("share_bp").isNotNull())
    best = F.min(F.struct((-F.col("share_bp")).alias("k"), F.col("snapshot_month").alias("m")))
    worst = F.min(F.struct(F.col("share_bp").alias("k"), F.col("snapshot_month").alias("m")))
    per_company = rows.groupBy("company_id").agg(best.alias("best"), worst.alias("worst"))
    out = attach_companies(per_company, t.companies, ("company_name",))
    return out.select("company_id", "company_name", F.col("best.m").alias("best_month"),
                      bp_pct(-F.col("best.k")).alias("best_pct"),
                      F.col("worst.m").alias("worst_month"), bp_pct("worst.k").alias("worst_pct"))


def current_company_status(t: Tables) -> DataFrame:
    """Each company's latest first-of-month row: least share in that month,
    then the first band in text order (NULL last)."""
    rows = t.snapshots.where(is_first_of_month()).withColumn("share_bp", share_bp()).where(
        F.col("share_bp").isNotNull())
    latest = F.min(F.struct(
        (-F.unix_date("snapshot_month")).alias("d"), F.col("share_bp").alias("s"),
        F.col("band").isNull().alias("null_band"), F.col("band").alias("b"),
        F.col("snapshot_month").alias("m")))
    per_company = rows.groupBy("company_id").agg(latest.alias("w"))
    out = attach_companies(per_company, t.companies, ("company_name", "city"))
    return out.select("company_id", "company_name", "city", F.col("w.m").alias("last_month"),
                      bp_pct("w.s").alias("national_pct"), F.col("w.b").alias("band"))


def band_tenure(t: Tables) -> DataFrame:
    """Per company and stored band: rows and first and last month seen."""
    return t.snapshots.groupBy("company_id", "band").agg(
        F.count("*").alias("num_rows"), F.min("snapshot_month").alias("first_month"),
        F.max("snapshot_month").alias("last_month"))


def noncompliant_streaks(t: Tables) -> DataFrame:
    """Per company: non-compliant months and the earliest longest run of
    consecutive non-compliant calendar months (gaps and islands)."""
    months = (t.snapshots.where(is_first_of_month())
              .groupBy("company_id", "snapshot_month")
              .agg(F.max((~is_compliant("band")).cast("int")).alias("bad"))
              .where(F.col("bad") == 1)
              .withColumn("n", month_number()))
    order = Window.partitionBy("company_id").orderBy("n")
    runs = (months.withColumn("run", F.col("n") - F.row_number().over(order))
            .groupBy("company_id", "run").agg(
                F.count("*").alias("length"), F.min("snapshot_month").alias("run_start"),
                F.max("snapshot_month").alias("run_end")))
    longest = F.min(F.struct((-F.col("length")).alias("neg_len"), "run_start", "run_end"))
    per_company = runs.groupBy("company_id").agg(
        F.sum("length").alias("noncompliant_months"), longest.alias("r"))
    return per_company.select("company_id", "noncompliant_months",
                              (-F.col("r.neg_len")).alias("longest_run"),
                              F.col("r.run_start").alias("run_start"),
                              F.col("r.run_end").alias("run_end"))


def company_month_sums(snapshots: DataFrame) -> DataFrame:
    """Summed counts per company and first-of-month date over rows with both counts."""
    return (snapshots.where(is_first_of_month() & F.col("total_headcount").isNotNull()
                            & F.col("national_headcount").isNotNull())
            .groupBy("company_id", "snapshot_month").agg(
                F.sum("total_headcount").alias("total"),
                F.sum("national_headcount").alias("national")))


def company_month_statement(snapshots: DataFrame) -> DataFrame:
    """One statement per company and first-of-month date, over rows with both counts:
    where a month was loaded twice, the one of higher total, then national count."""
    stated = F.max(F.struct(F.col("total_headcount").alias("total"), F.col("national_headcount").alias("national")))
    return (snapshots.where(is_first_of_month() & F.col("total_headcount").isNotNull()
                            & F.col("national_headcount").isNotNull())
            .groupBy("company_id", "snapshot_month").agg(stated.alias("s"))
            .select("company_id", "snapshot_month", "s.total", "s.national"))


def rolling_share_12m(t: Tables) -> DataFrame:
    """Per company-month: pooled share over the trailing twelve calendar months."""
    sums = company_month_sums(t.snapshots).withColumn("n", month_number())
    window = Window.partitionBy("company_id").orderBy("n").rangeBetween(-11, 0)
    rolled = sums.select(
        "company_id", "snapshot_month", F.sum("total").over(window).alias("rolling_total"),
        F.sum("national").over(window).alias("rolling_national"),
        F.count("*").over(window).alias("months_covered"))
    return rolled.withColumn("rolling_pct", ratio_pct("rolling_national", "rolling_total", 2)).select(
        "company_id", "snapshot_month", "rolling_total", "rolling_national", "months_covered",
        "rolling_pct")


def year_over_year_change(t: Tables) -> DataFrame:
    """Per company-month: share against the same month a year earlier, read
    from a per-company window whose frame is exactly twelve months back."""
    sums = company_month_sums(t.snapshots).select(
        "company_id", "snapshot_month", month_number().alias("n"),
        half_up(F.col("national") * 10000, "total").alias("bp"))
    sums = sums.where(F.col("bp").isNotNull())
    year_ago = Window.partitionBy("company_id").orderBy("n").rangeBetween(-12, -12)
    rows = sums.withColumn("prev_bp", F.first("bp").over(year_ago)).where(F.col("prev_bp").isNotNull())
    return rows.select("company_id", "snapshot_month", bp_pct("prev_bp").alias("prev_year_pct"),
                       bp_pct("bp").alias("national_pct"),
                       change_pp("bp", "prev_bp").alias("change_pp"))


def national_net_hires(t: Tables) -> DataFrame:
    """Per company-month with an earlier one: net change in summed staff since
    the latest earlier month."""
    sums = company_month_sums(t.snapshots)
    order = Window.partitionBy("company_id").orderBy("snapshot_month")
    rows = sums.select(
        "company_id", "snapshot_month", "total", "national",
        F.lag("snapshot_month").over(order).alias("prev_month"),
        F.lag("total").over(order).alias("prev_total"),
        F.lag("national").over(order).alias("prev_national"))
    return rows.where(F.col("prev_month").isNotNull()).select(
        "company_id", "snapshot_month", "prev_month",
        (month_number() - month_number("prev_month")).alias("months_between"),
        (F.col("total") - F.col("prev_total")).alias("net_total"),
        (F.col("national") - F.col("prev_national")).alias("net_national"))


def company_entries_exits(t: Tables) -> DataFrame:
    """Per month: active companies and those whose first or last month it is."""
    rows = t.snapshots.where(is_first_of_month()).select("company_id", "snapshot_month")
    span = rows.groupBy("company_id").agg(F.min("snapshot_month").alias("first"),
                                          F.max("snapshot_month").alias("last"))
    active = rows.groupBy("snapshot_month").agg(F.count_distinct("company_id").alias("active"))
    entering = span.groupBy(F.col("first").alias("snapshot_month")).agg(F.count("*").alias("entering"))
    leaving = span.groupBy(F.col("last").alias("snapshot_month")).agg(F.count("*").alias("leaving"))
    return (active.join(entering, "snapshot_month", "left").join(leaving, "snapshot_month", "left")
            .select("snapshot_month", "active",
                    F.coalesce("entering", F.lit(0).cast("long")).alias("entering"),
                    F.coalesce("leaving", F.lit(0).cast("long")).alias("leaving")))


def share_trend_slope(t: Tables, start=None, end=None) -> DataFrame:
    """Per company with 3 or more defined months: least-squares slope of the
    monthly share (bp per month) and the mean share.

    The normal-equation sums are integers, so numerator and denominator are
    exact and only their quotient is a double.
    """
    sums = company_month_sums(in_span(t.snapshots, start, end))
    points = sums.select("company_id", month_number().alias("x"),
                         half_up(F.col("national") * 10000, "total").alias("y")).where(
        F.col("y").isNotNull())
    stats = points.groupBy("company_id").agg(
        F.count("*").alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
    stats = stats.where(F.col("n") >= 3)
    num = F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    return stats.select("company_id", F.col("n").alias("n_months"),
                        (num.cast("double") / den.cast("double")).alias("slope_bp"),
                        (F.col("sy") / F.col("n")).cast("double").alias("mean_bp"))


def run_monthly_trend(spark: SparkSession, path: str) -> DataFrame:
    return monthly_trend(read_tables(spark, path))


def run_month_over_month(spark: SparkSession, path: str) -> DataFrame:
    return month_over_month(read_tables(spark, path))


def run_band_movement(spark: SparkSession, path: str) -> DataFrame:
    return band_movement(read_tables(spark, path))


def run_band_transition_matrix(spark: SparkSession, path: str) -> DataFrame:
    return band_transition_matrix(read_tables(spark, path))


def run_best_worst_month(spark: SparkSession, path: str) -> DataFrame:
    return best_worst_month(read_tables(spark, path))


def run_current_company_status(spark: SparkSession, path: str) -> DataFrame:
    return current_company_status(read_tables(spark, path))


def run_band_tenure(spark: SparkSession, path: str) -> DataFrame:
    return band_tenure(read_tables(spark, path))


def run_noncompliant_streaks(spark: SparkSession, path: str) -> DataFrame:
    return noncompliant_streaks(read_tables(spark, path))


def run_rolling_share_12m(spark: SparkSession, path: str) -> DataFrame:
    return rolling_share_12m(read_tables(spark, path))


def run_year_over_year_change(spark: SparkSession, path: str) -> DataFrame:
    return year_over_year_change(read_tables(spark, path))


def run_national_net_hires(spark: SparkSession, path: str) -> DataFrame:
    return national_net_hires(read_tables(spark, path))


def run_company_entries_exits(spark: SparkSession, path: str) -> DataFrame:
    return company_entries_exits(read_tables(spark, path))


def run_share_trend_slope(spark: SparkSession, path: str) -> DataFrame:
    return share_trend_slope(read_tables(spark, path))


_SHARE = q.share_bp("s.national_headcount", "s.total_headcount")
_RANK = """CASE {0} WHEN 'Platinum' THEN 1 WHEN 'High Green' THEN 2 WHEN 'Green' THEN 3
             WHEN 'Yellow' THEN 4 WHEN 'Red' THEN 5 END"""
_SUMS = """SELECT company_id, snapshot_month, sum(total_headcount) AS total,
                  sum(national_headcount) AS national
           FROM monthly_snapshots
           WHERE day(snapshot_month) = 1 AND total_headcount IS NOT NULL
             AND national_headcount IS NOT NULL
           GROUP BY company_id, snapshot_month"""

MONTHLY_TREND_SQL = f"""
SELECT snapshot_month, total_workers, national_workers,
       {q.ratio_pct('national_workers', 'total_workers', 2)} AS national_pct
FROM (SELECT snapshot_month, CAST(sum(total_headcount) AS BIGINT) AS total_workers,
             CAST(sum(national_headcount) AS BIGINT) AS national_workers
      FROM monthly_snapshots GROUP BY snapshot_month)
"""

MONTH_OVER_MONTH_SQL = f"""
SELECT company_id, company_name, snapshot_month, {q.bp_pct('share_bp')} AS national_pct,
       CAST(share_bp - lag(share_bp) OVER (PARTITION BY company_id
            ORDER BY snapshot_month, share_bp NULLS FIRST, band NULLS FIRST) AS DOUBLE) / 100 AS change_pp,
       band
FROM (SELECT s.company_id, c.company_name, s.snapshot_month, s.band, {_SHARE} AS share_bp
      FROM monthly_snapshots s JOIN companies c ON c.company_id = s.company_id)
"""

_PAIRS = f"""
  SELECT a.company_id, c.company_name, c.city, k.sector_name,
         a.band AS start_band, b.band AS end_band,
         {q.share_bp('a.national_headcount', 'a.total_headcount')} AS start_bp,
         {q.share_bp('b.national_headcount', 'b.total_headcount')} AS end_bp
  FROM monthly_snapshots a
  JOIN monthly_snapshots b ON b.company_id = a.company_id AND b.snapshot_month = DATE '2023-12-01'
  JOIN companies c ON c.company_id = a.company_id
  JOIN sectors k ON k.sector_id = c.sector_id
  WHERE a.snapshot_month = DATE '2023-01-01'"""

BAND_MOVEMENT_SQL = f"""
SELECT company_id, company_name, city, sector_name, start_band, end_band,
       {q.bp_pct('start_bp')} AS start_pct, {q.bp_pct('end_bp')} AS end_pct,
       CASE WHEN {_RANK.format('start_band')} > {_RANK.format('end_band')} THEN 'Improved'
            WHEN {_RANK.format('start_band')} < {_RANK.format('end_band')} THEN 'Declined'
            ELSE 'Unchanged' END AS movement
FROM ({_PAIRS})
"""

BAND_TRANSITION_MATRIX_SQL = f"""
SELECT start_band, end_band, count(*) AS num_pairs FROM ({_PAIRS}) GROUP BY start_band, end_band
"""

BEST_WORST_MONTH_SQL = f"""
WITH v AS (SELECT company_id, snapshot_month, {_SHARE} AS share_bp FROM monthly_snapshots s),
best AS (SELECT company_id, snapshot_month, share_bp,
                row_number() OVER (PARTITION BY company_id ORDER BY share_bp DESC, snapshot_month) AS hi,
                row_number() OVER (PARTITION BY company_id ORDER BY share_bp, snapshot_month) AS lo
         FROM v WHERE share_bp IS NOT NULL)
SELECT b.company_id, c.company_name,
       max(snapshot_month) FILTER (WHERE hi = 1) AS best_month,
       {q.bp_pct('max(share_bp) FILTER (WHERE hi = 1)')} AS best_pct,
       max(snapshot_month) FILTER (WHERE lo = 1) AS worst_month,
       {q.bp_pct('max(share_bp) FILTER (WHERE lo = 1)')} AS worst_pct
FROM best b JOIN companies c ON c.company_id = b.company_id
GROUP BY b.company_id, c.company_name
"""

CURRENT_COMPANY_STATUS_SQL = f"""
WITH v AS (SELECT company_id, snapshot_month, band, {_SHARE} AS share_bp
           FROM monthly_snapshots s WHERE day(snapshot_month) = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY company_id
                ORDER BY snapshot_month DESC, share_bp, band NULLS LAST) AS pos
      FROM v WHERE share_bp IS NOT NULL)
SELECT r.company_id, c.company_name, c.city, r.snapshot_month AS last_month,
       {q.bp_pct('r.share_bp')} AS national_pct, r.band
FROM r JOIN companies c ON c.company_id = r.company_id
WHERE pos = 1
"""

BAND_TENURE_SQL = """
SELECT company_id, band, count(*) AS num_rows, min(snapshot_month) AS first_month,
       max(snapshot_month) AS last_month
FROM monthly_snapshots GROUP BY company_id, band
"""

NONCOMPLIANT_STREAKS_SQL = """
WITH bad AS (
  SELECT DISTINCT company_id, snapshot_month,
         year(snapshot_month) * 12 + month(snapshot_month) AS n
  FROM monthly_snapshots
  WHERE day(snapshot_month) = 1
    AND (band IS NULL OR band NOT IN ('Platinum', 'High Green', 'Green'))),
runs AS (
  SELECT company_id, n - row_number() OVER (PARTITION BY company_id ORDER BY n) AS run,
         snapshot_month FROM bad),
lens AS (
  SELECT company_id, run, count(*) AS len, min(snapshot_month) AS run_start,
         max(snapshot_month) AS run_end FROM runs GROUP BY company_id, run),
ranked AS (
  SELECT *, sum(len) OVER (PARTITION BY company_id) AS total,
         row_number() OVER (PARTITION BY company_id ORDER BY len DESC, run_start) AS pos FROM lens)
SELECT company_id, CAST(total AS BIGINT) AS noncompliant_months, len AS longest_run, run_start, run_end
FROM ranked WHERE pos = 1
"""

ROLLING_SHARE_12M_SQL = f"""
WITH sums AS ({_SUMS}),
w AS (SELECT a.company_id, a.snapshot_month, CAST(sum(b.total) AS BIGINT) AS rolling_total,
             CAST(sum(b.national) AS BIGINT) AS rolling_national, count(*) AS months_covered
      FROM sums a JOIN sums b ON b.company_id = a.company_id
       AND b.snapshot_month BETWEEN CAST(a.snapshot_month - INTERVAL 11 MONTH AS DATE) AND a.snapshot_month
      GROUP BY a.company_id, a.snapshot_month)
SELECT company_id, snapshot_month, rolling_total, rolling_national, months_covered,
       {q.ratio_pct('rolling_national', 'rolling_total', 2)} AS rolling_pct
FROM w
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH sums AS (SELECT company_id, snapshot_month, {q.share_bp('national', 'total')} AS bp FROM ({_SUMS}))
SELECT a.company_id, a.snapshot_month, {q.bp_pct('b.bp')} AS prev_year_pct,
       {q.bp_pct('a.bp')} AS national_pct, CAST(a.bp - b.bp AS DOUBLE) / 100 AS change_pp
FROM sums a JOIN sums b ON b.company_id = a.company_id
 AND b.snapshot_month = CAST(a.snapshot_month - INTERVAL 12 MONTH AS DATE)
WHERE a.bp IS NOT NULL AND b.bp IS NOT NULL
"""

NATIONAL_NET_HIRES_SQL = f"""
WITH sums AS ({_SUMS}),
l AS (SELECT *, lag(snapshot_month) OVER w AS prev_month, lag(total) OVER w AS prev_total,
             lag(national) OVER w AS prev_national
      FROM sums WINDOW w AS (PARTITION BY company_id ORDER BY snapshot_month))
SELECT company_id, snapshot_month, prev_month,
       CAST((year(snapshot_month) * 12 + month(snapshot_month))
            - (year(prev_month) * 12 + month(prev_month)) AS BIGINT) AS months_between,
       CAST(total - prev_total AS BIGINT) AS net_total,
       CAST(national - prev_national AS BIGINT) AS net_national
FROM l WHERE prev_month IS NOT NULL
"""

COMPANY_ENTRIES_EXITS_SQL = """
WITH r AS (SELECT company_id, snapshot_month FROM monthly_snapshots WHERE day(snapshot_month) = 1),
span AS (SELECT company_id, min(snapshot_month) AS first, max(snapshot_month) AS last
         FROM r GROUP BY company_id)
SELECT m.snapshot_month, m.active,
       (SELECT count(*) FROM span WHERE first = m.snapshot_month) AS entering,
       (SELECT count(*) FROM span WHERE last = m.snapshot_month) AS leaving
FROM (SELECT snapshot_month, count(DISTINCT company_id) AS active FROM r GROUP BY snapshot_month) m
"""

SHARE_TREND_SLOPE_SQL = f"""
WITH p AS (SELECT company_id, CAST(year(snapshot_month) * 12 + month(snapshot_month) AS HUGEINT) AS x,
                  CAST({q.share_bp('national', 'total')} AS HUGEINT) AS y
           FROM ({_SUMS})),
st AS (SELECT company_id, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx,
              sum(x * y) AS sxy
       FROM p WHERE y IS NOT NULL GROUP BY company_id)
SELECT company_id, n AS n_months,
       CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) AS slope_bp,
       CAST(sy AS DOUBLE) / n AS mean_bp
FROM st WHERE n >= 3
"""
