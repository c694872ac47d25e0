"""Models over the monthly panel: long-run band shares, the chance of a worse
band next month, and next month's headcount.

All three work on company-month rows that Spark aggregates and joins; only
the per-sector 5 × 5 Markov solve runs in pandas (one small task per sector),
and the classifier is fitted with Spark ML's distributed optimizer.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwise.functions.bands import BANDS, PLATINUM_BP, band_rank, rule_band
from bandwise.functions.exact import half_up
from bandwise.functions.validity import is_first_of_month
from bandwise.operators.enrich import attach_company_sectors, company_sectors
from bandwise.operators import markov
from bandwise.plans.trends import company_month_statement, month_number
from bandwise.session import shared_dir
from bandwise.sources.tables import Tables, read_tables

_THRESHOLDS = ("yellow_bp", "green_bp", "high_green_bp")


def band_transitions(t: Tables) -> DataFrame:
    """Per sector: counts of stored-band moves from month m to month m + 1 of
    one company (both labels exact bands; repeated rows multiply).  Rows are
    counted per (company, month, band) first and the counts multiplied, so no
    pair rows are built."""
    first = t.snapshots.where(is_first_of_month() & F.col("band").isin(BANDS))
    counts = first.groupBy("company_id", "snapshot_month", "band").agg(F.count("*").alias("n"))
    start = attach_company_sectors(counts, t.companies, t.sectors, sector_cols=("sector_name",))
    start = start.select("company_id", "snapshot_month", "sector_name",
                         F.col("band").alias("from_band"), F.col("n").alias("n_from"))
    after = counts.select("company_id", F.add_months("snapshot_month", -1).alias("snapshot_month"),
                          F.col("band").alias("to_band"), F.col("n").alias("n_to"))
    return (start.join(after, ["company_id", "snapshot_month"])
            .groupBy("sector_name", "from_band", "to_band")
            .agg(F.sum(F.col("n_from") * F.col("n_to")).alias("n")))


def band_stationary_shares(t: Tables) -> DataFrame:
    """Per sector with a transition: long-run share of each of the five bands
    implied by its month-to-month transition frequencies, from equal shares."""
    schema = "sector_name string, band string, long_run_share double"
    # Ship the solver with the task itself, so executors need no installed package.
    cloudpickle.register_pickle_by_value(markov)
    return band_transitions(t).groupBy("sector_name").applyInPandas(
        lambda pdf: markov.long_run_shares(pdf, BANDS, "sector_name"), schema)


def company_month_features(t: Tables) -> DataFrame:
    """One row per company-month of a known company and sector: share, rule
    band and its margin above the band's lower bound, change since the
    previous month, size, and the label: a worse rule band in month m + 1
    (NULL when month m + 1 is not reported)."""
    sums = company_month_statement(t.snapshots).withColumnsRenamed(
        {"total": "total_headcount", "national": "national_headcount"})
    rows = sums.join(company_sectors(t.companies, t.sectors, sector_cols=_THRESHOLDS), "company_id")
    rows = (rows.withColumn("share_bp", half_up(F.col("national_headcount") * 10000, "total_headcount"))
            .withColumn("rule_band", rule_band()).where(F.col("rule_band").isNotNull())
            .withColumn("rank", band_rank("rule_band")))
    lower = (F.when(F.col("rank") == 1, F.lit(PLATINUM_BP)).when(F.col("rank") == 2, F.col("high_green_bp"))
             .when(F.col("rank") == 3, F.col("green_bp")).when(F.col("rank") == 4, F.col("yellow_bp"))
             .otherwise(F.lit(0)))
    by_company = Window.partitionBy("company_id").orderBy("snapshot_month")
    next_is_following_month = (F.lead("snapshot_month").over(by_company)
                               == F.add_months("snapshot_month", 1))
    return rows.select(
        "company_id", "snapshot_month", "rule_band", "rank", "share_bp",
        (F.col("share_bp") - lower).cast("double").alias("margin_bp"),
        F.coalesce(F.col("share_bp") - F.lag("share_bp").over(by_company), F.lit(0)).cast("double")
        .alias("change_bp"),
        F.log1p("total_headcount").alias("log_total"),
        F.when(next_is_following_month,
               (F.lead("rank").over(by_company) > F.col("rank")).cast("double")).alias("label"))


FEATURES = ["share_bp", "margin_bp", "change_bp", "log_total", "rank"]


def _assembled(df: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        df.withColumn("share_bp", F.col("share_bp").cast("double"))
        .withColumn("rank", F.col("rank").cast("double")))


def fit_band_drop_model(features: DataFrame, until=None):
    """Logistic regression of the label on the features, fitted on labelled
    months up to ``until`` (all when None).  The assembled training rows are
    kept in memory only while the optimizer passes over them."""
    from pyspark.ml.classification import LogisticRegression
    train = features.where(F.col("label").isNotNull())
    if until is not None:
        train = train.where(F.col("snapshot_month") <= F.lit(until))
    train = _assembled(train).select("features", "label").persist()
    try:
        return LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                                  regParam=0.001).fit(train)
    finally:
        train.unpersist()


def holdout_auc(t: Tables, holdout_months: int = 12) -> float:
    """Area under the ROC curve on the last ``holdout_months`` labelled months
    of a model fitted on the months before them."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    shared_dir(t.spark)
    features = company_month_features(t).where(F.col("label").isNotNull()).checkpoint()
    last = features.agg(F.max("snapshot_month")).first()[0]
    cutoff = features.select(F.add_months(F.lit(last), -holdout_months)).first()[0]
    model = fit_band_drop_model(features, cutoff)
    test = _assembled(features.where(F.col("snapshot_month") > F.lit(cutoff)))
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))


def band_drop_classifier(t: Tables) -> DataFrame:
    """Each company's latest reported month with the modelled probability that
    its rule band is worse the month after, from a model fitted on all
    labelled months."""
    from pyspark.ml.functions import vector_to_array
    # Fitting and scoring both read the features: compute them once.
    shared_dir(t.spark)
    features = company_month_features(t).checkpoint()
    model = fit_band_drop_model(features)
    latest = features.groupBy("company_id").agg(F.max("snapshot_month").alias("snapshot_month"))
    scored = model.transform(_assembled(features.join(latest, ["company_id", "snapshot_month"])))
    return scored.select("company_id", "snapshot_month", "rule_band", "share_bp",
                         vector_to_array("probability")[1].alias("drop_probability"))


# Lower and upper quantiles of past monthly changes that bound the interval.
INTERVAL = (0.1, 0.9)
# Fewest consecutive-month changes a company needs for an interval.
MIN_CHANGES = 3


def headcount_forecast(t: Tables) -> DataFrame:
    """Next month's total and national headcount of each company.

    The point forecast is the last reported value: backtested over every
    company-month with a reported predecessor, it had a lower mean absolute
    error than trend, smoothing and seasonal variants, as headcounts move
    like random walks.  The interval adds the company's own 10th and 90th
    percentile month-to-month change (an 80 percent band), when it has at
    least three changes between consecutive months.  Companies that no longer
    report keep the forecast for the month after their last one.
    """
    sums = company_month_statement(t.snapshots).withColumn("n", month_number())
    by_company = Window.partitionBy("company_id").orderBy("n")
    consecutive = (F.col("n") - F.lag("n").over(by_company)) == 1
    sums = (sums.withColumn("d_total", F.when(consecutive, F.col("total") - F.lag("total").over(by_company)))
            .withColumn("d_national",
                        F.when(consecutive, F.col("national") - F.lag("national").over(by_company))))
    per_company = sums.groupBy("company_id").agg(
        F.max(F.struct("n", "snapshot_month", "total", "national")).alias("l"),
        F.count("*").alias("history_months"), F.count("d_total").alias("changes"),
        F.percentile_approx("d_total", list(INTERVAL), 10000).alias("qt"),
        F.percentile_approx("d_national", list(INTERVAL), 10000).alias("qn"))
    enough = F.col("changes") >= MIN_CHANGES

    def bound(base, q, i, cap=None):
        value = F.greatest(F.lit(0).cast("long"), F.col(base) + F.col(q)[i])
        if cap is not None:
            value = F.least(value, cap)
        return F.when(enough, value)

    return per_company.select(
        "company_id", F.col("l.snapshot_month").alias("last_month"),
        F.add_months("l.snapshot_month", 1).alias("forecast_month"), "history_months",
        F.col("l.total").alias("total_forecast"), F.col("l.national").alias("national_forecast"),
        bound("l.total", "qt", 0).alias("total_low"), bound("l.total", "qt", 1).alias("total_high"),
        bound("l.national", "qn", 0).alias("national_low"),
        bound("l.national", "qn", 1).alias("national_high"))


def run_band_stationary_shares(spark: SparkSession, path: str) -> DataFrame:
    return band_stationary_shares(read_tables(spark, path))


def run_band_drop_classifier(spark: SparkSession, path: str) -> DataFrame:
    return band_drop_classifier(read_tables(spark, path))


def run_headcount_forecast(spark: SparkSession, path: str) -> DataFrame:
    return headcount_forecast(read_tables(spark, path))
