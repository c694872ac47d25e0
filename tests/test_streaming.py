"""Streaming jobs: final results against DuckDB statements, and stops and
restarts over a feed delivered in several files, out of filing order."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bandwise.functions.validity import is_valid_counts
from bandwise.sources.tables import read_table
from bandwise.streaming import filings as fs
from tests.oracle import assert_matches, duck, sql_rows, rows_of

CASES = [
    (fs.run_stream_filings_upsert, fs.STREAM_FILINGS_UPSERT_SQL),
    (fs.run_stream_band_counts, fs.STREAM_BAND_COUNTS_SQL),
    (fs.run_stream_monthly_trend, fs.STREAM_MONTHLY_TREND_SQL),
    (fs.run_stream_downgrade_alerts, fs.STREAM_DOWNGRADE_ALERTS_SQL),
    (fs.run_stream_filing_intake, fs.STREAM_FILING_INTAKE_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_stream_matches_batch(spark, odd, run, sql):
    assert_matches(run(spark, odd), odd, sql)


def _split_feed(spark, path, parts):
    """The filings of ``path`` as ``parts`` files in a fresh folder, each file
    a random slice, so later files hold filings that were filed earlier."""
    folder = tempfile.mkdtemp(prefix="feed-")
    feed = read_table(spark, path, "filings").withColumn("part", (F.rand(7) * parts).cast("int"))
    for i in range(parts):
        (feed.where(F.col("part") == i).drop("part").coalesce(1)
         .write.parquet(os.path.join(folder, f"batch{i}")))
    return folder


def test_restarts_lose_and_double_nothing(spark, odd):
    feed = _split_feed(spark, odd, 4)
    out = fs.StreamTables(tempfile.mkdtemp(prefix="stream-"))
    staging = tempfile.mkdtemp(prefix="arrivals-")
    lookups = read_table(spark, odd, "companies"), read_table(spark, odd, "sectors")
    # Files arrive two at a time; the query stops after each arrival and restarts.
    for step, files in enumerate([["batch3", "batch0"], ["batch2", "batch1"]]):
        for name in files:
            src = os.path.join(feed, name)
            part = next(f for f in os.listdir(src) if f.endswith(".parquet"))
            os.link(os.path.join(src, part), os.path.join(staging, f"{name}.parquet"))
        stream = fs.filing_stream(spark, staging, max_files_per_trigger=1)
        fs.await_all(fs.start_current_filings(stream, out))
        if not step:
            fs.compact(spark, out.current, fs.KEY)
    con, current = duck(odd), fs.current_filings(spark, out)
    for result, sql in [(current, fs.STREAM_FILINGS_UPSERT_SQL),
                        (fs.band_counts(current, *lookups), fs.STREAM_BAND_COUNTS_SQL),
                        (fs.monthly_trend(current), fs.STREAM_MONTHLY_TREND_SQL),
                        (fs.downgrade_alerts(current, *lookups), fs.STREAM_DOWNGRADE_ALERTS_SQL)]:
        _, _, expected = sql_rows(con, sql)
        assert rows_of(result) == expected
    # The quarantine query is stateless: every invalid delivery is kept once.
    invalid = read_table(spark, odd, "filings").where(~is_valid_counts()).count()
    assert spark.read.parquet(out.quarantine).count() == invalid


def test_interrupted_and_replayed_batches_lose_nothing(spark, tmp_path):
    table = str(tmp_path)
    write = fs._batches_to(table, ["k"])
    rows = lambda *values: spark.createDataFrame(values, "k long, v long")
    write(rows((1, 10), (2, 20)), 0)
    write(rows((2, 21), (3, 30)), 1)
    # A write that stopped halfway has left data but no marker of its end.
    os.remove(os.path.join(table, "batch=1", "_SUCCESS"))
    assert sorted(map(tuple, fs.latest_rows(spark, table, ["k"]).collect())) == [(1, 10), (2, 20)]
    write(rows((2, 21), (3, 30)), 1)
    expected = [(1, 10), (2, 21), (3, 30)]
    assert sorted(map(tuple, fs.latest_rows(spark, table, ["k"]).collect())) == expected
    fs.compact(spark, table, ["k"])
    write(rows((3, 31)), 2)
    assert sorted(map(tuple, fs.latest_rows(spark, table, ["k"]).collect())) == [(1, 10), (2, 21), (3, 31)]


@pytest.mark.parametrize("files", [1, 3])
def test_feed_may_be_a_file_or_a_folder(spark, odd, tmp_path, files):
    feed = read_table(spark, odd, "filings")
    path = str(tmp_path / "headcount_filings.parquet")
    feed.repartition(files).write.parquet(path)
    if files == 1:
        path = os.path.join(path, next(f for f in os.listdir(path) if f.endswith(".parquet")))
    out = fs.StreamTables(str(tmp_path / "out"))
    fs.start_filing_intake(fs.filing_stream(spark, path), out).awaitTermination()
    assert fs.filing_intake(spark, out).agg(F.sum("deliveries")).first()[0] == feed.count()


def _feed_file(spark, folder, name, rows):
    from bandwise.schema import FILINGS
    spark.createDataFrame(rows, FILINGS).coalesce(1).write.parquet(os.path.join(folder, name))
    src = os.path.join(folder, name)
    return os.path.join(src, next(f for f in os.listdir(src) if f.endswith(".parquet")))


def test_correction_after_restart_retracts_alert_and_counts(spark):
    import datetime as dt
    from tests.builders import POLICY
    from bandwise.schema import COMPANIES, SECTORS
    companies = spark.createDataFrame([(1, "Co 1", "City", 1, "Small"), (2, "Co 2", "City", 1, "Small")],
                                      COMPANIES)
    sectors = spark.createDataFrame(POLICY, SECTORS)
    nov, dec, old = dt.date(2023, 11, 1), dt.date(2023, 12, 1), dt.date(2020, 1, 1)
    at = dt.datetime(2024, 1, 5)

    def filing(fid, company, month, national, filed):
        return (fid, company, month, 100, national, "x", filed, "api", None)

    scratch = tempfile.mkdtemp(prefix="feed-")
    arrivals = tempfile.mkdtemp(prefix="arrivals-")
    out = fs.StreamTables(tempfile.mkdtemp(prefix="stream-"))
    first = [filing(1, 1, nov, 12, at), filing(2, 1, dec, 3, at), filing(2, 1, dec, 3, at),
             filing(3, 2, dec, 12, at)]
    # A correction filed later turns December back to Green; a filing for a month
    # four years back arrives with it.
    second = [filing(4, 1, dec, 12, at + dt.timedelta(days=20)), filing(5, 2, old, 50, at),
              filing(2, 1, dec, 3, at)]
    for name, rows in [("a", first), ("b", second)]:
        os.link(_feed_file(spark, scratch, name, rows), os.path.join(arrivals, f"{name}.parquet"))
        stream = fs.filing_stream(spark, arrivals)
        fs.await_all(fs.start_current_filings(stream, out)
                     + [fs.start_filing_intake(stream, out)])
        rows = fs.current_filings(spark, out)
        alerts = {(r.company_id, r.snapshot_month) for r in fs.downgrade_alerts(rows, companies, sectors).collect()}
        counts = {(r.snapshot_month, r.rule_band): r.num_companies
                  for r in fs.band_counts(rows, companies, sectors).collect()}
        if name == "a":
            assert alerts == {(1, dec)}
            assert counts == {(nov, "Green"): 1, (dec, "Red"): 1, (dec, "Green"): 1}
    assert alerts == set()
    assert counts == {(nov, "Green"): 1, (dec, "Green"): 2, (old, "Platinum"): 1}
    current = {(r.company_id, r.snapshot_month): (r.filing_id, r.revisions)
               for r in fs.current_filings(spark, out).collect()}
    assert current[(1, dec)] == (4, 2) and current[(2, old)] == (5, 1)
    intake = {r.filed_date: (r.deliveries, r.filings, r.repeated_deliveries, r.companies)
              for r in fs.filing_intake(spark, out).collect()}
    # Six deliveries on 5 January over both runs: four filings, filing 2 delivered three times.
    assert intake[dt.date(2024, 1, 5)] == (6, 4, 2, 2)
    assert intake[dt.date(2024, 1, 25)] == (1, 1, 0, 1)


def test_alerts_are_upserted_by_batch(spark):
    import datetime as dt
    from tests.builders import tables
    from tests.test_history import companies, filing
    nov, dec = dt.date(2023, 11, 1), dt.date(2023, 12, 1)
    t = tables(spark, companies=companies(1, 2))
    scratch, arrivals = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="arrivals-")
    out = fs.StreamTables(tempfile.mkdtemp(prefix="stream-"))
    steps = [
        ([filing(1, 1, dec, 100, 3), filing(2, 2, nov, 100, 12), filing(3, 2, dec, 100, 12)], set()),
        # The month before arrives late and turns December into a fall.
        ([filing(4, 1, nov, 100, 12)], {(1, dec, "Green", "Red", 1)}),
        ([filing(5, 2, dec, 100, 7, hour=1)], {(1, dec, "Green", "Red", 1), (2, dec, "Green", "Yellow", 5)}),
        # A correction takes the first alert back.
        ([filing(6, 1, dec, 100, 50, hour=1)], {(2, dec, "Green", "Yellow", 5)})]
    for k, (rows, expected) in enumerate(steps):
        os.link(_feed_file(spark, scratch, f"s{k}", rows), os.path.join(arrivals, f"s{k}.parquet"))
        fs.start_downgrade_alerts(fs.filing_stream(spark, arrivals), t.companies, t.sectors, out).awaitTermination()
        assert {tuple(r) for r in fs.active_alerts(spark, out).collect()} == expected
    # Only what a batch concerns was written with it.
    last = spark.read.parquet(max(fs._complete(spark, out.alerts, "batch").items())[1])
    assert {r.company_id for r in last.collect()} == {1}


def test_many_batches_leave_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fs, "COMPACT_EVERY", 4)
    table, expected = str(tmp_path), {}
    write = fs._batches_to(table, ["k"])
    for k in range(30):
        write(spark.createDataFrame([(k % 7, k)], "k long, v long").coalesce(1), k)
        expected[k % 7] = k
    assert len(os.listdir(table)) <= 3 * 4
    assert dict(map(tuple, fs.latest_rows(spark, table, ["k"]).collect())) == expected
    # A writer started anew replays the last merged batch without harm.
    fs._batches_to(table, ["k"])(spark.createDataFrame([(27 % 7, 27)], "k long, v long"), 27)
    assert dict(map(tuple, fs.latest_rows(spark, table, ["k"]).collect())) == expected


def test_state_is_kept_on_disk(spark, odd, tmp_path):
    before = {k: spark.conf.get(k, None) for k in fs.STATE_SETTINGS}
    stream, out = fs.filing_stream(spark, f"{odd}/headcount_filings.parquet"), fs.StreamTables(str(tmp_path))
    lookups = read_table(spark, odd, "companies"), read_table(spark, odd, "sectors")
    queries = [fs.start_current_filings(stream, out)[0], fs.start_downgrade_alerts(stream, *lookups, out),
               fs.start_filing_intake(stream, out)]
    fs.await_all(queries)
    for query in queries:
        for state in query.lastProgress["stateOperators"]:
            assert any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert {k: spark.conf.get(k, None) for k in fs.STATE_SETTINGS} == before


def test_a_single_folder_is_read_without_grouping(spark, tmp_path):
    write, plan = fs._batches_to(str(tmp_path), ["k"]), lambda: fs.latest_rows(spark, str(tmp_path), ["k"])._jdf.queryExecution().toString()
    write(spark.createDataFrame([(1, 10), (None, 20)], "k long, v long"), 0)
    assert "Aggregate" not in plan()
    write(spark.createDataFrame([(1, 11)], "k long, v long"), 1)
    assert "Aggregate" in plan()
    assert set(map(tuple, fs.latest_rows(spark, str(tmp_path), ["k"]).collect())) == {(1, 11), (None, 20)}


def test_intake_counts_distinct_values_of_one_column(spark, tmp_path):
    out = fs.StreamTables(str(tmp_path))
    row = spark.sql("SELECT DATE '2024-01-05' AS filed_date, 'api' AS channel, 1L AS filing_id, 7L AS company_id, 3L AS deliveries")
    fs._batches_to(out.intake, fs.INTAKE_KEY)(row, 0)
    intake = fs.filing_intake(spark, out)
    assert tuple(intake.first())[2:] == (3, 1, 2, 1)
    # For two columns Spark copies every row.
    assert "Expand" not in intake._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_state_is_split_by_the_size_of_the_feed(spark, odd, monkeypatch, run, sql):
    size, started, start = os.path.getsize(f"{odd}/headcount_filings.parquet"), [], fs._start
    monkeypatch.setattr(fs, "STATE_SHARE", size // 11 + 1)
    monkeypatch.setattr(fs, "_start", lambda *args: started.append(start(*args)) or started[-1])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert int(before) < 11
    assert_matches(run(spark, odd), odd, sql)
    assert {s["numShufflePartitions"] for q in started for s in q.lastProgress["stateOperators"]} == {11}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
