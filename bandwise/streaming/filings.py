"""Structured Streaming jobs over the filing feed.

One stateful query keeps the current filing of every company-month:

    valid filings → dropDuplicates(filing_id) → groupBy(company, month)
                  → max(struct(filed_at, filing_id, ...)), count(*)

Its state (every filing id seen, and each key's best filing) lives in the
query's checkpoint, so a late filing of any age still lands: there is no
watermark.  Each micro-batch emits the keys it changed (update mode).

The sink writes each micro-batch to a folder named by its batch id.  A batch
that is replayed after a stop replaces its own folder, so nothing is lost or
counted twice, and writing a batch costs what the batch holds, whatever the
table has grown to.  The current row of a key is that of its latest batch; band
counts and the trend are computed from the current rows when read, so a replaced
filing counts nowhere.  Every ``COMPACT_EVERY`` batches the job merges them into
one folder and removes what it merged before, so that a stream can run for years.

Downgrade alerts are a table of their own: each micro-batch upserts the alerts of the
company-months it changed, and those of the months after, which are compared with them.

Invalid filings go, with their reason, to a quarantine written by a second,
stateless query with its own checkpoint.  Daily intake counts run as a third
query of the same shape.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.functions.bands import band_rank, rule_band
from bandwise.functions.exact import ratio_pct
from bandwise.functions.validity import is_valid_counts, rejection_reason
from bandwise.operators.enrich import company_sectors
from bandwise.operators.filings import FILED, KEY
from bandwise.schema import FILINGS
from bandwise.session import fresh_dir, shared_dir
from bandwise.sources.tables import read_table, table_path

# Batches after which a stream merges its table into one folder.
COMPACT_EVERY = 50
# Bytes of the feed for each partition of a stream's state.
STATE_SHARE = 16 << 20
INTAKE_KEY = ["filed_date", "channel", "filing_id", "company_id"]
_THRESHOLDS = ("yellow_bp", "green_bp", "high_green_bp")
# The state grows with every filing ever seen.  RocksDB keeps it on the executors' disks; Spark's
# default would hold all of it as objects on their heaps.
_STATE = "spark.sql.streaming.stateStore."
STATE_SETTINGS = {
    f"{_STATE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}rocksdb.trackTotalNumberOfRows": "false",
}
_PARTITIONS = "spark.sql.shuffle.partitions"


def filing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The filing table at ``path``, one file or a folder of files, as a stream.
    ``max_files_per_trigger`` bounds a micro-batch; without it the first one takes
    all there is."""
    reader = spark.readStream.schema(FILINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = path.rstrip("/")
    # Spark only streams from a folder or a pattern; as a pattern the path may be one file too.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def state_partitions(spark: SparkSession, path: str) -> int:
    """Partitions for the state of a stream over the filings at ``path``: as many as keep the
    share of each, and so its task, the same however large the feed is, and no fewer than the
    session's.  A stream keeps the number of its first run; one that starts on a small feed and
    is to grow large should be given more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = sum(files.getContentSummary(f.getPath()).getLength() for f in files.globStatus(path) or [])
    return max(int(spark.conf.get(_PARTITIONS)), -(-size // STATE_SHARE))


def current_filing_updates(stream: DataFrame) -> DataFrame:
    """Per company-month, the current valid filing and the number of distinct
    valid filings so far; emitted in update mode as keys change."""
    best = F.max(F.struct("filed_at", "filing_id", *FILED)).alias("w")
    return (stream.where(is_valid_counts()).dropDuplicates(["filing_id"])
            .groupBy(*KEY).agg(best, F.count("*").alias("revisions"))
            .select(*KEY, "w.filing_id", "w.total_headcount", "w.national_headcount", "w.band",
                    "w.filed_at", "revisions"))


def intake_updates(stream: DataFrame) -> DataFrame:
    """Deliveries per filing; repeats of a filing_id are identical copies, so the
    filing fixes its day, channel and company."""
    return (stream.groupBy(F.to_date("filed_at").alias("filed_date"), "channel", "filing_id", "company_id")
            .agg(F.count("*").alias("deliveries")))


@dataclass
class StreamTables:
    """Folders of one streaming job: its checkpoints and the tables it keeps."""

    root: str

    @property
    def current(self) -> str:
        return f"{self.root}/current"

    @property
    def intake(self) -> str:
        return f"{self.root}/intake"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _complete(spark: SparkSession, table: str, kind: str) -> dict[int, str]:
    """The folders ``<kind>=<batch id>`` of a table that were written to the end,
    which the marker file Spark writes last tells."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/{kind}=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    folders = [str(f.getPath().getParent()) for f in found or []]
    return {int(f.rpartition("=")[2]): f for f in folders}


def latest_rows(spark: SparkSession, table: str, key: list[str]) -> DataFrame:
    """The current row of every key: the one from its latest batch."""
    merged = _complete(spark, table, "merged")
    upto = max(merged, default=-1)
    parts = {k: f for k, f in _complete(spark, table, "batch").items() if k > upto}
    if merged:
        parts[upto] = merged[upto]
    if not parts:
        raise ValueError(f"no batch has been written to {table}")
    rows = None
    for number, folder in sorted(parts.items()):
        part = spark.read.parquet(folder).withColumn("batch", F.lit(number).cast("long"))
        rows = part if rows is None else rows.unionByName(part)
    columns = [c for c in rows.columns if c not in (*key, "batch")]
    if len(parts) == 1:
        return rows.select(*key, *columns)  # a folder holds a key once
    return (rows.groupBy(*key).agg(F.max(F.struct("batch", *columns)).alias("latest"))
            .select(*key, *(f"latest.{c}" for c in columns)))


def compact(spark: SparkSession, table: str, key: list[str]) -> None:
    """Merges all batches so far into one folder.  Readers turn to it once it is
    complete; until then, and if this is interrupted, they read the batches."""
    upto = max(_complete(spark, table, "batch"), default=None)
    if upto is not None and upto not in _complete(spark, table, "merged"):
        latest_rows(spark, table, key).write.mode("overwrite").parquet(f"{table}/merged={upto}")


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _batches_to(table: str, key: list[str]):
    """A writer of micro-batches that compacts the table as it grows.  It only removes folders it
    has written itself, and those only once a second merge has replaced them, so that a
    reader that has just started on them can finish."""
    written: list[str] = []
    merged: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id <= max(_complete(spark, table, "merged"), default=-1):
            return  # a replay of a batch that has been merged already
        folder = f"{table}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        written.append(folder)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            compact(spark, table, key)
            while merged:
                _remove(spark, merged.pop())
            merged.extend([*written, f"{table}/merged={batch_id}"])
            written.clear()
    return write


def _alerts_to(out: StreamTables, companies: DataFrame, sectors: DataFrame):
    """A writer that keeps the current filings and upserts the alerts they change.  Every
    company-month concerned gets a row, ``active`` or not, so a replay writes the same."""
    write_current, write_alerts = _batches_to(out.current, KEY), _batches_to(out.alerts, KEY)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_current(batch, batch_id)
        # The batch as written, which need not be computed again.
        folder = _complete(spark, out.current, "batch").get(batch_id)
        changed = spark.read.parquet(folder) if folder else batch
        step = lambda n: changed.select("company_id", F.add_months("snapshot_month", n).alias("snapshot_month"))
        concerned = step(0).unionByName(step(1)).distinct()
        current = latest_rows(spark, out.current, KEY)
        near = current.join(concerned.unionByName(step(-1)).distinct(), KEY, "left_semi")
        alerts = concerned.join(downgrade_alerts(near, companies, sectors), KEY, "left")
        write_alerts(alerts.join(current.select(*KEY), KEY, "left_semi")
                     .withColumn("active", F.col("band").isNotNull()), batch_id)
    return write


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True) if available_now else writer


def _start(writer, spark: SparkSession, partitions: int | None):
    """Starts a stream with its state on disk, in ``partitions`` parts or as many as the session
    shuffles to.  Settings for the store that the session has made itself hold; what is set here
    is only there while the stream takes its copy."""
    settings = {k: v for k, v in STATE_SETTINGS.items() if spark.conf.get(k, None) is None}
    if partitions:
        settings[_PARTITIONS] = str(partitions)
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_current_filings(stream: DataFrame, out: StreamTables, available_now: bool = True,
                          processing_time: str | None = None, partitions: int | None = None):
    """Starts the current-filings query, its state in ``partitions`` parts, and the quarantine
    query; returns both."""
    shared_dir(stream.sparkSession)
    updates = _trigger(current_filing_updates(stream).writeStream.outputMode("update")
                       .foreachBatch(_batches_to(out.current, KEY))
                       .option("checkpointLocation", out.checkpoint("current")),
                       available_now, processing_time)
    rejected = stream.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
    quarantine = _trigger(rejected.writeStream.format("parquet").outputMode("append")
                          .option("checkpointLocation", out.checkpoint("quarantine")),
                          available_now, processing_time)
    return [_start(updates, stream.sparkSession, partitions), quarantine.start(out.quarantine)]


def start_downgrade_alerts(stream: DataFrame, companies: DataFrame, sectors: DataFrame, out: StreamTables,
                           available_now: bool = True, processing_time: str | None = None,
                           partitions: int | None = None):
    """Starts the alert query, which keeps its own current filings under ``out``; returns it."""
    shared_dir(stream.sparkSession)
    alerts = _trigger(current_filing_updates(stream).writeStream.outputMode("update")
                      .foreachBatch(_alerts_to(out, companies, sectors))
                      .option("checkpointLocation", out.checkpoint("alerts")),
                      available_now, processing_time)
    return _start(alerts, stream.sparkSession, partitions)


def active_alerts(spark: SparkSession, out: StreamTables) -> DataFrame:
    """The alerts that hold now."""
    return latest_rows(spark, out.alerts, KEY).where("active").drop("active")


def start_filing_intake(stream: DataFrame, out: StreamTables, available_now: bool = True,
                        processing_time: str | None = None, partitions: int | None = None):
    """Starts the daily intake query; returns it."""
    shared_dir(stream.sparkSession)
    intake = _trigger(intake_updates(stream).writeStream.outputMode("update")
                      .foreachBatch(_batches_to(out.intake, INTAKE_KEY))
                      .option("checkpointLocation", out.checkpoint("intake")),
                      available_now, processing_time)
    return _start(intake, stream.sparkSession, partitions)


def await_all(queries) -> None:
    for query in queries:
        query.awaitTermination()


def current_filings(spark: SparkSession, out: StreamTables) -> DataFrame:
    """The current filing of each company-month as kept by the stream."""
    return latest_rows(spark, out.current, KEY)


def _graded(current: DataFrame, companies: DataFrame, sectors: DataFrame) -> DataFrame:
    policy = company_sectors(companies, sectors, sector_cols=_THRESHOLDS)
    return current.join(policy, "company_id").withColumn("rule_band", rule_band())


def band_counts(current: DataFrame, companies: DataFrame, sectors: DataFrame) -> DataFrame:
    """Companies per month and rule band."""
    return (_graded(current, companies, sectors).where(F.col("rule_band").isNotNull())
            .groupBy("snapshot_month", "rule_band").agg(F.count("*").alias("num_companies")))


def monthly_trend(current: DataFrame) -> DataFrame:
    """Companies, staff and national share per month."""
    return (current.groupBy("snapshot_month").agg(
        F.count("*").alias("companies"), F.sum("total_headcount").alias("total_workers"),
        F.sum("national_headcount").alias("national_workers"))
        .withColumn("national_pct", ratio_pct("national_workers", "total_workers", 2)))


def downgrade_alerts(current: DataFrame, companies: DataFrame, sectors: DataFrame) -> DataFrame:
    """Company-months whose rule band is worse than the month before."""
    graded = _graded(current, companies, sectors).select(*KEY, "filing_id", F.col("rule_band").alias("band"))
    before = graded.select("company_id", F.add_months("snapshot_month", 1).alias("snapshot_month"),
                           F.col("band").alias("prev_band"))
    return (graded.join(before, KEY).where(band_rank("band") > band_rank("prev_band"))
            .select("company_id", "snapshot_month", "prev_band", "band", "filing_id"))


def filing_intake(spark: SparkSession, out: StreamTables) -> DataFrame:
    """Deliveries, filings and companies per day and channel; the table has one row per filing."""
    return (latest_rows(spark, out.intake, INTAKE_KEY).groupBy("filed_date", "channel").agg(
        F.sum("deliveries").alias("deliveries"), F.count("*").alias("filings"),
        F.count_distinct("company_id").alias("companies"))
        .select("filed_date", "channel", "deliveries", "filings",
                (F.col("deliveries") - F.col("filings")).alias("repeated_deliveries"), "companies"))


def run_stream_filings_upsert(spark: SparkSession, path: str) -> DataFrame:
    out, feed = StreamTables(fresh_dir(spark, "stream")), table_path(path, "filings")
    await_all(start_current_filings(filing_stream(spark, feed), out, partitions=state_partitions(spark, feed)))
    return current_filings(spark, out)


def run_stream_band_counts(spark: SparkSession, path: str) -> DataFrame:
    return band_counts(run_stream_filings_upsert(spark, path), read_table(spark, path, "companies"),
                       read_table(spark, path, "sectors"))


def run_stream_monthly_trend(spark: SparkSession, path: str) -> DataFrame:
    return monthly_trend(run_stream_filings_upsert(spark, path))


def run_stream_downgrade_alerts(spark: SparkSession, path: str) -> DataFrame:
    out, feed = StreamTables(fresh_dir(spark, "stream")), table_path(path, "filings")
    start_downgrade_alerts(filing_stream(spark, feed), read_table(spark, path, "companies"),
                           read_table(spark, path, "sectors"), out,
                           partitions=state_partitions(spark, feed)).awaitTermination()
    return active_alerts(spark, out)


def run_stream_filing_intake(spark: SparkSession, path: str) -> DataFrame:
    out, feed = StreamTables(fresh_dir(spark, "stream")), table_path(path, "filings")
    start_filing_intake(filing_stream(spark, feed), out, partitions=state_partitions(spark, feed)).awaitTermination()
    return filing_intake(spark, out)


_VALID = """company_id IS NOT NULL AND snapshot_month IS NOT NULL AND total_headcount IS NOT NULL
   AND national_headcount IS NOT NULL AND day(snapshot_month) = 1 AND total_headcount > 0
   AND national_headcount >= 0 AND national_headcount <= total_headcount"""
_CURRENT = f"""
  SELECT company_id, snapshot_month, filing_id, total_headcount, national_headcount, band, filed_at,
         revisions
  FROM (SELECT *, row_number() OVER (PARTITION BY company_id, snapshot_month
                                     ORDER BY filed_at DESC, filing_id DESC) AS pos,
               count(*) OVER (PARTITION BY company_id, snapshot_month) AS revisions
        FROM (SELECT DISTINCT * FROM headcount_filings WHERE {_VALID}))
  WHERE pos = 1"""
_RULE = """CASE WHEN 10000 * f.national_headcount >= 4000 * f.total_headcount THEN 'Platinum'
     WHEN 10000 * f.national_headcount >= CAST(round(k.high_green_threshold * 10000) AS BIGINT) * f.total_headcount THEN 'High Green'
     WHEN 10000 * f.national_headcount >= CAST(round(k.green_threshold * 10000) AS BIGINT) * f.total_headcount THEN 'Green'
     WHEN 10000 * f.national_headcount >= CAST(round(k.yellow_threshold * 10000) AS BIGINT) * f.total_headcount THEN 'Yellow'
     ELSE 'Red' END"""

STREAM_FILINGS_UPSERT_SQL = _CURRENT

STREAM_BAND_COUNTS_SQL = f"""
SELECT f.snapshot_month, {_RULE} AS rule_band, count(*) AS num_companies
FROM ({_CURRENT}) f JOIN companies c ON c.company_id = f.company_id JOIN sectors k ON k.sector_id = c.sector_id
GROUP BY 1, 2
"""

STREAM_MONTHLY_TREND_SQL = f"""
SELECT snapshot_month, count(*) AS companies, CAST(sum(total_headcount) AS BIGINT) AS total_workers,
       CAST(sum(national_headcount) AS BIGINT) AS national_workers,
       CAST(sign(sum(national_headcount)) * ((2 * abs(10000 * sum(national_headcount)) + sum(total_headcount))
            // (2 * sum(total_headcount))) AS DOUBLE) / 100 AS national_pct
FROM ({_CURRENT}) GROUP BY snapshot_month
"""

STREAM_DOWNGRADE_ALERTS_SQL = f"""
WITH g AS (
  SELECT f.company_id, f.snapshot_month, f.filing_id, {_RULE} AS band
  FROM ({_CURRENT}) f JOIN companies c ON c.company_id = f.company_id
  JOIN sectors k ON k.sector_id = c.sector_id),
r AS (SELECT *, CASE band WHEN 'Platinum' THEN 1 WHEN 'High Green' THEN 2 WHEN 'Green' THEN 3
                          WHEN 'Yellow' THEN 4 WHEN 'Red' THEN 5 END AS rank FROM g)
SELECT a.company_id, a.snapshot_month, b.band AS prev_band, a.band, a.filing_id
FROM r a JOIN r b ON b.company_id = a.company_id
 AND b.snapshot_month = CAST(a.snapshot_month - INTERVAL 1 MONTH AS DATE)
WHERE a.rank > b.rank
"""

STREAM_FILING_INTAKE_SQL = """
SELECT CAST(filed_at AS DATE) AS filed_date, channel, count(*) AS deliveries,
       count(DISTINCT filing_id) AS filings, count(*) - count(DISTINCT filing_id) AS repeated_deliveries,
       count(DISTINCT company_id) AS companies
FROM headcount_filings GROUP BY 1, 2
"""
