"""Parsing bulk-uploaded CSV lines into typed filing rows.

Each uploaded line is one row of ``filing_uploads``, so parsing is a per-row
projection of built-in string functions: no Python per line, and lines of one
file need not meet in one task.

Per line: drop a leading U+FEFF and a trailing carriage return; skip empty
lines and headers (first field, trimmed, equal to ``company_id`` in any case);
split on commas into exactly five fields (company_id, snapshot_month,
total_headcount, national_headcount, band); trim each field of spaces and then
of one pair of surrounding double quotes.  A line is valid when the id and the
counts are integers, the month is ``yyyy-mm-01``, ``total > 0`` and
``0 <= national <= total``.  An empty band is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.session import fresh_dir
from bandwise.sources.sinks import write_table
from bandwise.sources.tables import Tables, read_tables

_INTEGER = r"^-?[0-9]+$"
_FIRST_OF_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])-01$"
FIELDS = ["company_id", "snapshot_month", "total_headcount", "national_headcount", "band"]


def _field(parts, i: int):
    trimmed = F.trim(F.get(parts, i))
    quoted = trimmed.startswith('"') & trimmed.endswith('"') & (F.length(trimmed) >= 2)
    return F.when(quoted, trimmed.substr(F.lit(2), F.length(trimmed) - 2)).otherwise(trimmed)


def classified_lines(uploads: DataFrame) -> DataFrame:
    """Upload lines with typed fields, ``skip`` for empty and header lines, and
    ``reason``, the first check a non-skipped line fails (NULL when valid)."""
    text = F.regexp_replace(F.regexp_replace("line", "^\ufeff", ""), r"\r\z", "")
    rows = uploads.withColumn("text", text).withColumn("parts", F.split("text", ",", -1))
    header = F.coalesce(F.lower(F.trim(F.get(F.col("parts"), 0))) == "company_id", F.lit(False))
    rows = rows.select(
        "line_id", "file_name", "line_no", "uploaded_at", "text",
        F.size("parts").alias("n_fields"), ((F.col("text") == "") | header).alias("skip"),
        *[_field(F.col("parts"), i).alias(f"f_{name}") for i, name in enumerate(FIELDS)])

    def integer(name):
        raw = F.col(f"f_{name}")
        return F.when(raw.rlike(_INTEGER), raw.try_cast("long"))

    rows = rows.select(
        "line_id", "file_name", "line_no", "uploaded_at", "text", "n_fields", "skip",
        integer("company_id").alias("company_id"),
        F.when(F.col("f_snapshot_month").rlike(_FIRST_OF_MONTH),
               F.to_date("f_snapshot_month")).alias("snapshot_month"),
        integer("total_headcount").alias("total_headcount"),
        integer("national_headcount").alias("national_headcount"),
        F.when(F.col("f_band") != "", F.col("f_band")).alias("band"))
    reason = (F.when(F.col("n_fields") != 5, F.lit("field_count"))
              .when(F.col("company_id").isNull(), F.lit("bad_company_id"))
              .when(F.col("snapshot_month").isNull(), F.lit("bad_month"))
              .when(F.col("total_headcount").isNull() | F.col("national_headcount").isNull(),
                    F.lit("bad_count"))
              .when(F.col("total_headcount") <= 0, F.lit("nonpositive_total"))
              .when((F.col("national_headcount") < 0)
                    | (F.col("national_headcount") > F.col("total_headcount")),
                    F.lit("national_out_of_range")))
    return rows.withColumn("reason", F.when(~F.col("skip"), reason))


def parse_filing_uploads(t: Tables, out: str | None = None) -> DataFrame:
    """Valid upload lines as typed filing rows.  With ``out`` set, malformed
    lines go to ``out/quarantine`` (file_name, line_no, reason) and the parsed
    rows to ``out/parsed``, which is returned."""
    lines = classified_lines(t.uploads)
    parsed = lines.where(~F.col("skip") & F.col("reason").isNull()).select(
        "line_id", "file_name", "line_no", "company_id", "snapshot_month", "total_headcount",
        "national_headcount", "band", "uploaded_at")
    if out is None:
        return parsed
    write_table(lines.where(F.col("reason").isNotNull())
                .select("line_id", "file_name", "line_no", "text", "reason"), f"{out}/quarantine")
    return write_table(parsed, f"{out}/parsed")


REASONS = ["field_count", "bad_company_id", "bad_month", "bad_count", "nonpositive_total",
           "national_out_of_range"]


def upload_file_summary(t: Tables) -> DataFrame:
    """Per uploaded file: its lines, the blank and header lines skipped, the
    rows parsed and the lines quarantined, with a count per quarantine reason,
    so senders of malformed files can be followed up."""
    lines = classified_lines(t.uploads)
    blank = F.col("skip") & (F.col("text") == "")
    return lines.groupBy("file_name").agg(
        F.min("uploaded_at").alias("uploaded_at"), F.count("*").alias("lines"),
        F.count_if(blank).alias("blank_lines"), F.count_if(F.col("skip") & ~blank).alias("header_lines"),
        F.count_if(~F.col("skip") & F.col("reason").isNull()).alias("parsed_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined_lines"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS])


def reconcile_uploads(t: Tables) -> DataFrame:
    """Every valid upload line with what the filing feed says of its company-month: 'agrees' if
    any filing has both its counts, 'differs' if there are only others, else 'missing'.

    The feed is first reduced to its distinct statements and then to its company-months, so a
    company that resends in bulk adds no rows to the joins, and each line joins at most one row.
    """
    key, counts = ["company_id", "snapshot_month"], ["total_headcount", "national_headcount"]
    stated = t.filings.groupBy(*key, *counts).agg(F.lit(True).alias("agrees"))
    filed = t.filings.groupBy(*key).agg(F.lit(True).alias("filed"))
    return (parse_filing_uploads(t).join(filed, key, "left").join(stated, key + counts, "left")
            .select("line_id", "file_name", *key, *counts,
                    F.when(F.col("agrees"), "agrees").when(F.col("filed"), "differs")
                    .otherwise("missing").alias("status")))


def run_reconcile_uploads(spark: SparkSession, path: str) -> DataFrame:
    return reconcile_uploads(read_tables(spark, path))


def run_upload_file_summary(spark: SparkSession, path: str) -> DataFrame:
    return upload_file_summary(read_tables(spark, path))


def run_parse_filing_uploads(spark: SparkSession, path: str) -> DataFrame:
    return parse_filing_uploads(read_tables(spark, path), fresh_dir(spark, "uploads"))


PARSE_FILING_UPLOADS_SQL = r"""
WITH l AS (
  SELECT line_id, file_name, line_no, uploaded_at,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS text
  FROM filing_uploads),
p AS (SELECT *, string_split(text, ',') AS parts FROM l),
f AS (
  SELECT *, len(parts) AS n,
         [CASE WHEN length(trim(x, ' ')) >= 2 AND starts_with(trim(x, ' '), '"') AND ends_with(trim(x, ' '), '"')
               THEN substr(trim(x, ' '), 2, length(trim(x, ' ')) - 2) ELSE trim(x, ' ') END
          FOR x IN parts] AS v
  FROM p
  WHERE text <> '' AND lower(trim(parts[1], ' ')) <> 'company_id')
SELECT line_id, file_name, line_no, TRY_CAST(v[1] AS BIGINT) AS company_id, CAST(v[2] AS DATE) AS snapshot_month,
       TRY_CAST(v[3] AS BIGINT) AS total_headcount, TRY_CAST(v[4] AS BIGINT) AS national_headcount,
       CASE WHEN v[5] = '' THEN NULL ELSE v[5] END AS band, uploaded_at
FROM f
WHERE n = 5 AND regexp_full_match(v[1], '-?[0-9]+') AND regexp_full_match(v[3], '-?[0-9]+')
  AND regexp_full_match(v[4], '-?[0-9]+') AND regexp_full_match(v[2], '[0-9]{4}-(0[1-9]|1[0-2])-01')
  AND TRY_CAST(v[1] AS BIGINT) IS NOT NULL
  AND TRY_CAST(v[3] AS BIGINT) > 0 AND TRY_CAST(v[4] AS BIGINT) >= 0
  AND TRY_CAST(v[4] AS BIGINT) <= TRY_CAST(v[3] AS BIGINT)
"""

RECONCILE_UPLOADS_SQL = f"""
SELECT u.line_id, u.file_name, u.company_id, u.snapshot_month, u.total_headcount, u.national_headcount,
       CASE WHEN count(f.filing_id) = 0 THEN 'missing'
            WHEN count(*) FILTER (WHERE f.total_headcount = u.total_headcount
                                    AND f.national_headcount = u.national_headcount) > 0 THEN 'agrees'
            ELSE 'differs' END AS status
FROM ({PARSE_FILING_UPLOADS_SQL}) u
LEFT JOIN headcount_filings f ON f.company_id = u.company_id AND f.snapshot_month = u.snapshot_month
GROUP BY ALL
"""

UPLOAD_FILE_SUMMARY_SQL = r"""
WITH l AS (
  SELECT file_name, uploaded_at,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS text
  FROM filing_uploads),
p AS (SELECT *, string_split(text, ',') AS parts FROM l),
f AS (
  SELECT *, len(parts) AS n, text = '' AS blank,
         text <> '' AND lower(trim(parts[1], ' ')) = 'company_id' AS header,
         [CASE WHEN length(trim(x, ' ')) >= 2 AND starts_with(trim(x, ' '), '"') AND ends_with(trim(x, ' '), '"')
               THEN substr(trim(x, ' '), 2, length(trim(x, ' ')) - 2) ELSE trim(x, ' ') END
          FOR x IN parts] AS v
  FROM p),
c AS (
  SELECT *,
    CASE WHEN blank OR header THEN NULL
         WHEN n <> 5 THEN 'field_count'
         WHEN NOT regexp_full_match(v[1], '-?[0-9]+') OR TRY_CAST(v[1] AS BIGINT) IS NULL THEN 'bad_company_id'
         WHEN NOT regexp_full_match(v[2], '[0-9]{4}-(0[1-9]|1[0-2])-01') THEN 'bad_month'
         WHEN NOT regexp_full_match(v[3], '-?[0-9]+') OR NOT regexp_full_match(v[4], '-?[0-9]+')
              OR TRY_CAST(v[3] AS BIGINT) IS NULL OR TRY_CAST(v[4] AS BIGINT) IS NULL THEN 'bad_count'
         WHEN TRY_CAST(v[3] AS BIGINT) <= 0 THEN 'nonpositive_total'
         WHEN TRY_CAST(v[4] AS BIGINT) < 0 OR TRY_CAST(v[4] AS BIGINT) > TRY_CAST(v[3] AS BIGINT)
              THEN 'national_out_of_range'
    END AS reason
  FROM f)
SELECT file_name, min(uploaded_at) AS uploaded_at, count(*) AS lines,
       count(*) FILTER (WHERE blank) AS blank_lines, count(*) FILTER (WHERE header) AS header_lines,
       count(*) FILTER (WHERE NOT blank AND NOT header AND reason IS NULL) AS parsed_rows,
       count(reason) AS quarantined_lines,
       count(*) FILTER (WHERE reason = 'field_count') AS field_count,
       count(*) FILTER (WHERE reason = 'bad_company_id') AS bad_company_id,
       count(*) FILTER (WHERE reason = 'bad_month') AS bad_month,
       count(*) FILTER (WHERE reason = 'bad_count') AS bad_count,
       count(*) FILTER (WHERE reason = 'nonpositive_total') AS nonpositive_total,
       count(*) FILTER (WHERE reason = 'national_out_of_range') AS national_out_of_range
FROM c GROUP BY file_name
"""
