"""Jobs over the manifest of daily log files: retention, lateness and sizes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.layout import date_in_path
from logsift.operators.dedup import drop_copies
from logsift.sources.tables import log_files, log_lines


# Day a retention question is asked about when none is given.
DEFAULT_AS_OF = "2024-04-10"


def expired_archive_files(
    spark: SparkSession,
    tables_dir: str,
    as_of: str | dt.date = DEFAULT_AS_OF,
    days: int = 100,
) -> DataFrame:
    """Files a ``days``-day retention would delete as of ``as_of``; nothing is deleted."""
    as_of_date = F.to_date(F.lit(str(as_of)))
    files = log_files(spark, tables_dir, "file_path", "host", "size_bytes").withColumn(
        "file_date", date_in_path(F.col("file_path"))
    )
    expired = files.where(F.col("file_date") < F.date_sub(as_of_date, int(days)))
    return expired.select(
        "file_path",
        "host",
        "file_date",
        F.datediff(as_of_date, F.col("file_date")).cast("int").alias("age_days"),
        "size_bytes",
    )


def late_file_arrivals(
    spark: SparkSession, tables_dir: str, grace: str = "1 day"
) -> DataFrame:
    """Files last written more than ``grace`` after their day ended."""
    files = log_files(spark, tables_dir, "file_path", "host", "modified_at").withColumn(
        "file_date", date_in_path(F.col("file_path"))
    )
    modified = F.col("modified_at").cast("timestamp_ntz")
    day_end = F.to_timestamp_ntz(F.date_add(F.col("file_date"), 1).cast("string"))
    late = files.where(modified > day_end + F.expr(f"INTERVAL {grace}"))
    return late.select(
        "file_path",
        "host",
        "file_date",
        modified.alias("modified_at"),
        F.timestamp_diff("SECOND", day_end, modified).cast("long").alias("delay_seconds"),
    )


def archive_size_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does each file's recorded size equal the UTF-8 bytes of its lines plus newlines?

    Lines are reduced to (file, line number, byte count) before de-duplication,
    and to one row per file before they meet the manifest.
    """
    sizes = (
        log_lines(spark, tables_dir, "file_path", "line_no", "line")
        .select("file_path", "line_no", (F.octet_length("line") + 1).alias("b"))
        .transform(drop_copies)
        .groupBy("file_path")
        .agg(F.sum("b").cast("long").alias("line_bytes"), F.count("*").alias("n_lines"))
    )
    files = log_files(spark, tables_dir, "file_path", "size_bytes")
    joined = files.join(sizes, "file_path", "full_outer")
    return joined.select(
        "file_path",
        "size_bytes",
        "line_bytes",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.col("size_bytes") == F.col("line_bytes"), F.lit(False)).alias("matches"),
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return with their default settings.

_FILE_DATE_SQL = "try_strptime(regexp_extract(file_path, '.*(\\d{4}-\\d{2}-\\d{2})', 1), '%Y-%m-%d')::DATE"

EXPIRED_ARCHIVE_FILES_SQL = f"""
SELECT file_path, host, {_FILE_DATE_SQL} AS file_date,
       CAST(DATE '{DEFAULT_AS_OF}' - {_FILE_DATE_SQL} AS INTEGER) AS age_days, size_bytes
FROM log_files WHERE {_FILE_DATE_SQL} < DATE '{DEFAULT_AS_OF}' - INTERVAL 100 DAY"""

LATE_FILE_ARRIVALS_SQL = f"""
SELECT file_path, host, {_FILE_DATE_SQL} AS file_date, modified_at,
       date_diff('second', CAST({_FILE_DATE_SQL} + 1 AS TIMESTAMP), modified_at) AS delay_seconds
FROM log_files
WHERE modified_at > CAST({_FILE_DATE_SQL} + 1 AS TIMESTAMP) + INTERVAL 1 DAY"""

ARCHIVE_SIZE_CHECK_SQL = """
WITH sizes AS (
  SELECT file_path, sum(octet_length(encode(line)) + 1) AS line_bytes, count(*) AS n_lines
  FROM (SELECT DISTINCT file_path, line_no, line FROM log_lines) GROUP BY file_path)
SELECT coalesce(f.file_path, s.file_path) AS file_path, f.size_bytes, s.line_bytes,
       coalesce(s.n_lines, 0) AS n_lines,
       coalesce(f.size_bytes = s.line_bytes, false) AS matches
FROM log_files f FULL OUTER JOIN sizes s ON f.file_path = s.file_path"""
