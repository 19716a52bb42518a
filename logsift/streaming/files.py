"""Streaming jobs over log files delivered into a landing folder.

Each delivered file holds rows ``file_path, line_no, line`` of one or more
log files, as a shipper sends them. Files may land in any order and more than
once. New lines are compared with those stored for the same days, so no line is
ever too late and the state of a stream does not grow with all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.layout import date_in_path
from logsift.operators.parsing import parse_log_layout, parse_log_tokens
from logsift.streaming.common import (
    landed_once,
    latest_values,
    run_to_end,
    write_updates,
)

LINE_SCHEMA = "file_path STRING, line_no BIGINT, line STRING"

INGESTED_COLUMNS = (
    "file_path",
    "line_no",
    "log_date",
    "time_key",
    "thread",
    "level",
    "logger",
    "message",
    "is_malformed",
)


def delivered_lines(spark: SparkSession, landing_dir: str, checkpoint: str) -> DataFrame:
    """Each delivered line once."""
    day = date_in_path(F.col("file_path"))
    return landed_once(spark, landing_dir, LINE_SCHEMA, ["file_path", "line_no"], day, checkpoint)


def run_incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    manifest: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
) -> tuple[str, str]:
    """Parse newly landed lines by layout and append them to a table partitioned by log_date.

    Malformed lines are kept in the table (``is_malformed`` true) and also
    appended to a quarantine table with their file and line number. Both
    appends go through file sinks whose logs make them exactly-once across
    stops and restarts; the quarantine reads the table's committed files as a
    stream, so lines are parsed once.
    """
    lines = delivered_lines(spark, landing_dir, checkpoint_dir)
    parsed = parse_log_layout(lines, manifest).select(*INGESTED_COLUMNS)
    run_to_end(
        parsed.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/table")
        .partitionBy("log_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    bad = (
        spark.readStream.schema(parsed.schema)
        .parquet(table_dir)
        .where(F.col("is_malformed"))
        .select("file_path", "line_no", "log_date")
    )
    run_to_end(
        bad.writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return table_dir, quarantine_dir


def ingested_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The lines that :func:`run_incremental_ingest` wrote."""
    fields = {"line_no": "BIGINT", "log_date": "DATE", "is_malformed": "BOOLEAN"}
    schema = ", ".join(f"{name} {fields.get(name, 'STRING')}" for name in INGESTED_COLUMNS)
    return spark.read.schema(schema).parquet(table_dir).select(*INGESTED_COLUMNS)


def run_level_totals(
    spark: SparkSession,
    landing_dir: str,
    updates_dir: str,
    checkpoint: str,
) -> str:
    """Keep the per-level line totals of the third report up to date as files land."""
    lines = delivered_lines(spark, landing_dir, checkpoint)
    levels = parse_log_tokens(lines.select("line")).where(F.col("level").isNotNull())
    counts = levels.groupBy("level").agg(F.count("*").alias("n"))
    write_updates(counts, updates_dir, checkpoint)
    return updates_dir


def level_totals_result(spark: SparkSession, updates_dir: str) -> DataFrame:
    return latest_values(spark, updates_dir, ["level"])
