"""Streaming jobs over structured log events, in whatever order they arrive.

A re-sent event is an exact copy and may land at any time, so new events are
compared with those stored for their day and no event is ever too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.render import clock_time
from logsift.functions.tokens import KNOWN_LEVELS
from logsift.operators.parsing import render_column
from logsift.operators.searches import Search
from logsift.streaming.common import (
    event_time,
    landed_once,
    landing_stream,
    latest_values,
    run_to_end,
    wall_clock,
    write_updates,
)

RECORD_SCHEMA = (
    "event_id BIGINT, ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, host STRING, "
    "thread STRING, level STRING, logger STRING, message STRING"
)


def record_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    return landing_stream(spark, landing_dir, RECORD_SCHEMA, files_per_batch)


def distinct_records(spark: SparkSession, landing_dir: str, checkpoint: str) -> DataFrame:
    """Landed events without re-sent copies (same ``event_id``), however late those land."""
    return landed_once(spark, landing_dir, RECORD_SCHEMA, ["event_id"], F.to_date("ts"), checkpoint)


def run_record_dedup(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str
) -> str:
    """Append each distinct event once to the Parquet table ``out_dir``.

    The file sink's log makes the append exactly-once across restarts.
    """
    events = distinct_records(spark, landing_dir, checkpoint)
    run_to_end(
        events.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return out_dir


def run_archive_append(
    spark: SparkSession, landing_dir: str, archive_dir: str, checkpoint: str
) -> str:
    """Append each distinct event as a full-layout line to the day-partitioned text archive.

    A late event goes into the partition of its own ``ts`` date whenever it
    arrives; earlier files are never rewritten.
    """
    events = distinct_records(spark, landing_dir, checkpoint)
    lines = events.select(render_column("full").alias("value"), F.to_date("ts").alias("log_date"))
    run_to_end(
        lines.writeStream.format("text")
        .option("path", archive_dir)
        .option("checkpointLocation", checkpoint)
        .option("lineSep", "\n")
        .partitionBy("log_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return archive_dir


def run_level_distribution(
    spark: SparkSession, landing_dir: str, updates_dir: str, checkpoint: str
) -> str:
    """Keep per-second counts of distinct events per known level up to date; no event is late."""
    events = distinct_records(spark, landing_dir, checkpoint)
    counts = (
        events.where(F.col("level").isin(*KNOWN_LEVELS))
        .groupBy(clock_time(F.col("ts")).alias("time_key"))
        .agg(*[F.count_if(F.col("level") == lv).alias(lv) for lv in KNOWN_LEVELS])
    )
    write_updates(counts, updates_dir, checkpoint)
    return updates_dir


def level_distribution_result(spark: SparkSession, updates_dir: str) -> DataFrame:
    wide = latest_values(spark, updates_dir, ["time_key"])
    return wide.unpivot(["time_key"], list(KNOWN_LEVELS), "level", "n")


def run_error_counts_watermarked(
    spark: SparkSession,
    landing_dir: str,
    updates_dir: str,
    checkpoint: str,
    lateness: str = "10 minutes",
) -> str:
    """ERROR events per one-minute event-time window; events older than the watermark are dropped."""
    events = (
        record_stream(spark, landing_dir)
        .withColumn("_event_time", event_time("ts"))
        .withWatermark("_event_time", lateness)
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    counts = (
        events.where(F.col("level") == "ERROR")
        .groupBy(F.window("_event_time", "1 minute").alias("w"))
        .agg(F.count("*").alias("n_errors"))
        .select(wall_clock(F.col("w.start")).alias("window_start"), "n_errors")
    )
    write_updates(counts, updates_dir, checkpoint)
    return updates_dir


def error_counts_result(spark: SparkSession, updates_dir: str) -> DataFrame:
    return latest_values(spark, updates_dir, ["window_start"])


def run_pattern_match_counts(
    spark: SparkSession,
    landing_dir: str,
    searches: list[Search],
    updates_dir: str,
    checkpoint: str,
) -> str:
    """Matching events per saved search and one-minute window of ``ts``; no event is late.

    Each event's full-layout line is tested against every search in the same
    pass; only the ids of the searches it matches are kept.
    """
    events = distinct_records(spark, landing_dir, checkpoint)
    line = render_column("full")
    hits = F.filter(
        F.array(*[F.when(line.rlike(s.pattern), F.lit(s.pattern_id).cast("long")) for s in searches]),
        lambda x: x.isNotNull(),
    )
    counts = (
        events.select(F.explode(hits).alias("pattern_id"), "ts")
        .groupBy("pattern_id", F.window("ts", "1 minute").alias("w"))
        .agg(F.count("*").alias("n_matches"))
        .select("pattern_id", F.col("w.start").alias("window_start"), "n_matches")
    )
    write_updates(counts, updates_dir, checkpoint)
    return updates_dir


def pattern_match_result(spark: SparkSession, updates_dir: str) -> DataFrame:
    return latest_values(spark, updates_dir, ["pattern_id", "window_start"])


def archived_lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archive's lines with their partition date."""
    lines = spark.read.option("lineSep", "\n").text(archive_dir)
    if "log_date" not in lines.columns:
        # An archive without a day yet.
        lines = lines.withColumn("log_date", F.lit(None).cast("date"))
    return lines.select(F.col("value").alias("line"), "log_date")
