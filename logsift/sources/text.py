"""Plain-text log input: every text file under a folder, one row per line."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.ordering import total_before
from logsift.session import materialize


def scan_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or every file under a folder (recursively) as ``line`` rows.

    A line ends at ``\\n``, ``\\r\\n`` or ``\\r``, as text input does, so files
    written on any platform give the same lines. ``file_path`` names the file
    each line came from.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"))
    )


def scan_archive_retained(
    spark: SparkSession, path: str, as_of: str | dt.date, days: int = 100
) -> DataFrame:
    """Lines of a day-partitioned archive kept by a ``days``-day retention as of ``as_of``.

    Only partitions ``log_date`` in ``[as_of - days, as_of]`` are listed and
    read (partition pruning); nothing is deleted.
    """
    as_of_date = F.to_date(F.lit(str(as_of)))
    archive = spark.read.option("lineSep", "\n").text(path)
    return archive.where(
        F.col("log_date").between(F.date_sub(as_of_date, int(days)), as_of_date)
    ).select(F.col("value").alias("line"), "log_date")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """``line_no`` (from 1 in the whole report) and ``line`` of a report that was written in order.

    A sorted report is many part files. Their names, the places of their blocks
    and the order of lines in a block give every line's place, which is counted
    without bringing the report into one task.
    """
    name = F.col("_metadata.file_name")
    read = spark.read.option("lineSep", "\n").text(path)
    lines = read.select(
        F.col("value").alias("line"),
        F.struct(
            F.length(name).alias("length"), name.alias("name"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at")
        ).alias("place"),
    )
    placed = total_before(materialize(lines, "report-lines"), ["place"], F.lit(1), "before")
    return placed.select((F.col("before") + 1).cast("bigint").alias("line_no"), "line")
