"""The day-partitioned text archive: writing it and reading what retention keeps.

The archive is a folder of text files partitioned by ``log_date``
(``log_date=YYYY-MM-DD/part-*.txt``), one log line per text line. Appends add
new files and never rewrite a partition; readers list only the partitions a
retention window keeps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.layout import date_in_path
from logsift.operators.dedup import drop_copies
from logsift.operators.parsing import render_column
from logsift.plans.reports import level_distribution_from_lines
from logsift.sources.text import scan_archive_retained


def append_lines_to_archive(lines: DataFrame, archive_path: str) -> None:
    """Append raw log lines to the archive under the date of the file they came from.

    Takes ``file_path`` and ``line``; every row is written, repeats included.
    """
    dated = lines.select("line", date_in_path(F.col("file_path")).alias("log_date"))
    dated.write.mode("append").partitionBy("log_date").option("lineSep", "\n").text(archive_path)


def retained_archive_level_distribution(
    spark: SparkSession,
    archive_path: str,
    as_of: str | dt.date = "2024-04-10",
    days: int = 100,
    pattern: str | None = None,
) -> DataFrame:
    """The first report over the archive days a ``days``-day retention keeps as of ``as_of``.

    Only partitions from ``as_of - days`` to ``as_of`` are listed and read;
    nothing is deleted.
    """
    kept = scan_archive_retained(spark, archive_path, as_of, days)
    return level_distribution_from_lines(kept, pattern)


def append_records_to_archive(records: DataFrame, archive_path: str, layout: str = "full") -> None:
    """Append structured events to the archive as lines of ``layout``, under the date of ``ts``.

    Each event_id is written once per call, in one Spark job, so a failed call
    adds nothing. For appends that must stay exactly-once across restarts of
    a continuously fed job, use :func:`logsift.streaming.records.run_archive_append`.
    """
    events = records.select("event_id", "ts", "thread", "level", "logger", "message").transform(
        drop_copies
    )
    lines = events.select(render_column(layout).alias("line"), F.to_date("ts").alias("log_date"))
    lines.write.mode("append").partitionBy("log_date").option("lineSep", "\n").text(archive_path)
