"""Removing delivery repeats.

In the log tables, rows equal on their key (``file_path, line_no`` for lines,
``event_id`` for events) are exact copies. After a job has narrowed rows to
the columns it needs, a DISTINCT over those columns therefore keeps exactly
one row per key. It runs as a hash aggregation combined inside each task;
de-duplicating on the key alone would keep the first value of every other
column, which for text columns makes Spark sort instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_copies(df: DataFrame) -> DataFrame:
    """One row of each set of exact copies."""
    return df.distinct()
