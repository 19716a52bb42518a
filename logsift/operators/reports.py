"""The four report aggregations and their orderings.

All are two-phase hash aggregations: Spark combines counts inside each task
before the shuffle, so only one row per key and task crosses the network,
however skewed the keys are. Zero rows are produced after the aggregation by
unpivoting one count column per level, never by emitting pairs per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.timekeys import bucket_start
from logsift.functions.tokens import KNOWN_LEVELS

# Patterns that are found in every line, the empty line included; filtering
# on them is skipped.
MATCH_ALL = frozenset({"(.*?)", "(.*)", ".*", ".*?", ""})


def matches_everything(pattern: str | None) -> bool:
    return pattern is None or pattern in MATCH_ALL


def pattern_found(pattern: str | None, column: str = "line") -> Column:
    """True where the Java regex ``pattern`` is found anywhere in ``column``."""
    if matches_everything(pattern):
        return F.lit(True)
    return F.col(column).rlike(pattern)


def filter_by_pattern(df: DataFrame, pattern: str | None, column: str = "line") -> DataFrame:
    """Keep rows where ``pattern`` is found anywhere in ``column`` (unanchored)."""
    if matches_everything(pattern):
        return df
    return df.where(pattern_found(pattern, column))


def filter_known_levels(df: DataFrame, column: str = "level") -> DataFrame:
    """Keep rows whose level is exactly one of DEBUG, ERROR, INFO, WARN."""
    return df.where(F.col(column).isin(*KNOWN_LEVELS))


def _narrow(logs: DataFrame, keys: list[str], pattern: str | None, seconds: int) -> DataFrame:
    """Apply an optional pattern (on ``line``) and bucket width (on the last key)."""
    logs = filter_by_pattern(logs, pattern)
    if seconds != 1:
        logs = logs.withColumn(keys[-1], bucket_start(F.col(keys[-1]), seconds))
    return logs


def _number(condition: Column, n: str | None) -> Column:
    """Rows that meet ``condition``; with ``n``, the sum of that column over them."""
    return F.count_if(condition) if n is None else F.coalesce(F.sum(F.when(condition, F.col(n))), F.lit(0))


def level_distribution(
    logs: DataFrame,
    keys: Sequence[str] = ("time_key",),
    *,
    pattern: str | None = None,
    seconds: int = 1,
    n: str | None = None,
) -> DataFrame:
    """Count rows per key and known level, four rows per key, zeros included.

    Rows of other levels are dropped first, so they open no key. ``pattern``
    keeps only rows whose ``line`` contains it; ``seconds`` turns the last key
    (a time of day) into the start of its bucket. Rows that were counted before
    name the column of their number in ``n``.
    """
    keys = list(keys)
    counted = filter_known_levels(_narrow(logs, keys, pattern, seconds))
    per_key = counted.groupBy(*keys).agg(
        *[_number(F.col("level") == lv, n).alias(lv) for lv in KNOWN_LEVELS]
    )
    return per_key.unpivot(keys, list(KNOWN_LEVELS), "level", "n")


def error_counts(
    logs: DataFrame,
    keys: Sequence[str] = ("time_key",),
    *,
    pattern: str | None = None,
    seconds: int = 1,
    n: str | None = None,
) -> DataFrame:
    """Count ERROR rows per key; any row with a level opens its key, 0 allowed.

    ``pattern``, ``seconds`` and ``n`` work as in :func:`level_distribution`.
    """
    keys = list(keys)
    return (
        _narrow(logs, keys, pattern, seconds)
        .where(F.col("level").isNotNull())
        .groupBy(*keys)
        .agg(_number(F.col("level") == "ERROR", n).alias("n_errors"))
    )


def level_counts(logs: DataFrame, n: str | None = None) -> DataFrame:
    """Count rows per level value as it is; rows without a level are skipped.

    ``n`` works as in :func:`level_distribution`.
    """
    return logs.where(F.col("level").isNotNull()).groupBy("level").agg(_number(F.lit(True), n).alias("n"))


def max_message_length(logs: DataFrame, column: str = "msg_token") -> DataFrame:
    """Greatest length in code points of ``column`` per known level; empty levels absent."""
    counted = filter_known_levels(logs).where(F.col(column).isNotNull())
    return counted.groupBy("level").agg(F.max(F.length(column)).cast("long").alias("max_len"))


def ranking_order(ascending: bool = False, keys: Sequence[str] = ("time_key",)) -> list[Column]:
    """Error count (highest first unless ``ascending``), ties by key in byte order."""
    count = F.col("n_errors").asc() if ascending else F.col("n_errors").desc()
    return [count] + [F.col(k).asc_nulls_last() for k in keys]


def rank_error_intervals(
    counts: DataFrame, ascending: bool = False, keys: Sequence[str] = ("time_key",)
) -> DataFrame:
    """Order all buckets by error count; a range-partitioned distributed sort."""
    return counts.orderBy(*ranking_order(ascending, keys))


def with_rank(
    df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (), name: str = "rank_no"
) -> DataFrame:
    """Add a 1-based position in ``order`` within each ``partition_by`` group.

    Used on aggregated results whose size is bounded by their keys (seconds of
    a day, buckets, hosts per day), never on raw lines.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank_no") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank; a distributed top-k."""
    return with_rank(df.orderBy(*order).limit(int(k)), order, name=name)


def sort_by_key(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order a report by its key columns in byte order."""
    return report.orderBy(*keys)


def bucket_time(
    logs: DataFrame, seconds: int = 1, key: str = "time_key", out: str = "bucket_start"
) -> DataFrame:
    """Add the start of each row's tumbling time-of-day bucket as ``HH:mm:ss``.

    Buckets are counted from midnight; a key that is not a valid time gets a
    NULL bucket when the width is above one second.
    """
    return logs.withColumn(out, bucket_start(F.col(key), seconds))


def message_length(logs: DataFrame, column: str = "msg_token", out: str = "msg_len") -> DataFrame:
    """Add the length of ``column`` in Unicode code points."""
    return logs.withColumn(out, F.length(column).cast("long"))
