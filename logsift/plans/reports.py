"""The four report jobs over raw log lines.

Each report is a function of a DataFrame of lines (column ``line``), so the
same plan runs over the ``log_lines`` table or over every text file under a
folder (:mod:`logsift.plans.jobs`). Lines are read by token position, days
are merged, and every input row counts, delivery repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import reports as R
from logsift.operators.parsing import parse_log_tokens
from logsift.session import new_state_path
from logsift.sources.fs import delete_at_exit
from logsift.sources.sinks import write_csv
from logsift.sources.tables import log_lines


def _tokens(lines: DataFrame, pattern: str | None) -> DataFrame:
    # The regex runs on the raw line before tokenizing, so rows it drops are
    # never split; only the narrow token columns reach the aggregation.
    return parse_log_tokens(R.filter_by_pattern(lines.select("line"), pattern))


def level_distribution_from_lines(
    lines: DataFrame, pattern: str | None = None, seconds: int = 1
) -> DataFrame:
    """Per time_key and known level, the number of matching lines, zeros included.

    ``seconds`` is the width of the time-of-day buckets. Sorted by time_key
    then level in byte order.
    """
    logs = _tokens(lines, pattern).select("time_key", "level")
    return R.sort_by_key(R.level_distribution(logs, ["time_key"], seconds=seconds), ["time_key", "level"])


def error_ranking_from_lines(
    lines: DataFrame, pattern: str | None = None, ascending: bool = False, seconds: int = 1
) -> DataFrame:
    """Every time_key with a matching line and its matching ERROR lines, highest first.

    ``seconds`` is the width of the time-of-day buckets.

    A matching line of any level token opens its key, so a key with only
    other levels appears with 0. Ties go by time_key ascending.
    """
    logs = _tokens(lines, pattern).select("time_key", "level")
    return R.rank_error_intervals(R.error_counts(logs, ["time_key"], seconds=seconds), ascending=ascending)


def level_totals_from_lines(lines: DataFrame) -> DataFrame:
    """Number of lines per level token as it is, with no pattern and no level filter."""
    logs = parse_log_tokens(lines.select("line")).select("level")
    return R.sort_by_key(R.level_counts(logs), ["level"])


def longest_message_from_lines(lines: DataFrame, pattern: str | None = None) -> DataFrame:
    """Per known level, the longest first message word among matching lines."""
    logs = _tokens(lines, pattern).select("level", "msg_token")
    return R.sort_by_key(R.max_message_length(logs, "msg_token"), ["level"])


def level_distribution_report(
    spark: SparkSession, tables_dir: str, pattern: str | None = None
) -> DataFrame:
    """First report: matching lines per second of day and known level."""
    return level_distribution_from_lines(log_lines(spark, tables_dir, "line"), pattern)


def error_interval_ranking_report(
    spark: SparkSession, tables_dir: str, pattern: str | None = None, ascending: bool = False
) -> DataFrame:
    """Second report: seconds of day ranked by matching ERROR lines."""
    return error_ranking_from_lines(log_lines(spark, tables_dir, "line"), pattern, ascending)


def level_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Third report: lines per level token over the whole input."""
    return level_totals_from_lines(log_lines(spark, tables_dir, "line"))


def longest_message_report(
    spark: SparkSession, tables_dir: str, pattern: str | None = None
) -> DataFrame:
    """Fourth report: longest first message word per known level."""
    return longest_message_from_lines(log_lines(spark, tables_dir, "line"), pattern)


def longest_message_csv_report(
    spark: SparkSession, tables_dir: str, pattern: str | None = None
) -> DataFrame:
    """Fourth report, written as a comma-separated file without header and read back from it."""
    report = longest_message_report(spark, tables_dir, pattern)
    path = write_csv(report, new_state_path(spark, "longest-message-csv"))
    delete_at_exit(spark, path)
    return spark.read.schema("level STRING, max_len BIGINT").csv(path)


def top_error_seconds(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` seconds of day with the most ERROR lines, with rank 1..k."""
    logs = parse_log_tokens(log_lines(spark, tables_dir, "line")).select("time_key", "level")
    counts = R.error_counts(logs, ["time_key"])
    return R.top_k(counts, R.ranking_order(), k).select(
        "time_key", "n_errors", F.col("rank_no")
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating what each report returns, over views named after the
# tables; the tests compare every report with its statement.

KNOWN_LEVELS_SQL = "('DEBUG', 'ERROR', 'INFO', 'WARN')"

# Positional tokens of every row of log_lines (lists start at 1 in DuckDB).
POSITIONAL_TOKENS_SQL = """
  tok AS (SELECT *, string_split(rtrim(line, ' '), ' ') AS t FROM log_lines),
  pos AS (
    SELECT *,
           CASE WHEN len(t) >= 3 THEN split_part(t[1], '.', 1) END AS time_key,
           CASE WHEN len(t) >= 3 THEN t[3] END AS level,
           CASE WHEN len(t) >= 3 AND t[3] IN ('INFO', 'WARN') THEN t[7]
                WHEN len(t) >= 3 AND t[3] IN ('ERROR', 'DEBUG') THEN t[6] END AS msg_token,
           regexp_extract(file_path, '.*(\\d{4}-\\d{2}-\\d{2})', 1) AS date_text
    FROM tok)"""


def unpivot_levels_sql(keys: str, source: str) -> str:
    """Four rows per key of ``source`` (known-level rows only), zeros included."""
    return f"""
  SELECT {keys}, level, n FROM (
    SELECT {keys},
           count(*) FILTER (WHERE level = 'DEBUG') AS "DEBUG",
           count(*) FILTER (WHERE level = 'ERROR') AS "ERROR",
           count(*) FILTER (WHERE level = 'INFO') AS "INFO",
           count(*) FILTER (WHERE level = 'WARN') AS "WARN"
    FROM {source} WHERE level IN {KNOWN_LEVELS_SQL} GROUP BY {keys})
  UNPIVOT (n FOR level IN ("DEBUG", "ERROR", "INFO", "WARN"))"""


LEVEL_DISTRIBUTION_REPORT_SQL = f"""
WITH {POSITIONAL_TOKENS_SQL}
{unpivot_levels_sql("time_key", "pos")}
ORDER BY time_key, level"""

ERROR_INTERVAL_RANKING_REPORT_SQL = f"""
WITH {POSITIONAL_TOKENS_SQL}
SELECT time_key, count(*) FILTER (WHERE level = 'ERROR') AS n_errors
FROM pos WHERE level IS NOT NULL GROUP BY time_key
ORDER BY n_errors DESC, time_key"""

LEVEL_TOTALS_REPORT_SQL = f"""
WITH {POSITIONAL_TOKENS_SQL}
SELECT level, count(*) AS n FROM pos WHERE level IS NOT NULL GROUP BY level ORDER BY level"""

LONGEST_MESSAGE_REPORT_SQL = f"""
WITH {POSITIONAL_TOKENS_SQL}
SELECT level, max(length(msg_token)) AS max_len
FROM pos WHERE level IN {KNOWN_LEVELS_SQL} AND msg_token IS NOT NULL
GROUP BY level ORDER BY level"""

TOP_ERROR_SECONDS_SQL = f"""
WITH {POSITIONAL_TOKENS_SQL},
counts AS (SELECT time_key, count(*) FILTER (WHERE level = 'ERROR') AS n_errors
           FROM pos WHERE level IS NOT NULL GROUP BY time_key)
SELECT time_key, n_errors, row_number() OVER (ORDER BY n_errors DESC, time_key) AS rank_no
FROM counts QUALIFY rank_no <= 10"""
