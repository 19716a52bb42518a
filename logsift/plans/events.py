"""Events out of raw log lines: true times, stack traces, incidents and what leads to what.

A line carries no date, and a stack trace is many lines. Both follow from the
lines before: a time far below an earlier one means that midnight has passed, and a
continuation line belongs to the last log line above it. What lies above is
carried forward in blocks, so a file of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions import layout as L
from logsift.operators import reports as R
from logsift.operators.dedup import drop_copies
from logsift.operators.ordering import max_before
from logsift.operators.parsing import parse_log_layout
from logsift.plans.layout import DISTINCT_LINES_SQL, layout_parse_sql
from logsift.session import new_state_path
from logsift.sources.fs import delete_at_exit
from logsift.sources.sinks import write_table
from logsift.sources.tables import log_files, log_lines, log_records

# Stack frames, the count of omitted frames, and the cause of an exception.
CONTINUATION = r"^(?:\tat |\t\.\.\.|Caused by:)"
# A time this many seconds below an earlier one of the same file is of the next day.
HALF_DAY = 43_200


def _parsed(spark: SparkSession, tables_dir: str, *columns: str | Column) -> DataFrame:
    """``file_path, line_no, is_malformed, log_date, t_ms`` and ``columns`` of every distinct line."""
    parsed = parse_log_layout(
        log_lines(spark, tables_dir, "file_path", "line_no", "line"),
        log_files(spark, tables_dir, "file_path", "layout_pattern"),
    )
    t_ms = L.millis_of_day(F.col("time_key"), F.col("time_text")).alias("t_ms")
    return parsed.select("file_path", "line_no", "is_malformed", "log_date", t_ms, *columns).transform(drop_copies)


def _timed(lines: DataFrame) -> DataFrame:
    """Add ``ts``, the true time of every line that has a time; ``t_ms`` and ``log_date`` go."""
    second = F.floor(F.col("t_ms") / 1000)
    placed = max_before(lines, "file_path", "line_no", second, out="_latest")
    midnight = F.coalesce(F.col("_latest") - second > HALF_DAY, F.lit(False)).cast("int")
    day = F.date_add("log_date", midnight).cast("timestamp_ntz")
    return placed.withColumn("ts", F.timestamp_add("MILLISECOND", F.col("t_ms"), day)).drop("_latest", "t_ms", "log_date")


def _hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_files(spark, tables_dir, "file_path", "host")


def _lines_with_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line with its true time and ``owner``, the number of the last log line above it.

    ``rest`` is the text of a malformed line, ``belongs`` whether it continues its owner's message.
    """
    fields = ("thread", "level", "logger", "message")
    rest = F.when(F.col("is_malformed"), F.col("line")).alias("rest")
    lines = _timed(_parsed(spark, tables_dir, *fields, rest))
    owner = F.when(~F.col("is_malformed"), F.col("line_no"))
    lines = max_before(lines, "file_path", "line_no", owner, out="owner")
    continues = F.col("rest").rlike(CONTINUATION) & F.col("owner").isNotNull()
    return lines.withColumn("belongs", F.coalesce(continues, F.lit(False)))


def _whole_events(spark: SparkSession, tables_dir: str, lines: DataFrame) -> DataFrame:
    traces = (
        lines.where("belongs")
        .groupBy("file_path", F.col("owner").alias("line_no"))
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "rest"))).alias("trace"))
    )
    events = lines.where(~F.col("is_malformed")).join(traces, ["file_path", "line_no"], "left")
    below = F.transform("trace", lambda line: F.concat(F.lit("\n"), line["rest"]))
    message = F.concat("message", F.coalesce(F.array_join(below, ""), F.lit("")))
    return events.join(_hosts(spark, tables_dir), "file_path", "left").select(
        "file_path", "line_no", "ts", "host", "thread", "level", "logger", message.alias("message")
    )


def log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per log line with its true time, host and whole message, stack trace included."""
    return _whole_events(spark, tables_dir, _lines_with_owner(spark, tables_dir))


def write_log_events(spark: SparkSession, tables_dir: str, table_path: str, quarantine_path: str) -> None:
    """Write one row per log line with its true time and whole message, and the lines that belong to none apart.

    The events are partitioned by ``event_date``. A message is followed by the
    continuation lines below it, each after a line feed. The quarantine has
    ``file_path, line_no, line`` of all other malformed lines.
    """
    lines = _lines_with_owner(spark, tables_dir)
    events = _whole_events(spark, tables_dir, lines).withColumn("event_date", F.to_date("ts"))
    write_table(events, table_path, ["event_date"])
    unowned = lines.where(F.col("is_malformed") & ~F.col("belongs"))
    write_table(unowned.select("file_path", "line_no", F.col("rest").alias("line")), quarantine_path)


def log_event_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table of all log lines, written with its quarantine and read back."""
    base = new_state_path(spark, "log-events")
    write_log_events(spark, tables_dir, f"{base}/events", f"{base}/quarantine")
    delete_at_exit(spark, base)
    return spark.read.parquet(f"{base}/events").drop("event_date")


def write_exceptions(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the log line of every exception and its continuation lines, in order.

    Each line is a row ``file_path, event_line_no, line_no, line`` with the
    ``logger`` and ``log_date`` of its log line, whose number is ``event_line_no``.
    """
    own = F.when(~F.col("is_malformed"), F.struct("line_no", "logger"))
    lines = max_before(_parsed(spark, tables_dir, "line", "logger"), "file_path", "line_no", own, out="owner")
    below = lines.where(F.col("is_malformed") & F.col("line").rlike(CONTINUATION) & F.col("owner").isNotNull())
    below = below.select("file_path", F.col("owner.line_no").alias("event_line_no"), "line_no", "line", "owner.logger", "log_date")
    heads = lines.where(~F.col("is_malformed")).withColumn("event_line_no", F.col("line_no"))
    heads = heads.join(below.select("file_path", "event_line_no").distinct(), ["file_path", "event_line_no"], "left_semi")
    every = heads.select(below.columns).union(below)
    write_table(every.orderBy("file_path", "event_line_no", "line_no"), path)


def stack_trace_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exceptions and their continuation lines per logger and file day, from the exceptions written in order."""
    path = new_state_path(spark, "exceptions")
    write_exceptions(spark, tables_dir, path)
    delete_at_exit(spark, path)
    head = F.col("line_no") == F.col("event_line_no")
    return spark.read.parquet(path).groupBy("logger", "log_date").agg(
        F.count_if(head).alias("n_exceptions"), F.count_if(~head).alias("n_trace_lines")
    )


def file_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest time without a line in each file, and where it ends; the first of equal ones."""
    lines = _timed(_parsed(spark, tables_dir).where(~F.col("is_malformed")))
    placed = max_before(lines, "file_path", "line_no", "ts", out="latest")
    gap = F.greatest(F.timestamp_diff("MILLISECOND", F.col("latest"), F.col("ts")), F.lit(0))
    longest = F.max(F.when(F.col("latest").isNotNull(), F.struct(gap.alias("ms"), (-F.col("line_no")).alias("at"), "latest")))
    return placed.groupBy("file_path").agg(longest.alias("gap")).select(
        "file_path", F.col("gap.ms").alias("gap_ms"), F.col("gap.latest").alias("gap_start"), (-F.col("gap.at")).alias("end_line_no")
    )


def _errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``host, logger, ts`` of every ERROR event."""
    errors = _timed(_parsed(spark, tables_dir, "level", "logger")).where("level = 'ERROR'")
    return errors.join(_hosts(spark, tables_dir), "file_path", "left").select("host", "logger", "ts")


def time_cell(seconds: int, at: str = "ts") -> Column:
    """The number of the ``seconds``-wide stretch of time that holds ``at``."""
    return F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(at)) / seconds)


def incidents(errors: DataFrame, quiet: int = 600) -> DataFrame:
    """Errors (``host, logger, ts``) in incidents that ``quiet`` seconds without an error of the host part.

    Errors in one stretch of that width are always in one incident, so they are
    counted there first. Only these counts are put in order, and a host with
    very many errors has no more of them than its time has stretches.
    """
    cells = errors.groupBy("host", "logger", time_cell(quiet).alias("cell")).agg(
        F.count("*").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    host = Window.partitionBy("host").orderBy("cell")
    before = F.max("last").over(host.rangeBetween(Window.unboundedPreceding, -1))
    begins = F.min("first").over(Window.partitionBy("host", "cell"))
    apart = F.coalesce(F.timestamp_diff("MICROSECOND", F.col("before"), F.col("begins")) > quiet * 1_000_000, F.lit(True))
    started = F.max(F.when(apart, F.col("begins"))).over(host.rangeBetween(Window.unboundedPreceding, 0))
    placed = cells.select("*", before.alias("before"), begins.alias("begins")).withColumn("started_at", started)
    loggers = placed.groupBy("host", "started_at", "logger").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    most = F.min(F.when(F.col("logger").isNotNull(), F.struct((-F.col("n")).alias("order"), "logger")))
    return loggers.groupBy("host", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("n").alias("n_errors"), most["logger"].alias("top_logger")
    )


def error_incidents(spark: SparkSession, tables_dir: str, quiet: int = 600) -> DataFrame:
    """The incidents of every host, from all its ERROR events."""
    return incidents(_errors(spark, tables_dir), quiet)


def error_cascades(spark: SparkSession, tables_dir: str, within: int = 10) -> DataFrame:
    """How often a logger's errors are followed by another's on the same host, at most ``within`` seconds later.

    Time is cut into stretches of that width. What follows an error lies in its
    own stretch or in the next one. Another logger's last error in the first and first
    error in the second tell whether it follows, so no errors are paired up.
    """
    errors = _errors(spark, tables_dir).where("logger IS NOT NULL AND host IS NOT NULL").withColumn("cell", time_cell(within))
    counted = errors.groupBy("host", "cell", "logger", "ts").agg(F.count("*").alias("n"))
    ends = counted.groupBy("host", "cell", F.col("logger").alias("next_logger")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    none = F.lit(None).cast("timestamp_ntz")
    near = ends.select("host", "cell", "next_logger", "last", none.alias("first")).union(
        ends.select("host", F.col("cell") - 1, "next_logger", none, "first")
    )
    near = near.groupBy("host", "cell", "next_logger").agg(F.max("last").alias("last"), F.max("first").alias("first"))
    soon = F.col("first") <= F.timestamp_add("SECOND", F.lit(within), F.col("ts"))
    follows = F.coalesce(F.col("last") > F.col("ts"), F.lit(False)) | F.coalesce(soon, F.lit(False))
    pairs = counted.join(near, ["host", "cell"]).where((F.col("logger") != F.col("next_logger")) & follows)
    followed = pairs.groupBy("logger", "next_logger").agg(F.sum("n").alias("n_followed"))
    totals = counted.groupBy("logger").agg(F.sum("n").alias("n_errors"))
    return followed.join(totals, "logger").select(
        "logger", "next_logger", "n_followed", "n_errors", (F.col("n_followed") / F.col("n_errors")).alias("share")
    )


def template_of(message: str) -> Column:
    """The message with ``#`` for every run of ASCII letters and digits that holds a digit."""
    return F.regexp_replace(message, r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+", "#")


def message_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that differ only in numbers and ids, as one template with ``#`` for each of those.

    Hosts are counted in two steps, so a template of most messages is spread over tasks.
    """
    records = log_records(spark, tables_dir, "event_id", "ts", "host", "level", "message").where("message IS NOT NULL")
    events = records.select("event_id", "ts", "host", F.col("level").eqNullSafe("ERROR").alias("error"), template_of("message").alias("template"))
    hosts = events.transform(drop_copies).groupBy("template", "host").agg(
        F.count("*").alias("n"), F.count_if("error").alias("errors"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    return hosts.groupBy("template").agg(
        F.sum("n").alias("n_events"),
        F.sum("errors").alias("n_errors"),
        F.count("host").alias("n_hosts"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def thread_error_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threads ranked by their ERROR lines within each file day, threads without errors included."""
    lines = _parsed(spark, tables_dir, "thread", "level").where(~F.col("is_malformed"))
    counts = lines.groupBy("log_date", "thread").agg(F.count_if(F.col("level") == "ERROR").alias("n_errors"))
    return R.with_rank(counts, R.ranking_order(keys=["thread"]), ["log_date"])


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return.

EVENTS_SQL = f"""
WITH {layout_parse_sql(DISTINCT_LINES_SQL)},
timed AS (
  SELECT *, CAST(substr(time_key, 1, 2) AS BIGINT) * 3600 + CAST(substr(time_key, 4, 2) AS BIGINT) * 60
              + CAST(substr(time_key, 7, 2) AS BIGINT) AS sec
  FROM parsed),
placed AS (
  SELECT *,
         max(sec) OVER above AS latest,
         max(CASE WHEN NOT is_malformed THEN line_no END) OVER above AS owner,
         regexp_matches(line, '^(\\tat |\\t\\.\\.\\.|Caused by:)') AND is_malformed AS continues
  FROM timed
  WINDOW above AS (PARTITION BY file_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
events AS (
  SELECT p.*, f.host,
         CAST(log_date + CASE WHEN latest - sec > {HALF_DAY} THEN 1 ELSE 0 END AS TIMESTAMP)
           + to_milliseconds(sec * 1000 + CAST(split_part(time_text, '.', 2) AS BIGINT)) AS ts
  FROM placed p LEFT JOIN log_files f USING (file_path) WHERE NOT is_malformed),
traces AS (
  SELECT file_path, owner, count(*) AS n, string_agg(chr(10) || line, '' ORDER BY line_no) AS trace
  FROM placed WHERE continues AND owner IS NOT NULL GROUP BY ALL)"""

LOG_EVENT_TABLE_SQL = f"""{EVENTS_SQL}
SELECT e.file_path, line_no, ts, host, thread, level, logger, message || coalesce(trace, '') AS message
FROM events e LEFT JOIN traces t ON t.file_path = e.file_path AND t.owner = e.line_no"""

STACK_TRACE_GROUPS_SQL = f"""{EVENTS_SQL}
SELECT logger, log_date, count(*) AS n_exceptions, CAST(sum(n) AS BIGINT) AS n_trace_lines
FROM events e JOIN traces t ON t.file_path = e.file_path AND t.owner = e.line_no GROUP BY logger, log_date"""

FILE_GAP_REPORT_SQL = f"""{EVENTS_SQL},
gaps AS (
  SELECT file_path, line_no, ts,
         max(ts) OVER (PARTITION BY file_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS start
  FROM events),
ranked AS (
  SELECT *, greatest(date_diff('millisecond', start, ts), 0) AS ms,
         row_number() OVER (PARTITION BY file_path
           ORDER BY start IS NULL, greatest(date_diff('millisecond', start, ts), 0) DESC, line_no) AS place
  FROM gaps)
SELECT file_path, CASE WHEN start IS NOT NULL THEN ms END AS gap_ms, start AS gap_start,
       CASE WHEN start IS NOT NULL THEN line_no END AS end_line_no
FROM ranked WHERE place = 1"""

ERROR_INCIDENTS_SQL = f"""{EVENTS_SQL},
errors AS (
  SELECT host, ts, logger, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS before FROM events WHERE level = 'ERROR'),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts > before + INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS incident
  FROM errors),
loggers AS (
  SELECT host, incident, logger, row_number() OVER (PARTITION BY host, incident ORDER BY count(*) DESC, logger) AS place
  FROM numbered WHERE logger IS NOT NULL GROUP BY host, incident, logger),
incidents AS (
  SELECT host, incident, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_errors FROM numbered GROUP BY ALL)
SELECT i.host, started_at, ended_at, n_errors, l.logger AS top_logger
FROM incidents i LEFT JOIN loggers l
  ON l.host IS NOT DISTINCT FROM i.host AND l.incident = i.incident AND l.place = 1"""

ERROR_CASCADES_SQL = f"""{EVENTS_SQL},
errors AS (SELECT * FROM events WHERE level = 'ERROR' AND logger IS NOT NULL AND host IS NOT NULL),
followed AS (
  SELECT DISTINCT a.file_path, a.line_no, a.logger, b.logger AS next_logger
  FROM errors a JOIN errors b
    ON a.host = b.host AND a.logger <> b.logger AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 10 SECOND),
totals AS (SELECT logger, count(*) AS n_errors FROM errors GROUP BY logger)
SELECT logger, next_logger, count(*) AS n_followed, n_errors, count(*) / n_errors AS share
FROM followed JOIN totals USING (logger) GROUP BY logger, next_logger, n_errors"""

MESSAGE_TEMPLATES_SQL = """
WITH events AS (SELECT DISTINCT event_id, ts, host, level, message FROM log_records WHERE message IS NOT NULL)
SELECT regexp_replace(message, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS template, count(*) AS n_events,
       count(*) FILTER (WHERE level = 'ERROR') AS n_errors, count(DISTINCT host) AS n_hosts,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM events GROUP BY template"""

THREAD_ERROR_RANKING_SQL = f"""{EVENTS_SQL},
counts AS (SELECT log_date, thread, count(*) FILTER (WHERE level = 'ERROR') AS n_errors FROM events GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY n_errors DESC, thread) AS rank_no FROM counts"""
