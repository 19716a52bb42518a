"""Jobs that set events against their surroundings in time.

What led up to an incident, which errors grow, how long requests take, which
hours are unlike a host's others, and totals that are published again when late
files change them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.layout import date_in_path
from logsift.functions.tokens import KNOWN_LEVELS
from logsift.operators.dedup import drop_copies
from logsift.operators.ordering import total_before
from logsift.operators.parsing import parse_log_tokens
from logsift.plans.events import ERROR_INCIDENTS_SQL, EVENTS_SQL, incidents, log_events, template_of, time_cell
from logsift.plans.lines import POSITIONAL_TOKENS_SQL
from logsift.session import materialize, new_state_path
from logsift.sources.fs import delete_at_exit, exists
from logsift.sources.sinks import write_table
from logsift.sources.tables import log_files, log_lines, log_records


def incident_timelines(spark: SparkSession, tables_dir: str, before: int = 60, quiet: int = 600) -> DataFrame:
    """All that a host logged from ``before`` seconds ahead of each error incident until its end, in order.

    Incidents are ``quiet`` seconds or more apart, so with ``before`` no longer than
    that, an event is in one at most. An incident is looked up by the stretches of
    time that it touches; two incidents at most share one.
    """
    if not 0 <= before <= quiet:
        raise ValueError("before must lie between 0 and quiet, or incidents would share events")
    events = materialize(log_events(spark, tables_dir).drop("thread"), "timeline-events")
    found = incidents(events.where("level = 'ERROR'").select("host", "logger", "ts"), quiet)
    begins = F.timestamp_add("SECOND", F.lit(-before), F.col("started_at"))
    spans = found.withColumn("begins_at", begins).select(
        F.col("host").alias("of_host"),
        "started_at",
        "begins_at",
        "ended_at",
        F.explode(F.sequence(time_cell(quiet, "begins_at"), time_cell(quiet, "ended_at"))).alias("cell"),
    )
    placed = events.withColumn("at", time_cell(quiet)).join(
        spans,
        F.col("host").eqNullSafe(F.col("of_host"))
        & (F.col("at") == F.col("cell"))
        & F.col("ts").between(F.col("begins_at"), F.col("ended_at")),
    )
    placed = materialize(placed.select(*events.columns, "started_at"), "timelines")
    numbered = total_before(placed, ["ts", "file_path", "line_no"], F.lit(1), "earlier", ["host", "started_at"])
    return numbered.select(
        "host",
        "started_at",
        (F.col("earlier") + 1).alias("event_no"),
        F.timestamp_diff("MILLISECOND", F.col("started_at"), F.col("ts")).alias("offset_ms"),
        "file_path",
        "line_no",
        "level",
        "logger",
        "message",
    )


def error_growth_by_day(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per day, error templates ranked by how far they exceed their mean over the ``days`` days before.

    Days without an error count as 0. ``is_new`` marks templates on the first
    day they are ever seen. Ranks come from a sort over all tasks, since free
    text can make very many templates on a day.
    """
    errors = log_records(spark, tables_dir, "event_id", "ts", "level", "message").where("level = 'ERROR' AND message IS NOT NULL")
    events = errors.select("event_id", F.to_date("ts").alias("event_date"), template_of("message").alias("template"))
    counts = events.transform(drop_copies).groupBy("event_date", "template").agg(F.count("*").alias("n_errors"))
    past = Window.partitionBy("template").orderBy(F.unix_date("event_date"))
    counts = counts.select(
        "*",
        F.coalesce(F.sum("n_errors").over(past.rangeBetween(-days, -1)), F.lit(0)).alias("n_before"),
        (F.row_number().over(past) == 1).alias("is_new"),
    )
    growth = F.col("n_errors") * days - F.col("n_before")
    ranked = total_before(materialize(counts, "error-growth"), [growth.desc(), "template"], F.lit(1), "better", ["event_date"])
    return ranked.withColumn("rank_no", F.col("better") + 1).drop("better")


def request_latency_by_hour(
    spark: SparkSession, tables_dir: str, pattern: str = r"completed in (\d+) ms"
) -> DataFrame:
    """Requests per host and hour with the exact 50th, 95th and 99th percentile of their durations.

    The group of ``pattern`` is the duration, read where the pattern is first
    found in a message. Equal durations are counted before they are put in order,
    and a host's busiest hour is spread over tasks.
    """
    duration = F.regexp_extract("message", pattern, 1).try_cast("bigint")
    requests = log_events(spark, tables_dir).select("host", F.date_trunc("HOUR", "ts").cast("timestamp_ntz").alias("hour_start"), duration.alias("ms"))
    group = ["host", "hour_start"]
    counts = materialize(requests.where("ms IS NOT NULL").groupBy(*group, "ms").agg(F.count("*").alias("n")), "durations")
    totals = counts.groupBy(F.col("host").alias("of_host"), F.col("hour_start").alias("of_hour")).agg(F.sum("n").alias("total"))
    placed = total_before(counts, ["ms"], "n", "smaller", group).join(
        totals, F.col("host").eqNullSafe(F.col("of_host")) & (F.col("hour_start") == F.col("of_hour"))
    )
    reached = (F.col("smaller") + F.col("n")) * 100

    def percentile(percent: int) -> Column:
        return F.min(F.when(reached >= F.col("total") * percent, F.col("ms"))).alias(f"p{percent}_ms")

    return placed.groupBy(*group).agg(
        F.sum("n").alias("n_requests"), percentile(50), percentile(95), percentile(99), F.max("ms").alias("max_ms")
    )


def unusual_host_hours(spark: SparkSession, tables_dir: str, least_score: float = 4.0, least_share: float = 0.02) -> DataFrame:
    """Hours in which a host's mix of messages is unlike its usual one, the strangest first.

    A host's usual mix is the mean of its hourly shares of each level and message
    template, so a single flood of messages hardly changes it. Kinds below
    ``least_share`` are taken together. ``score`` says by how many standard deviations
    the chi-squared distance of the hour exceeds what chance gives for its number of
    events; hours from ``least_score`` on are returned. ``level`` and ``template`` name
    the kind that adds most to the distance, with its number and the number expected;
    where that is the rare kinds together, the most frequent of them is named.
    """
    hour = F.date_trunc("HOUR", "ts").cast("timestamp_ntz").alias("hour_start")
    kind = F.struct("level", template_of("message").alias("template")).alias("kind")
    host = F.struct("host").alias("host")
    counts = log_events(spark, tables_dir).select(host, hour, kind).groupBy("host", "hour_start", "kind").agg(F.count("*").alias("n"))
    counts = materialize(counts, "host-hours")
    hours = counts.groupBy("host", "hour_start").agg(F.sum("n").alias("n_events"))
    hosts = hours.groupBy("host").agg(F.count("*").alias("n_hours"))
    shares = counts.join(hours, ["host", "hour_start"]).groupBy("host", "kind").agg(F.sum(F.col("n") / F.col("n_events")).alias("shares"))
    usual = shares.join(hosts, "host").withColumn("share", F.col("shares") / F.col("n_hours"))
    is_common = F.col("share") >= least_share
    common = usual.where(is_common).select("host", "kind", "share")
    pooled = usual.groupBy("host").agg(
        F.sum(F.when(~is_common, F.col("share"))).alias("rare_share"),
        F.sum(F.when(is_common, 1 / F.col("share"))).alias("inverse"),
        F.count_if(is_common).alias("kinds"),
    )
    pooled = pooled.select(
        "host",
        "rare_share",
        (F.coalesce("inverse", F.lit(0.0)) + F.coalesce(1 / F.col("rare_share"), F.lit(0.0))).alias("inverse"),
        (F.col("kinds") + F.col("rare_share").isNotNull().cast("int")).alias("kinds"),
    )
    seen = (
        counts.join(common, ["host", "kind"], "left")
        .groupBy("host", "hour_start", "share", F.when(F.col("share").isNotNull(), F.col("kind")).alias("common"))
        .agg(F.sum("n").alias("n"), F.max_by("kind", F.struct("n", "kind")).alias("kind"))
        .join(hours, ["host", "hour_start"])
        .join(pooled, "host")
        .withColumn("expected", F.coalesce("share", "rare_share") * F.col("n_events"))
    )
    # Kinds that an hour lacks add what is expected of them, which sums up to the terms below.
    distance = F.sum(F.col("n") * F.col("n") / F.col("expected")) - F.col("n_events")
    gap = F.struct((F.pow(F.col("n") - F.col("expected"), 2) / F.col("expected")).alias("by"), "kind", "n", "expected")
    scored = seen.groupBy("host", "hour_start", "n_events", "inverse", "kinds").agg(distance.alias("distance"), F.max(gap).alias("most"))
    k = F.col("kinds")
    variance = 2 * (k - 1) + (F.col("inverse") - k * k - 2 * k + 2) / F.col("n_events")
    score = (F.col("distance") - (k - 1)) / F.sqrt(variance)
    return (
        scored.where(k > 1)
        .select(
            F.col("host.host").alias("host"),
            "hour_start",
            "n_events",
            F.round(score, 6).alias("score"),
            F.col("most.kind.level").alias("level"),
            F.col("most.kind.template").alias("template"),
            F.col("most.n").alias("n_of_kind"),
            F.round("most.expected", 6).alias("n_expected"),
        )
        .where(F.col("score") >= least_score)
        .orderBy(F.desc("score"), "host", "hour_start")
    )


# Time of day at which totals are published.
PUBLISHED_AT = "INTERVAL 1 HOUR"


def publish_level_totals(spark: SparkSession, tables_dir: str, store: str, until: dt.date) -> None:
    """Publish the level totals of every nightly run up to that of ``until`` that has not taken place yet.

    A file counts from the first run at or after its arrival. A run adds a
    version of each file day that has new files: the last version's totals plus those of
    the new files, the only ones whose lines are read. Versions are appended
    to ``store`` and never changed; publishing again adds none.
    """
    path = f"{store}/published_to={until.isoformat()}"
    if exists(spark, path):
        return
    arrived = F.col("modified_at").cast("timestamp_ntz")
    same_day = F.to_date(arrived).cast("timestamp_ntz") + F.expr(PUBLISHED_AT)
    run_at = F.when(arrived <= same_day, same_day).otherwise(same_day + F.expr("INTERVAL 1 DAY"))
    files = log_files(spark, tables_dir, "file_path", "modified_at").select(
        "file_path", date_in_path(F.col("file_path")).alias("log_date"), run_at.alias("run_at")
    )
    files = files.where(F.col("log_date").isNotNull() & (F.to_date("run_at") <= F.lit(until)))
    stored = published_totals(spark, store) if exists(spark, store) else None
    last_run = stored.agg(F.max("run_at")).first()[0] if stored else None
    if last_run:
        files = files.where(F.col("run_at") > F.lit(last_run.isoformat(sep=" ")).cast("timestamp_ntz"))
    lines = parse_log_tokens(log_lines(spark, tables_dir, "file_path", "line_no", "line")).select("file_path", "line_no", "level")
    counts = [F.count_if(F.col("level") == level).alias(level) for level in KNOWN_LEVELS]
    per_file = lines.join(files, "file_path", "left_semi").transform(drop_copies).groupBy("file_path").agg(*counts)
    added = files.join(per_file, "file_path", "left").groupBy("log_date", "run_at").agg(
        *[F.coalesce(F.sum(level), F.lit(0)).alias(level) for level in KNOWN_LEVELS]
    )
    new = added.unpivot(["log_date", "run_at"], list(KNOWN_LEVELS), "level", "added")
    versions = Window.partitionBy("log_date", "level").orderBy("run_at")
    number, total = F.row_number().over(versions).cast("bigint"), F.sum("added").over(versions)
    if stored:
        newest = stored.groupBy("log_date", "level").agg(F.max("version_no").alias("versions"), F.max("n").alias("before"))
        new = new.join(newest, ["log_date", "level"], "left")
        number, total = number + F.coalesce("versions", F.lit(0)), total + F.coalesce("before", F.lit(0))
    write_table(new.select("log_date", "run_at", number.alias("version_no"), "level", total.alias("n")), path)


def published_totals(spark: SparkSession, store: str) -> DataFrame:
    """All versions published so far."""
    return spark.read.parquet(store).drop("published_to")


def report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each file day's level totals, as published night by night until the last file had arrived."""
    store = new_state_path(spark, "level-totals")
    last = log_files(spark, tables_dir, "modified_at").agg(F.to_date(F.max("modified_at"))).first()[0]
    publish_level_totals(spark, tables_dir, store, (last or dt.date(1970, 1, 1)) + dt.timedelta(days=1))
    delete_at_exit(spark, store)
    return published_totals(spark, store)


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return.

_WHOLE_EVENTS_SQL = f"""{EVENTS_SQL},
whole AS (
  SELECT e.* REPLACE (message || coalesce(trace, '') AS message)
  FROM events e LEFT JOIN traces t ON t.file_path = e.file_path AND t.owner = e.line_no)"""

INCIDENT_TIMELINES_SQL = f"""{_WHOLE_EVENTS_SQL},
found AS ({ERROR_INCIDENTS_SQL})
SELECT w.host, started_at,
       row_number() OVER (PARTITION BY w.host, started_at ORDER BY ts, file_path, line_no) AS event_no,
       date_diff('millisecond', started_at, ts) AS offset_ms, file_path, line_no, level, logger, message
FROM whole w JOIN found f
  ON w.host IS NOT DISTINCT FROM f.host AND ts BETWEEN started_at - INTERVAL 1 MINUTE AND ended_at"""

ERROR_GROWTH_BY_DAY_SQL = """
WITH events AS (SELECT DISTINCT event_id, ts, message FROM log_records WHERE level = 'ERROR' AND message IS NOT NULL),
counts AS (
  SELECT CAST(ts AS DATE) AS event_date, regexp_replace(message, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS template,
         count(*) AS n_errors
  FROM events GROUP BY ALL),
compared AS (
  SELECT c.event_date, c.template, c.n_errors,
         CAST(coalesce(sum(b.n_errors) FILTER (WHERE b.event_date >= c.event_date - 7), 0) AS BIGINT) AS n_before,
         count(b.n_errors) = 0 AS is_new
  FROM counts c LEFT JOIN counts b ON b.template = c.template AND b.event_date < c.event_date
  GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY 7 * n_errors - n_before DESC, template) AS rank_no
FROM compared"""

REQUEST_LATENCY_BY_HOUR_SQL = f"""{_WHOLE_EVENTS_SQL},
requests AS (
  SELECT host, date_trunc('hour', ts) AS hour_start,
         TRY_CAST(regexp_extract(message, 'completed in (\\d+) ms', 1) AS BIGINT) AS ms
  FROM whole),
in_order AS (
  SELECT *, row_number() OVER (PARTITION BY host, hour_start ORDER BY ms) AS place,
         count(*) OVER (PARTITION BY host, hour_start) AS n
  FROM requests WHERE ms IS NOT NULL)
SELECT host, hour_start, count(*) AS n_requests, min(ms) FILTER (WHERE 100 * place >= 50 * n) AS p50_ms,
       min(ms) FILTER (WHERE 100 * place >= 95 * n) AS p95_ms, min(ms) FILTER (WHERE 100 * place >= 99 * n) AS p99_ms,
       max(ms) AS max_ms
FROM in_order GROUP BY host, hour_start"""

REPORT_REVISIONS_SQL = f"""
WITH {POSITIONAL_TOKENS_SQL},
files AS (
  SELECT file_path, try_strptime(regexp_extract(file_path, '.*(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '%Y-%m-%d')::DATE AS log_date,
         date_trunc('day', modified_at - INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND) + INTERVAL 25 HOUR AS run_at
  FROM log_files),
versions AS (
  SELECT log_date, run_at, row_number() OVER (PARTITION BY log_date ORDER BY run_at) AS version_no
  FROM (SELECT DISTINCT log_date, run_at FROM files WHERE log_date IS NOT NULL)),
lines AS (SELECT DISTINCT file_path, line_no, level FROM pos),
levels AS (SELECT unnest(['DEBUG', 'ERROR', 'INFO', 'WARN']) AS level)
SELECT v.log_date, v.run_at, version_no, k.level, count(l.level) AS n
FROM versions v CROSS JOIN levels k
JOIN files f ON f.log_date = v.log_date AND f.run_at <= v.run_at
LEFT JOIN lines l ON l.file_path = f.file_path AND l.level = k.level
GROUP BY ALL"""
