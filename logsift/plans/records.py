"""Jobs over structured log events (``log_records``).

A re-sent event repeats as an exact copy, so each job counts an event once by
dropping copies after narrowing the event to the columns the job reads; the
pattern search, when there is one, runs on the event's full-layout line
before that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.render import clock_time
from logsift.functions.layout import LAYOUTS
from logsift.functions.render import render_line
from logsift.functions.tokens import KNOWN_LEVELS
from logsift.operators import reports as R
from logsift.operators.classifier import predict_levels, train_level_classifier
from logsift.operators.dedup import drop_copies
from logsift.operators.parsing import parse_log_layout, render_column
from logsift.plans.reports import KNOWN_LEVELS_SQL, level_distribution_from_lines, unpivot_levels_sql
from logsift.session import materialize, new_state_path
from logsift.sources.sinks import write_table
from logsift.sources.tables import log_records

RECORD_COLUMNS = ("event_id", "ts", "received_at", "host", "thread", "level", "logger", "message")


def _matching(records: DataFrame, pattern: str | None) -> DataFrame:
    """Events whose full-layout line contains ``pattern``."""
    if R.matches_everything(pattern):
        return records
    return records.where(render_column("full").rlike(pattern))


def _events(spark: SparkSession, tables_dir: str, pattern: str | None = None) -> DataFrame:
    cols = ["event_id", "ts", "thread", "level", "logger", "message"]
    return _matching(log_records(spark, tables_dir, *cols), pattern)


def time_of_day(ts: str = "ts"):
    return clock_time(F.col(ts))


def render_log_lines_table(spark: SparkSession, tables_dir: str, layout: str = "full") -> DataFrame:
    """Every event (repeats kept) as a text line of ``layout``."""
    records = log_records(spark, tables_dir, "event_id", "ts", "thread", "level", "logger", "message")
    return records.select("event_id", render_column(layout).alias("line"))


def render_parse_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per layout, how many distinct events survive rendering and parsing back unchanged."""
    events = log_records(
        spark, tables_dir, "event_id", "ts", "thread", "level", "logger", "message"
    ).transform(drop_copies)
    per_layout = events.select(
        "*", F.explode(F.array(*[F.lit(name) for name in LAYOUTS])).alias("layout")
    )
    line = F.lit(None).cast("string")
    for name in reversed(LAYOUTS):
        line = F.when(F.col("layout") == name, render_line(
            F.col("ts"), F.col("thread"), F.col("level"), F.col("logger"), F.col("message"), name
        )).otherwise(line)
    originals = per_layout.select(
        "layout",
        line.alias("line"),
        time_of_day().alias("o_time_key"),
        *[
            F.coalesce(F.col(c), F.lit("")).alias(f"o_{c}")
            for c in ("thread", "level", "logger", "message")
        ],
    )
    parsed = parse_log_layout(originals, layout="layout")
    same = (
        ~F.col("is_malformed")
        & (F.col("time_key") == F.col("o_time_key"))
        & (F.col("thread") == F.col("o_thread"))
        & (F.col("level") == F.col("o_level"))
        & (F.col("message") == F.col("o_message"))
        & ((F.col("layout") != "full") | (F.col("logger") == F.col("o_logger")))
    )
    return parsed.groupBy("layout").agg(
        F.count("*").alias("n_events"), F.count_if(F.coalesce(same, F.lit(False))).alias("n_round_trip")
    )


def rendered_records_level_distribution(
    spark: SparkSession, tables_dir: str, pattern: str | None = None
) -> DataFrame:
    """The first report run on every event rendered as a full-layout line."""
    lines = render_log_lines_table(spark, tables_dir, "full").select("line")
    return level_distribution_from_lines(lines, pattern)


def records_level_distribution(
    spark: SparkSession, tables_dir: str, pattern: str | None = None
) -> DataFrame:
    """Distinct events per second of day and known level, zeros included."""
    events = (
        _events(spark, tables_dir, pattern)
        .where(F.col("level").isin(*KNOWN_LEVELS))
        .select("event_id", time_of_day().alias("time_key"), "level")
        .transform(drop_copies)
    )
    return R.level_distribution(events, ["time_key"])


def records_error_ranking(
    spark: SparkSession, tables_dir: str, pattern: str | None = None
) -> DataFrame:
    """Seconds of day ranked by matching ERROR events; any event opens its second.

    There are at most 86,400 seconds of day, so the ranking window sees a
    bounded table.
    """
    events = (
        _events(spark, tables_dir, pattern)
        .select("event_id", time_of_day().alias("time_key"), "level")
        .transform(drop_copies)
    )
    counts = events.groupBy("time_key").agg(
        F.count_if(F.col("level") == "ERROR").alias("n_errors")
    )
    return R.with_rank(counts, R.ranking_order())


def records_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per stored level value; NULL is its own row."""
    events = log_records(spark, tables_dir, "event_id", "level").transform(drop_copies)
    return events.groupBy("level").agg(F.count("*").alias("n"))


def records_longest_message(
    spark: SparkSession, tables_dir: str, pattern: str | None = None
) -> DataFrame:
    """Per known level, the longest whole message among matching events."""
    events = (
        _events(spark, tables_dir, pattern)
        .where(F.col("message").isNotNull() & F.col("level").isin(*KNOWN_LEVELS))
        .select("event_id", "level", F.length("message").alias("len"))
        .transform(drop_copies)
    )
    return events.groupBy("level").agg(F.max("len").cast("long").alias("max_len"))


def dedup_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event_id with all its columns."""
    return log_records(spark, tables_dir, *RECORD_COLUMNS).transform(drop_copies)


def write_dedup_log_records(spark: SparkSession, tables_dir: str, out_path: str) -> str:
    """Write the de-duplicated events as a new table at ``out_path``."""
    return write_table(dedup_log_records(spark, tables_dir), out_path)


def record_arrival_lag(
    spark: SparkSession, tables_dir: str, late_after_seconds: float = 3600.0
) -> DataFrame:
    """Per event day: events, events later than ``late_after_seconds``, and the greatest lag."""
    events = log_records(spark, tables_dir, "event_id", "ts", "received_at").transform(drop_copies)
    lag_us = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at"))
    return (
        events.select(F.to_date("ts").alias("event_date"), lag_us.alias("lag_us"))
        .groupBy("event_date")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(F.col("lag_us") > F.lit(int(late_after_seconds * 1_000_000))).alias("n_late"),
            (F.max("lag_us") / F.lit(1_000_000.0)).alias("max_lag_seconds"),
        )
    )


def daily_log_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the daily archive holds: each distinct event as a full-layout line under its ts date."""
    events = log_records(
        spark, tables_dir, "event_id", "ts", "thread", "level", "logger", "message"
    ).transform(drop_copies)
    return events.select(
        "event_id", F.to_date("ts").alias("log_date"), render_column("full").alias("line")
    )


# Level values the classifier learns and predicts.
CLASSIFIER_LEVELS = ("DEBUG", "ERROR", "INFO", "WARN", "TRACE", "FATAL")


def level_classifier(
    spark: SparkSession, tables_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict the level of held-out events (event_id mod 10 = 0) from their message.

    The model is trained only on the other events and saved to ``model_path``
    (by default a fresh folder under the session's checkpoint folder).
    """
    # Fitting reads the examples twice (label index, model) and prediction
    # once more, so the de-duplicated examples are written once and reused.
    examples = materialize(
        log_records(spark, tables_dir, "event_id", "level", "message")
        .where(F.col("message").isNotNull() & F.col("level").isin(*CLASSIFIER_LEVELS))
        .transform(drop_copies),
        "classifier-examples",
    )
    held_out = F.col("event_id") % 10 == 0
    model = train_level_classifier(examples.where(~held_out))
    model.write().save(model_path or new_state_path(spark, "models/level_classifier"))
    predicted = predict_levels(model, examples.where(held_out).select("event_id", "message"))
    return predicted.select("event_id", "predicted_level")


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the exact jobs above return with their default settings.

FULL_LINE_SQL = (
    "strftime(ts, '%H:%M:%S.%g') || ' [' || coalesce(thread, '') || '] ' "
    "|| printf('%-5s', coalesce(level, '')) || ' ' || coalesce(logger, '') || ' - ' "
    "|| coalesce(message, '')"
)
DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM log_records"

RENDER_LOG_LINES_SQL = f"SELECT event_id, {FULL_LINE_SQL} AS line FROM log_records"

RECORDS_LEVEL_COUNTS_SQL = f"""
SELECT level, count(*) AS n FROM ({DISTINCT_EVENTS_SQL}) GROUP BY level"""

RECORDS_LEVEL_DISTRIBUTION_SQL = f"""
WITH ev AS (SELECT strftime(ts, '%H:%M:%S') AS time_key, level FROM ({DISTINCT_EVENTS_SQL}))
{unpivot_levels_sql("time_key", "ev")}"""

RECORDS_ERROR_RANKING_SQL = f"""
WITH counts AS (
  SELECT strftime(ts, '%H:%M:%S') AS time_key, count(*) FILTER (WHERE level = 'ERROR') AS n_errors
  FROM ({DISTINCT_EVENTS_SQL}) GROUP BY ALL)
SELECT time_key, n_errors, row_number() OVER (ORDER BY n_errors DESC, time_key) AS rank_no
FROM counts"""

RECORDS_LONGEST_MESSAGE_SQL = f"""
SELECT level, max(length(message)) AS max_len FROM ({DISTINCT_EVENTS_SQL})
WHERE message IS NOT NULL AND level IN {KNOWN_LEVELS_SQL} GROUP BY level"""

DEDUP_LOG_RECORDS_SQL = f"""
SELECT event_id, ts, received_at, host, thread, level, logger, message FROM ({DISTINCT_EVENTS_SQL})"""

RECORD_ARRIVAL_LAG_SQL = f"""
SELECT CAST(ts AS DATE) AS event_date, count(*) AS n_events,
       count(*) FILTER (WHERE received_at - ts > INTERVAL 1 HOUR) AS n_late,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_lag_seconds
FROM ({DISTINCT_EVENTS_SQL}) GROUP BY ALL"""

DAILY_LOG_ARCHIVE_SQL = f"""
SELECT event_id, CAST(ts AS DATE) AS log_date, {FULL_LINE_SQL} AS line FROM ({DISTINCT_EVENTS_SQL})"""

RENDERED_RECORDS_LEVEL_DISTRIBUTION_SQL = f"""
WITH rendered AS (SELECT {FULL_LINE_SQL} AS line FROM log_records),
tok AS (SELECT string_split(rtrim(line, ' '), ' ') AS t FROM rendered),
pos AS (SELECT CASE WHEN len(t) >= 3 THEN split_part(t[1], '.', 1) END AS time_key,
               CASE WHEN len(t) >= 3 THEN t[3] END AS level FROM tok)
{unpivot_levels_sql("time_key", "pos")}"""
