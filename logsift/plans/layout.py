"""Jobs over log lines parsed by their file's encoder layout.

Lines are read first and then meet the manifest, reduced to ``file_path`` and a
layout name, with only the fields a job uses; the optimizer broadcasts the
manifest when its size estimate is small and falls back to a shuffle join of
these narrow rows, with adaptive skew splitting, when it is not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import layout as L
from logsift.functions.timekeys import bucket_start, format_second_of_day, second_of_day
from logsift.functions.tokens import KNOWN_LEVELS
from logsift.operators import reports as R
from logsift.operators import searches as S
from logsift.operators.dedup import drop_copies
from logsift.operators.ordering import max_before
from logsift.operators.parsing import PARSED_LAYOUT_COLUMNS, parse_log_layout, with_line_fields
from logsift.plans.reports import KNOWN_LEVELS_SQL, unpivot_levels_sql
from logsift.sources.sinks import write_table
from logsift.sources.tables import log_files, log_lines, search_patterns


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of log_lines parsed by layout, repeats kept, raw ``line`` retained."""
    lines = log_lines(spark, tables_dir, "file_path", "line_no", "line")
    manifest = log_files(spark, tables_dir, "file_path", "layout_pattern")
    return parse_log_layout(lines, manifest)


def parse_log_layout_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct (file_path, line_no) with every parsed field."""
    lines = log_lines(spark, tables_dir, "file_path", "line_no", "line").transform(drop_copies)
    manifest = log_files(spark, tables_dir, "file_path", "layout_pattern")
    return parse_log_layout(lines, manifest).select(*PARSED_LAYOUT_COLUMNS)


def write_parsed_with_quarantine(
    spark: SparkSession, tables_dir: str, table_path: str, quarantine_path: str
) -> tuple[str, str]:
    """Write the parsed lines partitioned by log_date, and malformed lines to a quarantine table.

    The parse is written once; the quarantine is read back from it, so the
    input is parsed a single time.
    """
    write_table(parse_log_layout_table(spark, tables_dir), table_path, ["log_date"])
    parsed = spark.read.parquet(table_path)
    bad = parsed.where(F.col("is_malformed")).select("file_path", "line_no", "log_date")
    write_table(bad, quarantine_path)
    return table_path, quarantine_path


def level_distribution_by_interval(
    spark: SparkSession, tables_dir: str, seconds: int = 10, pattern: str | None = None
) -> DataFrame:
    """Known-level lines per tumbling bucket of ``seconds`` from midnight, zeros included."""
    lines = parsed_lines(spark, tables_dir)
    logs = R.filter_by_pattern(lines, pattern).where(~F.col("is_malformed"))
    bucketed = logs.select(bucket_start(F.col("time_key"), seconds).alias("bucket_start"), "level")
    return R.level_distribution(bucketed, ["bucket_start"])


def level_distribution_by_host_interval(
    spark: SparkSession, tables_dir: str, seconds: int = 3600, pattern: str | None = None
) -> DataFrame:
    """Known-level lines per host and tumbling bucket of ``seconds``, zeros included.

    Lines are parsed by layout (malformed ones skipped, repeats counted) and
    narrowed before the host is joined from the manifest; files the manifest
    lacks form a NULL host.
    """
    logs = R.filter_by_pattern(parsed_lines(spark, tables_dir), pattern).where(~F.col("is_malformed"))
    hosts = log_files(spark, tables_dir, "file_path", "host")
    narrow = logs.select("file_path", "time_key", "level").join(hosts, "file_path", "left")
    return R.level_distribution(
        narrow.withColumnRenamed("time_key", "bucket_start"), ["host", "bucket_start"], seconds=seconds
    )


def error_ranking_by_interval(
    spark: SparkSession, tables_dir: str, seconds: int = 3600, pattern: str | None = None
) -> DataFrame:
    """Buckets of ``seconds`` ranked by matching ERROR lines, any level opening a bucket."""
    lines = parsed_lines(spark, tables_dir)
    logs = R.filter_by_pattern(lines, pattern).where(~F.col("is_malformed"))
    bucketed = logs.select(bucket_start(F.col("time_key"), seconds).alias("bucket_start"), "level")
    counts = R.error_counts(bucketed, ["bucket_start"])
    return R.with_rank(counts, R.ranking_order(keys=["bucket_start"]))


def longest_whole_message(
    spark: SparkSession, tables_dir: str, pattern: str | None = None
) -> DataFrame:
    """Per known level, the longest whole message among matching lines, in code points."""
    lines = parsed_lines(spark, tables_dir)
    logs = R.filter_by_pattern(lines, pattern).where(~F.col("is_malformed"))
    return R.max_message_length(logs.select("level", "message"), "message")


def level_counts_by_logger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (logger, level) among lines whose layout names the logger."""
    logs = parsed_lines(spark, tables_dir).where(
        ~F.col("is_malformed") & F.col("logger").isNotNull()
    )
    return logs.groupBy("logger", "level").agg(F.count("*").alias("n"))


def level_counts_by_thread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (thread, level), thread names with spaces read whole."""
    logs = parsed_lines(spark, tables_dir).where(~F.col("is_malformed"))
    return logs.groupBy("thread", "level").agg(F.count("*").alias("n"))


def error_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file day and hour, the share of known-level lines that are errors."""
    logs = (
        parsed_lines(spark, tables_dir)
        .where(~F.col("is_malformed") & F.col("level").isin(*KNOWN_LEVELS))
        .select("file_path", "line_no", "log_date", "time_key", "level")
        .transform(drop_copies)
    )
    per_hour = logs.groupBy("log_date", F.substring("time_key", 1, 2).cast("int").alias("hour")).agg(
        F.count("*").alias("n_known"), F.count_if(F.col("level") == "ERROR").alias("n_errors")
    )
    return per_hour.withColumn("error_share", F.col("n_errors") / F.col("n_known"))


def detect_file_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's layout decided from its lines, next to the one its manifest declares.

    Lines are counted per file and layout first; only one row per file meets
    the manifest.
    """
    lines = log_lines(spark, tables_dir, "file_path", "line_no", "line")
    fits = with_line_fields(lines).select(
        "file_path", "line_no", *[F.col(f"fits_{name}").alias(name) for name in L.LAYOUTS]
    ).transform(drop_copies)
    per_file = fits.groupBy("file_path").agg(
        F.count("*").alias("n_lines"), *[F.count_if(name).alias(f"n_{name}") for name in L.LAYOUTS]
    )
    # Most fitting lines wins; ties go to the earlier layout in full, short, compact.
    best = F.greatest(*[F.col(f"n_{name}") for name in L.LAYOUTS])
    detected = F.lit(None).cast("string")
    for name in reversed(L.LAYOUTS):
        detected = F.when((F.col(f"n_{name}") == best) & (best > 0), F.lit(name)).otherwise(detected)
    manifest = log_files(spark, tables_dir, "file_path", "layout_pattern").select(
        "file_path", L.declared_layout(F.col("layout_pattern")).alias("declared")
    )
    return (
        per_file.withColumn("detected", detected)
        .join(manifest, "file_path", "left")
        .select(
            "file_path",
            "n_lines",
            "declared",
            "detected",
            F.when(
                F.col("declared").isNotNull() & F.col("detected").isNotNull(),
                F.col("declared") == F.col("detected"),
            ).alias("agrees"),
        )
    )


def _ordered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct parsed lines with a valid time, narrowed to what ordering checks read."""
    return (
        parsed_lines(spark, tables_dir)
        .where(~F.col("is_malformed"))
        .select(
            "file_path",
            "line_no",
            "log_date",
            "time_key",
            L.millis_of_day(F.col("time_key"), F.col("time_text")).alias("t_ms"),
        )
        .transform(drop_copies)
    )


def rollover_spill_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines after midnight written into the previous day's file.

    A line spills when its second of day is more than 12 hours below the
    greatest second of any earlier line of the same file.
    """
    lines = _ordered_lines(spark, tables_dir).withColumn(
        "sec", L.second_of_day_unchecked(F.col("time_key"))
    )
    with_max = max_before(lines, "file_path", "line_no", "sec", out="m")
    spilled = with_max.where(F.col("m").isNotNull() & (F.col("m") - F.col("sec") > 43_200))
    return spilled.select(
        "file_path", "line_no", "time_key", F.date_add(F.col("log_date"), 1).alias("event_date")
    )


def out_of_order_lines(
    spark: SparkSession, tables_dir: str, max_behind_ms: int = 12 * 3600 * 1000
) -> DataFrame:
    """Lines whose time is behind an earlier line of the same file by at most 12 hours."""
    lines = _ordered_lines(spark, tables_dir)
    with_max = max_before(lines, "file_path", "line_no", "t_ms", out="m")
    behind = F.col("m") - F.col("t_ms")
    return with_max.where(F.col("m").isNotNull() & (behind > 0) & (behind <= max_behind_ms)).select(
        "file_path", "line_no", behind.alias("behind_ms")
    )


def saved_search_error_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each usable saved search, matching ERROR lines per bucket of its own width.

    Lines are tested against every search of a chunk in one scan; each line
    yields the indexes of the searches it matches, with the bucket of that
    search's width, and the counts per (search, bucket) combine inside each
    task before the one shuffle.
    """
    searches = S.usable_searches(search_patterns(spark, tables_dir), need_width=True)
    lines = log_lines(spark, tables_dir, "file_path", "line")
    manifest = log_files(spark, tables_dir, "file_path", "layout_pattern")
    parts = []
    for chunk in S.chunks(searches):
        # Searched before the manifest is joined, so that only the indexes of the hits go on.
        hits = F.filter(
            F.array(
                *[F.when(F.col("line").rlike(s.pattern), F.lit(i)) for i, s in enumerate(chunk)]
            ),
            lambda x: x.isNotNull(),
        )
        parsed = parse_log_layout(lines.withColumn("hits", hits).where(F.size("hits") > 0), manifest)
        logs = parsed.where(~F.col("is_malformed")).select("hits", second_of_day(F.col("time_key")).alias("sec"), "level")
        ids = F.element_at(F.array(*[F.lit(s.pattern_id) for s in chunk]), F.col("idx") + 1)
        widths = F.element_at(F.array(*[F.lit(s.seconds) for s in chunk]), F.col("idx") + 1)
        start = F.col("sec") - F.col("sec") % widths
        parts.append(
            logs.select(F.explode("hits").alias("idx"), "sec", "level")
            .groupBy(
                ids.cast("long").alias("pattern_id"),
                format_second_of_day(start).alias("bucket_start"),
            )
            .agg(F.count_if(F.col("level") == "ERROR").alias("n_errors"))
        )
    if not parts:
        return spark.createDataFrame([], "pattern_id BIGINT, bucket_start STRING, n_errors BIGINT")
    return reduce(DataFrame.unionByName, parts)


def skipped_saved_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enabled saved searches the bucket job skips, with the reason."""
    classified = S.classify_searches(search_patterns(spark, tables_dir), need_width=True)
    return classified.where(~F.col("usable")).select("pattern_id", "pattern", "seconds", "reason")


def approx_distinct_threads_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct thread names per file day (HyperLogLog++, about 1% error)."""
    logs = parsed_lines(spark, tables_dir).where(~F.col("is_malformed"))
    return logs.groupBy("log_date").agg(
        F.approx_count_distinct("thread", 0.01).cast("long").alias("n_threads")
    )


def approx_distinct_messages_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct messages per known level, compared byte for byte."""
    logs = parsed_lines(spark, tables_dir).where(
        ~F.col("is_malformed") & F.col("level").isin(*KNOWN_LEVELS)
    )
    return logs.groupBy("level").agg(
        F.approx_count_distinct("message", 0.01).cast("long").alias("n_distinct")
    )


QUANTILES = (0.5, 0.9, 0.99)


def message_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of message length per known level.

    ``percentile_approx`` keeps a bounded sketch per level and task, so a
    level holding most lines costs no more memory than any other.
    """
    logs = parsed_lines(spark, tables_dir).where(
        ~F.col("is_malformed") & F.col("level").isin(*KNOWN_LEVELS)
    )
    per_level = logs.groupBy("level").agg(
        F.percentile_approx(F.length("message"), list(QUANTILES), 10_000).alias("lens")
    )
    return per_level.select(
        "level",
        F.posexplode("lens").alias("i", "len"),
    ).select(
        "level",
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("len").cast("long").alias("len"),
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the exact jobs above return. Here each layout is one
# regular expression. Groups: 1 time, 2 thread, 3 level, 4 logger (full only),
# then the message. The thread is any text in which no bracket is followed by a
# space, so it ends at the first "] ".

_THREAD = r"([^\]]*(?:\]+[^\] ][^\]]*)*\]*)"
_HMS = r"((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3})"
_COMPACT_TIME = r"((?:[01]\d|2[0-3])[0-5]\d:[1-5]?\d:[1-5]?\d\.\d{3})"
LAYOUT_REGEX = {
    "full": rf"(?s)^{_HMS} \[{_THREAD}\] ([^ ]+) +([^ ]+) - (.*)$",
    "short": rf"(?s)^{_HMS} \[{_THREAD}\] ([^ ]+) +- (.*)$",
    "compact": rf"(?s)^{_COMPACT_TIME} \[{_THREAD}\] ([^ ]+) +- (.*)$",
}


def layout_parse_sql(source: str) -> str:
    """CTEs ``src`` .. ``parsed``: rows of ``source`` parsed by their file's layout."""
    rx = {name: LAYOUT_REGEX[name] for name in L.LAYOUTS}

    def field(group_full: int, group_other: int) -> str:
        return (
            f"CASE WHEN fits THEN CASE layout "
            f"WHEN 'full' THEN regexp_extract(line, '{rx['full']}', {group_full}) "
            f"WHEN 'short' THEN regexp_extract(line, '{rx['short']}', {group_other}) "
            f"ELSE regexp_extract(line, '{rx['compact']}', {group_other}) END END"
        )

    return f"""
  src AS ({source}),
  decl AS (
    SELECT file_path,
           CASE WHEN layout_pattern IS NULL THEN NULL
                WHEN contains(layout_pattern, '%logger') THEN 'full'
                WHEN contains(layout_pattern, 'HHmm:s:s') THEN 'compact'
                ELSE 'short' END AS declared
    FROM log_files),
  lay AS (
    SELECT s.*, coalesce(d.declared,
             CASE WHEN regexp_matches(s.line, '{rx['full']}') THEN 'full' ELSE 'short' END) AS layout
    FROM src s LEFT JOIN decl d USING (file_path)),
  fit AS (
    SELECT *, CASE layout
        WHEN 'full' THEN regexp_matches(line, '{rx['full']}')
        WHEN 'short' THEN regexp_matches(line, '{rx['short']}')
        ELSE regexp_matches(line, '{rx['compact']}')
             AND regexp_extract(line, '^\\d{{4}}:(\\d+):(\\d+)\\.', 1)
               = regexp_extract(line, '^\\d{{4}}:(\\d+):(\\d+)\\.', 2)
      END AS fits
    FROM lay),
  fields AS (
    SELECT *, NOT fits AS is_malformed,
           {field(1, 1)} AS time_text,
           {field(2, 2)} AS thread,
           {field(3, 3)} AS level,
           CASE WHEN fits AND layout = 'full'
                THEN regexp_extract(line, '{rx['full']}', 4) END AS logger,
           {field(5, 4)} AS message,
           try_strptime(regexp_extract(file_path, '.*(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '%Y-%m-%d')::DATE
             AS log_date
    FROM fit),
  parsed AS (
    SELECT *,
           CASE WHEN fits THEN CASE WHEN layout = 'compact'
             THEN substr(time_text, 1, 2) || ':' || substr(time_text, 3, 2) || ':'
                  || lpad(split_part(time_text, ':', 2), 2, '0')
             ELSE substr(time_text, 1, 8) END END AS time_key,
           split_part(message, ' ', 1) AS msg_token
    FROM fields)"""


def _bucket_sql(seconds: int) -> str:
    s = (
        "(CAST(substr(time_key, 1, 2) AS BIGINT) * 3600"
        " + CAST(substr(time_key, 4, 2) AS BIGINT) * 60"
        " + CAST(substr(time_key, 7, 2) AS BIGINT))"
    )
    b = f"({s} - {s} % {int(seconds)})"
    return f"printf('%02d:%02d:%02d', {b} // 3600, ({b} // 60) % 60, {b} % 60)"


DISTINCT_LINES_SQL = "SELECT DISTINCT file_path, line_no, line FROM log_lines"
ALL_LINES_SQL = "SELECT file_path, line_no, line FROM log_lines"

PARSE_LOG_LAYOUT_SQL = f"""
WITH {layout_parse_sql(DISTINCT_LINES_SQL)}
SELECT file_path, line_no, log_date, layout, time_key, thread, level, logger, message,
       msg_token, is_malformed
FROM parsed"""

LEVEL_DISTRIBUTION_BY_INTERVAL_SQL = f"""
WITH {layout_parse_sql(ALL_LINES_SQL)},
bucketed AS (SELECT {_bucket_sql(10)} AS bucket_start, level FROM parsed WHERE NOT is_malformed)
{unpivot_levels_sql("bucket_start", "bucketed")}"""

ERROR_RANKING_BY_INTERVAL_SQL = f"""
WITH {layout_parse_sql(ALL_LINES_SQL)},
counts AS (
  SELECT {_bucket_sql(3600)} AS bucket_start, count(*) FILTER (WHERE level = 'ERROR') AS n_errors
  FROM parsed WHERE NOT is_malformed GROUP BY ALL)
SELECT bucket_start, n_errors, row_number() OVER (ORDER BY n_errors DESC, bucket_start) AS rank_no
FROM counts"""

LONGEST_WHOLE_MESSAGE_SQL = f"""
WITH {layout_parse_sql(ALL_LINES_SQL)}
SELECT level, max(length(message)) AS max_len FROM parsed
WHERE NOT is_malformed AND level IN {KNOWN_LEVELS_SQL} GROUP BY level"""

LEVEL_COUNTS_BY_LOGGER_SQL = f"""
WITH {layout_parse_sql(ALL_LINES_SQL)}
SELECT logger, level, count(*) AS n FROM parsed
WHERE NOT is_malformed AND logger IS NOT NULL GROUP BY logger, level"""

LEVEL_COUNTS_BY_THREAD_SQL = f"""
WITH {layout_parse_sql(ALL_LINES_SQL)}
SELECT thread, level, count(*) AS n FROM parsed WHERE NOT is_malformed GROUP BY thread, level"""

ERROR_SHARE_BY_HOUR_SQL = f"""
WITH {layout_parse_sql(DISTINCT_LINES_SQL)}
SELECT log_date, CAST(substr(time_key, 1, 2) AS INTEGER) AS hour, count(*) AS n_known,
       count(*) FILTER (WHERE level = 'ERROR') AS n_errors,
       count(*) FILTER (WHERE level = 'ERROR') / count(*) AS error_share
FROM parsed WHERE NOT is_malformed AND level IN {KNOWN_LEVELS_SQL} GROUP BY ALL"""

_ORDERED_SQL = f"""
WITH {layout_parse_sql(DISTINCT_LINES_SQL)},
timed AS (
  SELECT file_path, line_no, log_date, time_key,
         CAST(substr(time_key, 1, 2) AS BIGINT) * 3600 + CAST(substr(time_key, 4, 2) AS BIGINT) * 60
           + CAST(substr(time_key, 7, 2) AS BIGINT) AS sec,
         (CAST(substr(time_key, 1, 2) AS BIGINT) * 3600 + CAST(substr(time_key, 4, 2) AS BIGINT) * 60
           + CAST(substr(time_key, 7, 2) AS BIGINT)) * 1000
           + CAST(split_part(time_text, '.', 2) AS BIGINT) AS t_ms
  FROM parsed WHERE NOT is_malformed),
ordered AS (
  SELECT *,
         max(sec) OVER (PARTITION BY file_path ORDER BY line_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m_sec,
         max(t_ms) OVER (PARTITION BY file_path ORDER BY line_no
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m_ms
  FROM timed)"""

ROLLOVER_SPILL_LINES_SQL = f"""{_ORDERED_SQL}
SELECT file_path, line_no, time_key, log_date + 1 AS event_date
FROM ordered WHERE m_sec IS NOT NULL AND m_sec - sec > 43200"""

OUT_OF_ORDER_LINES_SQL = f"""{_ORDERED_SQL}
SELECT file_path, line_no, m_ms - t_ms AS behind_ms
FROM ordered WHERE m_ms IS NOT NULL AND m_ms - t_ms > 0 AND m_ms - t_ms <= 43200000"""

DETECT_FILE_LAYOUTS_SQL = f"""
WITH d AS ({DISTINCT_LINES_SQL}),
per_file AS (
  SELECT file_path, count(*) AS n_lines,
         count(*) FILTER (WHERE regexp_matches(line, '{LAYOUT_REGEX['full']}')) AS n_full,
         count(*) FILTER (WHERE regexp_matches(line, '{LAYOUT_REGEX['short']}')) AS n_short,
         count(*) FILTER (WHERE regexp_matches(line, '{LAYOUT_REGEX['compact']}')
             AND regexp_extract(line, '^\\d{{4}}:(\\d+):(\\d+)\\.', 1)
               = regexp_extract(line, '^\\d{{4}}:(\\d+):(\\d+)\\.', 2)) AS n_compact
  FROM d GROUP BY file_path),
decided AS (
  SELECT *, CASE WHEN greatest(n_full, n_short, n_compact) = 0 THEN NULL
                 WHEN n_full = greatest(n_full, n_short, n_compact) THEN 'full'
                 WHEN n_short = greatest(n_full, n_short, n_compact) THEN 'short'
                 ELSE 'compact' END AS detected
  FROM per_file)
SELECT p.file_path, p.n_lines,
       CASE WHEN f.layout_pattern IS NULL THEN NULL
            WHEN contains(f.layout_pattern, '%logger') THEN 'full'
            WHEN contains(f.layout_pattern, 'HHmm:s:s') THEN 'compact'
            ELSE 'short' END AS declared,
       p.detected,
       CASE WHEN declared IS NULL OR p.detected IS NULL THEN NULL ELSE declared = p.detected END AS agrees
FROM decided p LEFT JOIN log_files f USING (file_path)"""

LEVEL_DISTRIBUTION_BY_HOST_INTERVAL_SQL = f"""
WITH {layout_parse_sql(ALL_LINES_SQL)},
bucketed AS (
  SELECT f.host, {_bucket_sql(3600)} AS bucket_start, p.level
  FROM parsed p LEFT JOIN log_files f USING (file_path) WHERE NOT p.is_malformed)
{unpivot_levels_sql("host, bucket_start", "bucketed")}"""
