"""Jobs over raw log lines read by token position.

Lines are parsed the way the report jobs read them (token 0 is the time,
token 2 the level). Where a job counts each line of each file once, delivery
repeats are removed on ``(file_path, line_no)`` after the line has been
reduced to the few columns the job needs, so the de-duplicating shuffle moves
keys and flags rather than line text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.draws import uniform
from logsift.functions.layout import date_in_path
from logsift.functions.tokens import KNOWN_LEVELS
from logsift.operators import reports as R
from logsift.operators import searches as S
from logsift.operators.dedup import drop_copies
from logsift.operators.parsing import parse_log_layout, parse_log_tokens
from logsift.plans.layout import DISTINCT_LINES_SQL, layout_parse_sql
from logsift.plans.reports import KNOWN_LEVELS_SQL, POSITIONAL_TOKENS_SQL, unpivot_levels_sql
from logsift.session import materialize
from logsift.sources.sinks import write_table
from logsift.sources.tables import log_files, log_lines, search_patterns


def parse_log_tokens_table(
    spark: SparkSession, tables_dir: str, strict: bool = False
) -> DataFrame:
    """Every row of log_lines with its positional fields; malformed lines flagged."""
    parsed = parse_log_tokens(log_lines(spark, tables_dir, "file_path", "line_no", "line"), strict)
    return parsed.select("file_path", "line_no", "time_key", "level", "msg_token", "is_malformed")


def pattern_matching_lines(
    spark: SparkSession, tables_dir: str, pattern: str = "(.*?)"
) -> DataFrame:
    """Rows of log_lines in which ``pattern`` is found anywhere, repeats kept.

    A pattern that does not compile fails the job.
    """
    lines = log_lines(spark, tables_dir, "file_path", "line_no", "line")
    return lines.where(F.col("line").rlike(pattern))


def level_distribution_by_day(
    spark: SparkSession, tables_dir: str, pattern: str | None = None
) -> DataFrame:
    """First report kept apart by the date of the file each line came from."""
    lines = R.filter_by_pattern(log_lines(spark, tables_dir, "file_path", "line"), pattern)
    logs = parse_log_tokens(lines).select(
        date_in_path(F.col("file_path")).alias("log_date"), "time_key", "level"
    )
    return R.level_distribution(logs, ["log_date", "time_key"])


def error_counts_by_day(
    spark: SparkSession, tables_dir: str, pattern: str | None = None
) -> DataFrame:
    """Second report per file day, ranked within each day."""
    lines = R.filter_by_pattern(log_lines(spark, tables_dir, "file_path", "line"), pattern)
    logs = parse_log_tokens(lines).select(
        date_in_path(F.col("file_path")).alias("log_date"), "time_key", "level"
    )
    counts = R.error_counts(logs, ["log_date", "time_key"])
    return R.with_rank(counts, R.ranking_order(), partition_by=["log_date"])


def level_distribution_by_host(
    spark: SparkSession, tables_dir: str, pattern: str | None = None
) -> DataFrame:
    """First report per host, the host taken from the manifest.

    Lines are narrowed to (file, second, level) before they meet the
    manifest; the optimizer broadcasts the two-column manifest when it is
    small, so the only shuffle is the (host, second) aggregation, which
    combines inside each task first. Lines of files the manifest lacks get a
    NULL host.
    """
    lines = R.filter_by_pattern(log_lines(spark, tables_dir, "file_path", "line"), pattern)
    logs = R.filter_known_levels(parse_log_tokens(lines).select("file_path", "time_key", "level"))
    hosts = log_files(spark, tables_dir, "file_path", "host")
    hosted = logs.join(hosts, "file_path", "left").select("host", "time_key", "level")
    return R.level_distribution(hosted, ["host", "time_key"])


def host_daily_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and ERROR lines per host and file day, ranked by errors within each day."""
    flags = parse_log_tokens(log_lines(spark, tables_dir, "file_path", "line_no", "line")).select(
        "file_path", "line_no", (F.col("level") == "ERROR").alias("is_error")
    )
    per_file = (
        flags.transform(drop_copies)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.coalesce(F.col("is_error"), F.lit(False))).alias("n_errors"),
        )
    )
    hosts = log_files(spark, tables_dir, "file_path", "host")
    per_host = (
        per_file.join(hosts, "file_path", "left")
        .withColumn("log_date", date_in_path(F.col("file_path")))
        .groupBy("host", "log_date")
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("n_errors").alias("n_errors"))
    )
    order = [F.col("n_errors").desc(), F.col("host").asc_nulls_last()]
    return R.with_rank(per_host, order, partition_by=["log_date"]).select(
        "host", "log_date", "n_lines", "n_errors", "rank_no"
    )


def unknown_level_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level tokens other than the four known levels, with line and file counts."""
    logs = parse_log_tokens(log_lines(spark, tables_dir, "file_path", "line")).select(
        "file_path", "level"
    )
    unknown = logs.where(F.col("level").isNotNull() & ~F.col("level").isin(*KNOWN_LEVELS))
    return unknown.groupBy("level").agg(
        F.count("*").alias("n_lines"), F.countDistinct("file_path").alias("n_files")
    )


def approx_busiest_seconds(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest seconds of day by line count, with their counts.

    The counts are exact: a per-second count combines inside each task before
    the shuffle, so it costs one pass and a shuffle of at most one row per
    second and task, which already meets any error bound.
    """
    logs = parse_log_tokens(log_lines(spark, tables_dir, "line")).select("time_key", "level")
    counts = logs.where(F.col("level").isNotNull()).groupBy("time_key").agg(
        F.count("*").alias("n")
    )
    order = [F.col("n").desc(), F.col("time_key").asc()]
    return R.top_k(counts, order, k)


def sampled_level_shares(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Share of each level token estimated from a repeatable random sample of lines.

    A line is kept when a hash of (seed, file_path, line_no) falls below
    ``fraction``, so both copies of a repeated line are kept or dropped
    together and only the sample is de-duplicated and shuffled.
    """
    lines = log_lines(spark, tables_dir, "file_path", "line_no", "line")
    draw = uniform(F.lit(seed), F.col("file_path"), "sample", F.col("line_no"))
    sample = parse_log_tokens(lines.where(draw < F.lit(float(fraction)))).select(
        "file_path", "line_no", "level"
    )
    counts = (
        sample.where(F.col("level").isNotNull())
        .transform(drop_copies)
        .groupBy("level")
        .agg(F.count("*").alias("n_sampled"))
    )
    return counts.select(
        "level",
        "n_sampled",
        # One frame over the per-level counts: a handful of rows, never lines.
        (F.col("n_sampled") / F.sum("n_sampled").over(Window.partitionBy())).alias("share"),
    )


def dedup_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (file_path, line_no): delivery repeats removed, equal text kept."""
    lines = log_lines(spark, tables_dir, "file_path", "line_no", "line")
    return lines.transform(drop_copies)


def write_dedup_log_lines(spark: SparkSession, tables_dir: str, out_path: str) -> str:
    """Write the de-duplicated lines as a new table at ``out_path``."""
    return write_table(dedup_log_lines(spark, tables_dir), out_path)


def malformed_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, lines each parser cannot use, by reason; a line may count under several."""
    lines = log_lines(spark, tables_dir, "file_path", "line_no", "line")
    manifest = log_files(spark, tables_dir, "file_path", "layout_pattern")
    positional = parse_log_tokens(lines)
    both = parse_log_layout(positional.withColumnRenamed("is_malformed", "pos_malformed")
                            .withColumnRenamed("level", "pos_level")
                            .withColumnRenamed("time_key", "pos_time_key")
                            .withColumnRenamed("msg_token", "pos_msg_token"), manifest)
    flags = both.select(
        "file_path",
        "line_no",
        F.col("pos_level").isNull().alias("few_tokens"),
        (F.col("pos_level").isNotNull() & ~F.col("pos_level").isin(*KNOWN_LEVELS)).alias(
            "unknown_level"
        ),
        (F.col("pos_level").isin(*KNOWN_LEVELS) & F.col("pos_msg_token").isNull()).alias(
            "no_message"
        ),
        F.col("is_malformed").alias("layout_malformed"),
    )
    return (
        flags.transform(drop_copies)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if("few_tokens").alias("n_few_tokens"),
            F.count_if("unknown_level").alias("n_unknown_level"),
            F.count_if("no_message").alias("n_no_message"),
            F.count_if("layout_malformed").alias("n_layout_malformed"),
        )
    )


def saved_search_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each usable enabled saved search, matching lines per known level, zeros included.

    One scan per chunk of searches: each line is tested against every search
    of the chunk, and the counts combine inside each task before the shuffle.
    """
    searches = S.usable_searches(search_patterns(spark, tables_dir))
    logs = parse_log_tokens(log_lines(spark, tables_dir, "line")).select("line", "level")
    known = R.filter_known_levels(logs)
    parts = []
    for chunk in S.chunks(searches):
        aggs = [
            F.count_if((F.col("level") == lv) & F.col("line").rlike(s.pattern)).alias(
                f"{i}:{lv}"
            )
            for i, s in enumerate(chunk)
            for lv in KNOWN_LEVELS
        ]
        wide = known.agg(*aggs)
        long = wide.unpivot([], [f"`{c}`" for c in wide.columns], "cell", "n")
        ids = F.element_at(
            F.array(*[F.lit(s.pattern_id) for s in chunk]),
            F.split_part(F.col("cell"), F.lit(":"), F.lit(1)).cast("int") + 1,
        )
        parts.append(
            long.select(
                ids.cast("long").alias("pattern_id"),
                F.split_part(F.col("cell"), F.lit(":"), F.lit(2)).alias("level"),
                F.col("n").cast("long").alias("n"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "pattern_id BIGINT, level STRING, n BIGINT")
    return reduce(DataFrame.unionByName, parts)


def report_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that the first three reports agree on the same input.

    Checks: ``fours`` (four rows per key, one per known level), ``totals``
    (first report summed per level equals the third), ``errors`` (every key of
    the first report is in the second with the same ERROR count),
    ``no_gap_fill`` (every key has a non-zero row) and ``error_sum`` (second
    report's errors sum to the third's ERROR total).
    """
    # Lines are tokenized once; the narrow (time_key, level) table is written
    # to the checkpoint folder and the three reports are built from it with
    # the same operators the report jobs use.
    tokens = materialize(
        parse_log_tokens(log_lines(spark, tables_dir, "line")).select("time_key", "level"),
        "consistency-tokens",
    )
    d1 = R.level_distribution(tokens, ["time_key"])
    d2 = R.error_counts(tokens, ["time_key"])
    d3 = R.level_counts(tokens)

    def holds(df: DataFrame, cond) -> DataFrame:
        return df.agg(F.coalesce(F.every(cond), F.lit(True)).alias("passed"))

    per_key = d1.groupBy("time_key").agg(
        F.count("*").alias("rows"),
        F.countDistinct("level").alias("levels"),
        F.count_if(F.col("level").isin(*KNOWN_LEVELS)).alias("known"),
        F.max("n").alias("max_n"),
    )
    fours = holds(per_key, (F.col("rows") == 4) & (F.col("levels") == 4) & (F.col("known") == 4))
    no_gap = holds(per_key, F.col("max_n") > 0)

    known = spark.createDataFrame([(lv,) for lv in KNOWN_LEVELS], "level STRING")
    sums = d1.groupBy("level").agg(F.sum("n").alias("s1"))
    totals = holds(
        known.join(sums, "level", "left").join(d3, "level", "left"),
        F.coalesce(F.col("s1"), F.lit(0)) == F.coalesce(F.col("n"), F.lit(0)),
    )
    d1_err = d1.where(F.col("level") == "ERROR").select("time_key", F.col("n").alias("e1"))
    errors = holds(
        d1_err.join(d2, "time_key", "left"),
        F.col("n_errors").isNotNull() & (F.col("n_errors") == F.col("e1")),
    )
    sides = d2.select(F.lit("ranking").alias("side"), F.col("n_errors").alias("v")).unionByName(
        d3.where(F.col("level") == "ERROR").select(F.lit("totals").alias("side"), F.col("n").alias("v"))
    )
    err_sum = sides.agg(
        (
            F.coalesce(F.sum(F.when(F.col("side") == "ranking", F.col("v"))), F.lit(0))
            == F.coalesce(F.sum(F.when(F.col("side") == "totals", F.col("v"))), F.lit(0))
        ).alias("passed")
    )
    checks = [
        ("fours", fours),
        ("totals", totals),
        ("errors", errors),
        ("no_gap_fill", no_gap),
        ("error_sum", err_sum),
    ]
    return reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("check"), "passed") for name, df in checks],
    )


def error_burst_seconds(spark: SparkSession, tables_dir: str, sigmas: float = 3.0) -> DataFrame:
    """Seconds of day whose ERROR counts stand out, found by repeated outlier trimming.

    Round r computes the mean and population standard deviation of the
    per-second ERROR counts not yet flagged, and flags every unflagged second
    above mean + ``sigmas`` standard deviations; rounds stop when one flags
    nothing. The per-second counts (at most one row per second of day) are
    written to the checkpoint folder once, and each round only adds a column.
    """
    counts = (
        error_ranking_source(spark, tables_dir)
        .withColumn("flag_round", F.lit(None).cast("long"))
        .checkpoint(eager=True)
    )
    round_no = 0
    while True:
        round_no += 1
        open_keys = counts.where(F.col("flag_round").isNull())
        stats = open_keys.agg(
            F.avg("n_errors").alias("m"), F.stddev_pop("n_errors").alias("s")
        ).first()
        if stats is None or stats["m"] is None:
            break
        threshold = float(stats["m"]) + sigmas * float(stats["s"] or 0.0)
        new_flag = F.col("flag_round").isNull() & (F.col("n_errors") > F.lit(threshold))
        flagged_now = counts.where(new_flag).count()
        if flagged_now == 0:
            break
        counts = counts.withColumn(
            "flag_round", F.when(new_flag, F.lit(round_no)).otherwise(F.col("flag_round"))
        ).checkpoint(eager=True)
    return counts.where(F.col("flag_round").isNotNull()).select(
        "time_key", "n_errors", F.col("flag_round").cast("long").alias("flag_round")
    )


def error_burst_seconds_by_day(spark: SparkSession, tables_dir: str, sigmas: int = 3) -> DataFrame:
    """Seconds whose ERROR counts stand out within their file day, found by repeated outlier trimming.

    Works as :func:`error_burst_seconds`, each day on its own until a round
    flags none of its seconds. Counts are compared with whole numbers only, so
    one exactly at the limit is never flagged.
    """
    lines = log_lines(spark, tables_dir, "file_path", "line")
    logs = parse_log_tokens(lines).select(date_in_path(F.col("file_path")).alias("log_date"), "time_key", "level")
    left = materialize(R.error_counts(logs, ["log_date", "time_key"]), "daily-error-counts")
    errors = F.col("n_errors").cast("decimal(38,0)")
    above = F.col("n") * errors - F.col("total")
    # n_errors > mean + sigmas * deviation, multiplied by the number of seconds and squared.
    stands_out = (above > 0) & (above * above > sigmas**2 * (F.col("n") * F.col("squares") - F.col("total") * F.col("total")))
    flagged, number = left.limit(0).withColumn("flag_round", F.lit(0).cast("long")), 0
    while True:
        number += 1
        days = left.groupBy(F.col("log_date").alias("day")).agg(
            F.count("*").cast("decimal(38,0)").alias("n"),
            F.sum(errors).cast("decimal(38,0)").alias("total"),
            F.sum(errors * errors).cast("decimal(38,0)").alias("squares"),
        )
        judged = left.join(days, F.col("log_date").eqNullSafe(F.col("day")))
        judged = materialize(judged.select("log_date", "time_key", "n_errors", stands_out.alias("out")), "judged-seconds")
        found = judged.where("out").drop("out")
        if found.isEmpty():
            return flagged
        flagged = flagged.union(found.withColumn("flag_round", F.lit(number).cast("long")))
        open_days = found.select(F.col("log_date").alias("day")).distinct()
        left = judged.where("NOT out").drop("out").join(open_days, F.col("log_date").eqNullSafe(F.col("day")), "left_semi")


def error_ranking_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second ERROR counts of the second report over all lines, unordered."""
    logs = parse_log_tokens(log_lines(spark, tables_dir, "line")).select("time_key", "level")
    return R.error_counts(logs, ["time_key"])


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the exact jobs above return.

PARSE_LOG_TOKENS_SQL = f"""
WITH {POSITIONAL_TOKENS_SQL}
SELECT file_path, line_no, time_key, level, msg_token,
       (level IS NULL OR (level IN {KNOWN_LEVELS_SQL} AND msg_token IS NULL)) AS is_malformed
FROM pos"""

PATTERN_MATCHING_LINES_SQL = """
SELECT file_path, line_no, line FROM log_lines WHERE regexp_matches(line, '(.*?)')"""

LEVEL_DISTRIBUTION_BY_DAY_SQL = f"""
WITH {POSITIONAL_TOKENS_SQL},
dated AS (SELECT try_strptime(date_text, '%Y-%m-%d')::DATE AS log_date, time_key, level FROM pos)
{unpivot_levels_sql("log_date, time_key", "dated")}"""

ERROR_COUNTS_BY_DAY_SQL = f"""
WITH {POSITIONAL_TOKENS_SQL},
counts AS (
  SELECT try_strptime(date_text, '%Y-%m-%d')::DATE AS log_date, time_key,
         count(*) FILTER (WHERE level = 'ERROR') AS n_errors
  FROM pos WHERE level IS NOT NULL GROUP BY ALL)
SELECT log_date, time_key, n_errors,
       row_number() OVER (PARTITION BY log_date ORDER BY n_errors DESC, time_key) AS rank_no
FROM counts"""

LEVEL_DISTRIBUTION_BY_HOST_SQL = f"""
WITH {POSITIONAL_TOKENS_SQL},
hosted AS (SELECT f.host, p.time_key, p.level FROM pos p LEFT JOIN log_files f USING (file_path))
{unpivot_levels_sql("host, time_key", "hosted")}"""

HOST_DAILY_ERRORS_SQL = f"""
WITH {POSITIONAL_TOKENS_SQL},
distinct_lines AS (SELECT DISTINCT file_path, line_no, date_text, level FROM pos),
per AS (
  SELECT f.host, try_strptime(d.date_text, '%Y-%m-%d')::DATE AS log_date,
         count(*) AS n_lines, count(*) FILTER (WHERE d.level = 'ERROR') AS n_errors
  FROM distinct_lines d LEFT JOIN log_files f USING (file_path) GROUP BY ALL)
SELECT host, log_date, n_lines, n_errors,
       row_number() OVER (PARTITION BY log_date ORDER BY n_errors DESC, host ASC NULLS LAST) AS rank_no
FROM per"""

UNKNOWN_LEVEL_TOKENS_SQL = f"""
WITH {POSITIONAL_TOKENS_SQL}
SELECT level, count(*) AS n_lines, count(DISTINCT file_path) AS n_files
FROM pos WHERE level IS NOT NULL AND level NOT IN {KNOWN_LEVELS_SQL} GROUP BY level"""

APPROX_BUSIEST_SECONDS_SQL = f"""
WITH {POSITIONAL_TOKENS_SQL},
counts AS (SELECT time_key, count(*) AS n FROM pos WHERE level IS NOT NULL GROUP BY time_key)
SELECT time_key, n, row_number() OVER (ORDER BY n DESC, time_key) AS rank_no
FROM counts QUALIFY rank_no <= 20"""

DEDUP_LOG_LINES_SQL = """
SELECT DISTINCT file_path, line_no, line FROM log_lines"""

REPORT_CONSISTENCY_CHECK_SQL = """
SELECT * FROM (VALUES ('fours', true), ('totals', true), ('errors', true),
                      ('no_gap_fill', true), ('error_sum', true)) AS c("check", passed)"""

MALFORMED_LINE_SUMMARY_SQL = f"""
WITH {layout_parse_sql(DISTINCT_LINES_SQL)},
tokd AS (SELECT file_path, is_malformed, string_split(rtrim(line, ' '), ' ') AS t FROM parsed),
flags AS (
  SELECT file_path, is_malformed,
         len(t) < 3 AS few,
         len(t) >= 3 AND t[3] NOT IN {KNOWN_LEVELS_SQL} AS unknown,
         len(t) >= 3 AND t[3] IN {KNOWN_LEVELS_SQL}
           AND (CASE WHEN t[3] IN ('INFO', 'WARN') THEN t[7] ELSE t[6] END) IS NULL AS no_message
  FROM tokd)
SELECT file_path, count(*) AS n_lines,
       count(*) FILTER (WHERE few) AS n_few_tokens,
       count(*) FILTER (WHERE unknown) AS n_unknown_level,
       count(*) FILTER (WHERE no_message) AS n_no_message,
       count(*) FILTER (WHERE is_malformed) AS n_layout_malformed
FROM flags GROUP BY file_path"""
