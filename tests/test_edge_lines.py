"""The report operators on a dozen hand-written lines covering the odd cases.

The lines are made up for the test: both message positions, a truncated
millisecond part, a near-miss of the planted pattern, an unknown level, two
errors in one second (split over two files), a thread name with a space, a
match outside the message, a line with no logger, an empty line and a stack
frame.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logsift.operators import reports as R
from logsift.operators.parsing import parse_log_layout, parse_log_tokens
from logsift.plans import reports as P

PLANTED = "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"

LINES = [
    "10:00:00.001 [main] INFO  app.A - abc",
    "10:00:00.999 [main] ERROR app.A - xae0B5fcg3Z9wbf1y",
    "10:00:01.000 [main] WARN  app.A - two wordsarelonger",
    "10:00:01.500 [main] DEBUG app.A - ae0B5fcg3Z9w",
    "10:00:03.000 [main] TRACE app.A - hidden",
    "10:00:04.000 [main] ERROR app.A - e1",
    "10:00:04.100 [main] ERROR app.A - a - b",
    "10:00:05.000 [pool 1] ERROR app.A - shifted",
    "10:00:06.000 [main] INFO  ae0B5fcg3Z9wbf1 - hi",
    "10:00:07.000 [main] INFO  - nologger",
    "",
    "\tat app.A.run(A.java:1)",
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(f"/logs/h{i % 2}/app.2024-01-0{1 + i % 2}.log", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_path STRING, line_no BIGINT, line STRING")


def _nonzero(df):
    return sorted((r.time_key[-2:], r.level, r.n) for r in df.collect() if r.n)


def test_positional_fields(lines):
    rows = {r.line_no: r for r in parse_log_tokens(lines).collect()}
    assert rows[1].time_key == "10:00:00" and rows[1].msg_token == "abc"
    assert rows[2].msg_token == "xae0B5fcg3Z9wbf1y"
    assert rows[7].msg_token == "a"
    assert rows[8].level == "1]" and rows[8].msg_token is None and not rows[8].is_malformed
    assert rows[10].level == "INFO" and rows[10].msg_token is None and rows[10].is_malformed
    for n in (11, 12):
        assert rows[n].level is None and rows[n].time_key is None and rows[n].is_malformed


def test_strict_mode_fails_on_malformed_line(lines):
    with pytest.raises(Exception, match="malformed log line"):
        parse_log_tokens(lines, strict=True).select("level").collect()


def test_level_distribution(lines):
    everything = P.level_distribution_from_lines(lines)
    assert everything.count() == 20
    assert _nonzero(everything) == [
        ("00", "ERROR", 1), ("00", "INFO", 1), ("01", "DEBUG", 1), ("01", "WARN", 1),
        ("04", "ERROR", 2), ("06", "INFO", 1), ("07", "INFO", 1),
    ]
    planted = P.level_distribution_from_lines(lines, PLANTED)
    assert planted.count() == 8
    assert _nonzero(planted) == [("00", "ERROR", 1), ("06", "INFO", 1)]


def test_error_ranking_order(lines):
    got = [(r.time_key[-2:], r.n_errors) for r in P.error_ranking_from_lines(lines).collect()]
    assert got == [("04", 2), ("00", 1), ("01", 0), ("03", 0), ("05", 0), ("06", 0), ("07", 0)]
    planted = [(r.time_key[-2:], r.n_errors) for r in P.error_ranking_from_lines(lines, PLANTED).collect()]
    assert planted == [("00", 1), ("06", 0)]
    ascending = [r.n_errors for r in P.error_ranking_from_lines(lines, ascending=True).collect()]
    assert ascending == sorted(ascending)


def test_level_totals(lines):
    got = {r.level: r.n for r in P.level_totals_from_lines(lines).collect()}
    assert got == {"1]": 1, "DEBUG": 1, "ERROR": 3, "INFO": 3, "TRACE": 1, "WARN": 1}


def test_longest_message(lines):
    got = {r.level: r.max_len for r in P.longest_message_from_lines(lines).collect()}
    assert got == {"DEBUG": 12, "ERROR": 17, "INFO": 3, "WARN": 3}
    planted = {r.level: r.max_len for r in P.longest_message_from_lines(lines, PLANTED).collect()}
    assert planted == {"ERROR": 17, "INFO": 2}


def test_empty_input_gives_empty_reports(spark):
    empty = spark.createDataFrame([], "line STRING")
    assert P.level_distribution_from_lines(empty).count() == 0
    assert P.error_ranking_from_lines(empty).count() == 0
    assert P.level_totals_from_lines(empty).count() == 0
    assert P.longest_message_from_lines(empty).count() == 0


def test_layout_parse_reads_spaced_thread(lines):
    rows = {r.line_no: r for r in parse_log_layout(lines).collect()}
    assert rows[8].thread == "pool 1" and rows[8].level == "ERROR" and rows[8].layout == "full"
    assert rows[7].message == "a - b" and rows[7].msg_token == "a"
    assert rows[10].layout == "short" and rows[10].logger is None and rows[10].message == "nologger"
    assert rows[11].is_malformed and rows[11].level is None
    assert rows[1].log_date.isoformat() == "2024-01-01"


def test_layouts_and_times(spark):
    rows = [
        ("/l/app.2024-01-01.log", 1, "1823:5:5.123 [main] INFO  - compact line"),
        ("/l/app.2024-01-01.log", 2, "1823:5:6.123 [main] INFO  - seconds differ"),
        ("/l/app.2024-01-01.log", 3, "25:00:00.000 [main] INFO  app.A - impossible hour"),
        ("/l/app.2024-01-01.log", 4, "10:00:00.000 [a] b] WARN  app.A - thread with bracket"),
        ("/l/app.2024-01-01.log", 5, "10:00:00.000 [main] WARN  app.A - "),
    ]
    df = spark.createDataFrame(rows, "file_path STRING, line_no BIGINT, line STRING")
    compact = {r.line_no: r for r in parse_log_layout(df, layout="compact").collect()}
    assert compact[1].time_key == "18:23:05" and not compact[1].is_malformed
    assert compact[2].is_malformed
    full = {r.line_no: r for r in parse_log_layout(df, layout="full").collect()}
    assert full[3].is_malformed
    assert full[4].is_malformed  # the thread ends at the first "] "
    assert full[5].message == "" and not full[5].is_malformed


def test_buckets(spark):
    df = spark.createDataFrame(
        [("00:00:09",), ("23:59:59",), ("10:00:00",), ("junk",)], "time_key STRING"
    )
    got = [r.bucket_start for r in R.bucket_time(df, 7).collect()]
    assert got == ["00:00:07", "23:59:54", "09:59:54", None]
    assert [r.bucket_start for r in R.bucket_time(df, 1).collect()][:3] == ["00:00:09", "23:59:59", "10:00:00"]
    with pytest.raises(ValueError):
        R.bucket_time(df, 0)
    assert df.select(F.lit(1)).count() == 4


def test_separator_character_in_a_field(spark):
    # Made-up line whose thread holds the control character the fast split uses.
    line = "10:00:00.000 [a\u0001b] WARN  app.A - msg \u0001 tail"
    df = spark.createDataFrame([("/l/app.2024-01-01.log", 1, line)], "file_path STRING, line_no BIGINT, line STRING")
    row = parse_log_layout(df, layout="full").first()
    assert (row.thread, row.level, row.logger, row.message) == ("a\u0001b", "WARN", "app.A", "msg \u0001 tail")


def test_strict_layout_parse(spark):
    good = spark.createDataFrame([("10:00:00.000 [main] INFO  app.A - ok",)], "line STRING")
    assert parse_log_layout(good, layout="full", strict=True).first().message == "ok"
    bad = spark.createDataFrame([("not a log line",)], "line STRING")
    with pytest.raises(Exception, match="does not fit its layout"):
        parse_log_layout(bad, layout="full", strict=True).select("is_malformed").collect()


def test_operator_keywords(lines):
    logs = parse_log_tokens(lines)
    planted = R.level_distribution(logs, pattern=PLANTED)
    assert _nonzero(planted) == [("00", "ERROR", 1), ("06", "INFO", 1)]
    hourly = R.error_counts(logs, seconds=3600).collect()
    assert [(r.time_key, r.n_errors) for r in hourly] == [("10:00:00", 3)]


def test_threads_of_many_brackets_in_every_layout(spark):
    thread = "]x" * 100_000
    heads = {"full": "10:00:00.001", "short": "10:00:00.001", "compact": "1000:0:0.001"}
    for name, time_text in heads.items():
        logger = " app.A" if name == "full" else ""
        lines = [(f"{time_text} [{thread}] INFO {logger} - a ] b",), (f"{time_text} [{thread}",)]
        good, bad = parse_log_layout(spark.createDataFrame(lines, "line string"), layout=name).collect()
        assert (good.thread, good.level, good.message, bad.is_malformed) == (thread, "INFO", "a ] b", True)


def test_lines_stay_where_they_are_when_only_fields_are_used(spark):
    """With broadcasts off, the join with the manifest carries fields, not whole lines."""
    lines = spark.createDataFrame([("/a/app.2024-01-01.log", 1, "10:00:00.001 [t] INFO  - x")], "file_path string, line_no bigint, line string")
    manifest = spark.createDataFrame([("/a/app.2024-01-01.log", "%d [%thread] %-5level - %msg%n")], "file_path string, layout_pattern string")
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counted = parse_log_layout(lines, manifest).where("NOT is_malformed").groupBy("thread", "level").count()
        plan = counted._jdf.queryExecution().optimizedPlan().toString()
        below = plan[plan.index("Join") :]
        assert counted.collect() == [("t", "INFO", 1)]
        projected = next(text for text in below.splitlines() if "Project" in text)
        assert "fits_short" in projected and "line#" not in projected.split("AS")[-1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
