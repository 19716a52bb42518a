"""The report jobs from a folder of text logs to report files, read back."""

from __future__ import annotations

import glob
import os

import pytest

from logsift.plans import jobs
from logsift.plans.archive import (
    append_lines_to_archive,
    append_records_to_archive,
    retained_archive_level_distribution,
)
from logsift.sources.text import scan_log_lines

# Made-up log lines for the test, split over two files of one folder.
FILE_A = [
    "10:00:00.001 [main] INFO  app.A - abc",
    "10:00:04.000 [main] ERROR app.A - e1",
    "",
    "10:00:05.000 [pool 1] ERROR app.A - shifted",
]
FILE_B = [
    "10:00:04.100 [main] ERROR app.A - a - b",
    "10:00:01.500 [main] DEBUG app.A - ae0B5fcg3Z9w",
    "10:00:03.000 [main] TRACE app.A - hidden",
]


@pytest.fixture()
def log_folder(scratch):
    folder = os.path.join(scratch, "logs", "host-1")
    os.makedirs(folder)
    for name, lines in (("app.2024-01-01.log", FILE_A), ("app.2024-01-02.log", FILE_B)):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    return os.path.join(scratch, "logs")


def read_lines(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            out.extend(f.read().splitlines())
    return out


def test_scan_reads_every_line(spark, log_folder):
    assert scan_log_lines(spark, log_folder).count() == len(FILE_A) + len(FILE_B)


def test_level_distribution_job_writes_sorted_report(spark, log_folder, scratch):
    out = os.path.join(scratch, "levels")
    jobs.run_level_distribution_job(spark, log_folder, out)
    got = read_lines(out)
    assert got[:4] == ["10:00:00 DEBUG\t0", "10:00:00 ERROR\t0", "10:00:00 INFO\t1", "10:00:00 WARN\t0"]
    assert "10:00:04 ERROR\t2" in got
    assert len(got) == 12
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    with pytest.raises(FileExistsError):
        jobs.run_level_distribution_job(spark, log_folder, out)


def test_error_ranking_job_counts_across_files(spark, log_folder, scratch):
    out = os.path.join(scratch, "errors")
    jobs.run_error_ranking_job(spark, log_folder, out)
    assert read_lines(out) == [
        "10:00:04\t2", "10:00:00\t0", "10:00:01\t0", "10:00:03\t0", "10:00:05\t0",
    ]


def test_totals_and_longest_jobs(spark, log_folder, scratch):
    jobs.run_level_totals_job(spark, log_folder, os.path.join(scratch, "totals"))
    assert read_lines(os.path.join(scratch, "totals")) == [
        "1]\t1", "DEBUG\t1", "ERROR\t2", "INFO\t1", "TRACE\t1",
    ]
    jobs.run_longest_message_job(spark, log_folder, os.path.join(scratch, "longest"))
    assert read_lines(os.path.join(scratch, "longest")) == ["DEBUG\t12", "ERROR\t2", "INFO\t3"]
    jobs.run_longest_message_csv_job(spark, log_folder, os.path.join(scratch, "csv"), "e1|abc")
    assert read_lines(os.path.join(scratch, "csv")) == ["ERROR,2", "INFO,3"]


def test_failed_run_leaves_no_output(spark, log_folder, scratch):
    out = os.path.join(scratch, "broken")
    with pytest.raises(Exception):
        jobs.run_level_distribution_job(spark, log_folder, out, pattern="([a-c")
    assert not os.path.exists(out)
    jobs.run_level_distribution_job(spark, log_folder, out)
    assert len(read_lines(out)) == 12


def test_command_line(spark, log_folder, scratch):
    assert jobs.main(["levels", log_folder, os.path.join(scratch, "cli"), "ERROR"]) == 0
    assert read_lines(os.path.join(scratch, "cli"))[0] == "10:00:04 DEBUG\t0"
    assert jobs.main(["nope"]) == 2


def test_retained_archive_reads_only_kept_days(spark, scratch):
    rows = [
        ("/l/app.2023-12-31.log", "10:00:00.000 [main] INFO  app.A - old"),
        ("/l/app.2024-01-01.log", "09:00:00.000 [main] INFO  app.A - oldest kept"),
        ("/l/app.2024-04-10.log", "11:00:00.000 [main] WARN  app.A - kept"),
        ("/l/app.2024-04-11.log", "12:00:00.000 [main] ERROR app.A - future"),
    ]
    archive = os.path.join(scratch, "archive")
    append_lines_to_archive(spark.createDataFrame(rows, "file_path STRING, line STRING"), archive)
    report = retained_archive_level_distribution(spark, archive, "2024-04-10", days=100)
    assert {r.time_key for r in report.collect()} == {"09:00:00", "11:00:00"}
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_records_archive_round_trip(spark, scratch):
    import datetime as dt

    # Made-up events for the test; the second is a re-sent copy of the first.
    rows = [
        (1, dt.datetime(2024, 1, 1, 23, 59, 59, 999999), "main", "INFO", "app.A", "last of day"),
        (1, dt.datetime(2024, 1, 1, 23, 59, 59, 999999), "main", "INFO", "app.A", "last of day"),
        (2, dt.datetime(2024, 1, 2, 0, 0, 0, 1000), "main", "ERROR", "app.B", "first of day"),
    ]
    records = spark.createDataFrame(
        rows, "event_id BIGINT, ts TIMESTAMP_NTZ, thread STRING, level STRING, logger STRING, message STRING"
    )
    archive = os.path.join(scratch, "events")
    append_records_to_archive(records, archive)
    got = sorted((str(r.log_date), r.value) for r in spark.read.text(archive).collect())
    assert got == [
        ("2024-01-01", "23:59:59.999 [main] INFO  app.A - last of day"),
        ("2024-01-02", "00:00:00.001 [main] ERROR app.B - first of day"),
    ]


def test_table_writers(spark, small_tables, scratch):
    from logsift.plans import layout as LP
    from logsift.plans import lines as LN
    from logsift.plans import records as RC

    LN.write_dedup_log_lines(spark, small_tables, os.path.join(scratch, "lines"))
    assert spark.read.parquet(os.path.join(scratch, "lines")).count() == LN.dedup_log_lines(spark, small_tables).count()
    RC.write_dedup_log_records(spark, small_tables, os.path.join(scratch, "events"))
    assert spark.read.parquet(os.path.join(scratch, "events")).count() == RC.dedup_log_records(spark, small_tables).count()
    table, quarantine = LP.write_parsed_with_quarantine(
        spark, small_tables, os.path.join(scratch, "parsed"), os.path.join(scratch, "quarantine")
    )
    parsed = spark.read.parquet(table)
    assert parsed.count() == LP.parse_log_layout_table(spark, small_tables).count()
    bad = spark.read.parquet(quarantine)
    assert bad.columns == ["file_path", "line_no", "log_date"]
    assert bad.count() == parsed.where("is_malformed").count() > 0
    with pytest.raises(FileExistsError):
        LN.write_dedup_log_lines(spark, small_tables, os.path.join(scratch, "lines"))


def test_streaming_command_line(spark, small_tables, scratch):
    from logsift.streaming import cli

    landing = os.path.join(scratch, "landing")
    spark.read.parquet(os.path.join(small_tables, "log_records.parquet")).write.parquet(
        os.path.join(landing, "delivery-0")
    )
    out, checkpoint = os.path.join(scratch, "events"), os.path.join(scratch, "checkpoint")
    args = ["record-dedup", "--landing", landing, "--out", out, "--checkpoint", checkpoint]
    assert cli.main(args) == 0
    assert cli.main(args) == 0
    events = spark.read.parquet(out)
    assert events.count() == events.select("event_id").distinct().count() > 0


def test_streaming_aggregate_command_line(spark, small_tables, scratch):
    from logsift.plans import records as RC
    from logsift.streaming import cli
    from logsift.streaming import records as RS
    from tests.helpers import assert_same_rows

    landing = os.path.join(scratch, "landing")
    spark.read.parquet(os.path.join(small_tables, "log_records.parquet")).write.parquet(
        os.path.join(landing, "delivery-0")
    )
    out = os.path.join(scratch, "updates")
    args = ["level-distribution", "--landing", landing, "--out", out, "--checkpoint", os.path.join(scratch, "c")]
    assert cli.main(args) == 0
    assert_same_rows(
        RS.level_distribution_result(spark, out).collect(),
        RC.records_level_distribution(spark, small_tables).collect(),
    )


def test_scan_accepts_windows_line_ends(spark, scratch):
    # Made-up lines written with CRLF line ends.
    path = os.path.join(scratch, "crlf.log")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("10:00:00.001 [main] INFO  app.A - abc\r\n10:00:00.002 [main] WARN  app.A - xyz\r\n")
    assert [r.line for r in scan_log_lines(spark, path).collect()] == [
        "10:00:00.001 [main] INFO  app.A - abc",
        "10:00:00.002 [main] WARN  app.A - xyz",
    ]


def test_late_and_unlisted_deliveries_are_kept(spark, scratch):
    """Made-up deliveries: an unlisted file lands first, an event hours late, and both come twice."""
    import datetime as dt

    from logsift.streaming import files, records

    manifest = spark.createDataFrame(
        [("/l/b.2024-01-01.log", None, dt.datetime(2024, 1, 2))],
        "file_path STRING, layout_pattern STRING, modified_at TIMESTAMP_NTZ",
    )
    for path in ("/l/a.2024-05-01.log", "/l/b.2024-01-01.log", "/l/a.2024-05-01.log"):
        rows = [(path, n, "10:00:00.000 [main] INFO  app.A - text") for n in (1, 2, 3)]
        spark.createDataFrame(rows, files.LINE_SCHEMA).write.mode("append").parquet(f"{scratch}/lines")
        files.run_incremental_ingest(
            spark, f"{scratch}/lines", manifest, f"{scratch}/table", f"{scratch}/bad", f"{scratch}/state"
        )
    assert spark.read.parquet(f"{scratch}/table").count() == 6

    for event, hour in ((1, 12), (2, 8), (1, 12)):
        at = dt.datetime(2024, 1, 1, hour)
        row = (event, at, at, "h", "t", "INFO", "l", "m")
        spark.createDataFrame([row], records.RECORD_SCHEMA).write.mode("append").parquet(f"{scratch}/events")
        records.run_record_dedup(spark, f"{scratch}/events", f"{scratch}/out", f"{scratch}/events-state")
    assert spark.read.parquet(f"{scratch}/out").count() == 2


def test_rendered_times_ignore_the_session_zone(spark):
    """02:30 does not exist on that day in New York."""
    import datetime as dt

    from logsift.functions.render import time_text

    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 5, 120000),)], "ts TIMESTAMP_NTZ")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(time_text(df.ts, "full").alias("full"), time_text(df.ts, "compact").alias("compact")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.full, row.compact) == ("02:30:05.120", "0230:5:5.120")


def test_command_line_sets_bucket_width_and_order(spark, log_folder, scratch):
    out = os.path.join(scratch, "ranked")
    assert jobs.main(["errors", log_folder, out, "--seconds", "2", "--ascending"]) == 0
    assert read_lines(out) == ["10:00:00\t0", "10:00:02\t0", "10:00:04\t2"]
    out = os.path.join(scratch, "wide")
    jobs.main(["levels", log_folder, out, "--seconds", "60"])
    assert read_lines(out) == ["10:00:00 DEBUG\t1", "10:00:00 ERROR\t2", "10:00:00 INFO\t1", "10:00:00 WARN\t0"]
    with pytest.raises(SystemExit):
        jobs.main(["totals", log_folder, out, "--ascending"])
