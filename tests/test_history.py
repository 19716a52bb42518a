"""Jobs over time on made-up logs with odd hours, late files and a busy host."""

from __future__ import annotations

import datetime as dt

import pytest

from logsift.plans import history
from tests.helpers import assert_same_rows, duckdb_over

LAYOUT = "%d{HH:mm:ss.SSS} [%thread] %-5level %logger{36} - %msg%n"


def _write(spark, folder: str, files: list, lines: list) -> str:
    """Tables of made-up files ``(path, host, modified_at)`` and lines ``(path, line_no, line)``."""
    manifest = spark.createDataFrame(
        [(path, host, LAYOUT, 0, at) for path, host, at in files],
        "file_path string, host string, layout_pattern string, size_bytes bigint, modified_at timestamp_ntz",
    )
    manifest.write.parquet(f"{folder}/log_files.parquet")
    spark.createDataFrame(lines, "file_path string, line_no bigint, line string").write.parquet(f"{folder}/log_lines.parquet")
    return folder


def test_incident_timelines_of_a_busy_host(spark, busy_tables):
    found = history.incident_timelines(spark, busy_tables).collect()
    assert_same_rows(found, duckdb_over(busy_tables).execute(history.INCIDENT_TIMELINES_SQL).fetchall())
    assert len({(row.file_path, row.line_no) for row in found}) == len(found) > 1000
    with pytest.raises(ValueError):
        history.incident_timelines(spark, busy_tables, before=601)


def test_latency_percentiles_occur_and_skip_what_is_no_number(spark, scratch):
    path = "/logs/a.2024-01-01.log"
    texts = [f"completed in {ms} ms" for ms in [*range(1, 101), 7, 7]]
    texts += ["completed in 99999999999999999999 ms", "completed in x ms", "completed in 5 ms, completed in 900 ms"]
    lines = [(path, i, f"10:00:00.{i:03} [t] INFO  a.B - {text}") for i, text in enumerate(texts, 1)]
    lines += [(path, 500, "\tat x completed in 1 ms"), (path, 501, "11:00:00.000 [t] INFO  a.B - late"), (path, 502, "Caused by: completed in 44 ms")]
    tables = _write(spark, scratch, [(path, None, dt.datetime(2024, 1, 2))], lines)
    found = {row.hour_start.hour: tuple(row)[2:] for row in history.request_latency_by_hour(spark, tables).collect()}
    assert found == {10: (103, 49, 95, 99, 100), 11: (1, 44, 44, 44, 44)}


def test_versions_are_added_once_and_never_changed(spark, scratch):
    day = "2024-01-01"
    one, two, late, empty = (f"/logs/{name}.{day}.log" for name in ("one", "two", "late", "empty"))
    files = [
        (one, "a", dt.datetime(2024, 1, 2, 1, 0)),
        (two, "b", dt.datetime(2024, 1, 2, 1, 0, 0, 1)),
        (late, "c", dt.datetime(2024, 1, 9, 12)),
        (empty, "c", dt.datetime(2024, 1, 5, 12)),
    ]
    text = "10:00:00.000 [t] ERROR a.B - x"
    lines = [(one, 1, text), (one, 1, text), (one, 2, text), (two, 1, text), (late, 1, text), ("/logs/lost.2024-01-01.log", 1, text)]
    tables, store = _write(spark, scratch, files, lines), f"{scratch}/totals"

    def versions(until: dt.date) -> list:
        for _ in range(2):
            history.publish_level_totals(spark, tables, store, until)
        rows = history.published_totals(spark, store).where("level = 'ERROR'").orderBy("version_no").collect()
        return [(row.run_at.day, row.version_no, row.n) for row in rows]

    assert versions(dt.date(2024, 1, 1)) == []
    assert versions(dt.date(2024, 1, 2)) == [(2, 1, 2)]
    assert versions(dt.date(2024, 1, 7)) == [(2, 1, 2), (3, 2, 3), (6, 3, 3)]
    assert versions(dt.date(2024, 1, 4)) == versions(dt.date(2024, 1, 7))
    assert versions(dt.date(2024, 1, 10)) == [(2, 1, 2), (3, 2, 3), (6, 3, 3), (10, 4, 4)]
    assert_same_rows(history.published_totals(spark, store).collect(), history.report_revisions(spark, tables).collect())


def test_a_flood_of_one_message_is_unusual_and_other_hours_are_not(spark, scratch):
    path, lines = "/logs/a.2024-01-01.log", []
    for hour in range(24):
        for i in range(120):
            text = "INFO  a.B - request 1 done" if i % 3 else "WARN  a.B - slow 2"
            if hour == 17 and i >= 80:
                text = "ERROR a.B - disk 3 is full"
            lines.append((path, len(lines) + 1, f"{hour:02}:{i // 60:02}:{i % 60:02}.000 [t] {text}"))
    tables = _write(spark, scratch, [(path, "a", dt.datetime(2024, 1, 2))], lines)
    (row,) = history.unusual_host_hours(spark, tables).collect()
    assert (row.hour_start.hour, row.level, row.template, row.n_of_kind) == (17, "ERROR", "disk # is full", 40)
