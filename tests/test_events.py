"""Event jobs on made-up logs: one file and one host with most lines, and errors exactly at the limits."""

from __future__ import annotations

import random
from functools import partial

import pytest

from logsift.operators.ordering import max_before, total_before
from logsift.plans import events
from tests.helpers import assert_same_rows, duckdb_over


@pytest.mark.parametrize(
    "query, sql",
    [
        (events.log_event_table, events.LOG_EVENT_TABLE_SQL),
        (events.stack_trace_groups, events.STACK_TRACE_GROUPS_SQL),
        (events.file_gap_report, events.FILE_GAP_REPORT_SQL),
        (events.error_incidents, events.ERROR_INCIDENTS_SQL),
        (events.error_cascades, events.ERROR_CASCADES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_busy_file_and_host(spark, busy_tables, monkeypatch, query, sql):
    monkeypatch.setattr(events, "max_before", partial(max_before, block=100))
    found = query(spark, busy_tables).collect()
    assert found
    assert_same_rows(found, duckdb_over(busy_tables).execute(sql).fetchall())


def test_every_line_is_in_an_event_or_in_quarantine(spark, busy_tables, scratch):
    events.write_log_events(spark, busy_tables, f"{scratch}/events", f"{scratch}/rest")
    messages = [row.message.split("\n") for row in spark.read.parquet(f"{scratch}/events").collect()]
    rest = spark.read.parquet(f"{scratch}/rest").count()
    distinct = spark.read.parquet(f"{busy_tables}/log_lines.parquet").distinct().count()
    assert sum(map(len, messages)) + rest == distinct and rest > 0


def test_positions_and_totals_within_groups(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["a", "a", "a", "b", None]), draw.random(), draw.randrange(9)) for _ in range(3000)]
    table = spark.createDataFrame(rows, "g string, at double, n int").repartition(4)
    found = {(r.g, r.at): r.before for r in total_before(table, ["at"], "n", "before", ["g"]).collect()}
    sums: dict = {}
    for g, at, n in sorted(rows, key=lambda row: row[1]):
        assert found[g, at] == sums.get(g, 0)
        sums[g] = sums.get(g, 0) + n
    places = total_before(table, ["at"], events.F.lit(1), "place").orderBy("at").collect()
    assert [row.place for row in places] == list(range(3000))
