"""Alerts on made-up errors, against a plain version that remembers every event."""

from __future__ import annotations

import datetime as dt
import random

from logsift.streaming.alerts import raised_alerts, run_error_alerts
from logsift.streaming.records import RECORD_SCHEMA

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def _plain(events: list[tuple], threshold: int) -> list[int]:
    """Ids of the events that raise an alert."""
    times: dict = {}
    last: dict = {}
    found = []
    for event_id, ts, received, host, _, level, *_ in sorted(set(events), key=lambda e: (e[2], e[0])):
        if level != "ERROR" or received - ts > DAY:
            continue
        earlier = times.setdefault(host, [])
        starts = [t for t in [*earlier, ts] if ts - HOUR <= t <= ts]
        piled = any(sum(s <= t <= s + HOUR for t in earlier) >= threshold - 1 for s in starts)
        if piled and (host not in last or received > last[host] + HOUR):
            last[host] = received
            found.append(event_id)
        earlier.append(ts)
    return sorted(found)


def _events() -> list[tuple]:
    draw, start, rows = random.Random(3), dt.datetime(2024, 3, 1), []
    at = start
    for event_id in range(1500):
        at += draw.choice([0, 1, 20, 30]) * dt.timedelta(minutes=1)
        delay = draw.choice([0, 0, 1, 60, 61, 600, 1440, 1441]) * dt.timedelta(minutes=1)
        host = draw.choice(["busy", "busy", "busy", "calm", "b"])
        rows.append((event_id, at - delay, at, host, "t", draw.choice(["ERROR", "ERROR", "INFO", None]), None, f"m{event_id}"))
    return rows + rows[5:50]


def test_alerts_do_not_depend_on_batches(spark, scratch):
    events = _events()
    for threshold, cuts in ((3, [0, len(events)]), (3, [0, 7, 8, 900, len(events)]), (1, [0, len(events)]), (5, [0, 400, len(events)])):
        base = f"{scratch}/{threshold}-{len(cuts)}"
        for first, end in zip(cuts, cuts[1:]):
            spark.createDataFrame(events[first:end], RECORD_SCHEMA).write.parquet(f"{base}/landing/{first}")
            for _ in range(2):
                run_error_alerts(spark, f"{base}/landing", f"{base}/alerts", f"{base}/state", threshold=threshold)
        found = raised_alerts(spark, f"{base}/alerts").collect()
        assert sorted(row.event_id for row in found) == _plain(events, threshold)
        assert found and all((row.ts, row.alerted_at, row.message) == (*events[row.event_id][1:3], f"m{row.event_id}") for row in found)
