"""Queries without a SQL statement, checked against brute-force versions or their bounds."""

from __future__ import annotations

import math
import os
import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logsift.operators.ordering import max_before
from logsift.plans import layout, lines, records
from logsift.plans.layout import ALL_LINES_SQL, layout_parse_sql
from logsift.plans.reports import POSITIONAL_TOKENS_SQL
from tests.helpers import duckdb_over

KNOWN = ("DEBUG", "ERROR", "INFO", "WARN")


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_max_before_matches_running_max(spark):
    rng = random.Random(5)
    rows = [(f"f{g}", i, rng.choice([None, rng.randint(0, 100)])) for g in range(3) for i in range(1, 60)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g STRING, n BIGINT, v BIGINT")
    got = {(r.g, r.n): r.m for r in max_before(df, "g", "n", "v", out="m", block=7).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "n", "v"]).sort_values(["g", "n"])
    for g, part in pdf.groupby("g"):
        best = None
        for n, v in zip(part.n, part.v):
            assert got[(g, n)] == best
            if v is not None and not pd.isna(v):
                best = int(v) if best is None else max(best, int(v))


def test_daily_error_bursts_match_exact_trimming(spark, tables, scratch):
    """Also one second in ten with one error, which lies exactly at the limit."""
    text = "10:00:0{}.000 [t] {} a - b"
    rows = [("/x.2024-01-01.log", i, text.format(i, "ERROR" if i == 3 else "DEBUG")) for i in range(10)]
    limit = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    limit.write.parquet(f"{scratch}/log_lines.parquet")
    assert lines.error_burst_seconds_by_day(spark, scratch).collect() == []
    days: dict = {}
    for row in lines.error_counts_by_day(spark, tables).collect():
        days.setdefault(row.log_date, {})[row.time_key] = row.n_errors
    expected = set()
    for day, left in days.items():
        for number in range(1, 100):
            n, total, squares = len(left), sum(left.values()), sum(c * c for c in left.values())
            out = {k: c for k, c in left.items() if n * c > total and (n * c - total) ** 2 > 9 * (n * squares - total**2)}
            expected |= {(day, key, count, number) for key, count in out.items()}
            left = {k: c for k, c in left.items() if k not in out}
            if not out:
                break
    found = lines.error_burst_seconds_by_day(spark, tables).collect()
    assert expected and len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_error_bursts_match_repeated_trimming(spark, tables):
    con = duckdb_over(tables)
    counts = con.execute(
        f"WITH {POSITIONAL_TOKENS_SQL} SELECT time_key, count(*) FILTER (WHERE level = 'ERROR') AS c "
        "FROM pos WHERE level IS NOT NULL GROUP BY time_key"
    ).df()
    flagged, round_no = {}, 0
    while True:
        round_no += 1
        rest = counts[~counts.time_key.isin(flagged)]
        if rest.empty:
            break
        m, s = rest.c.mean(), rest.c.std(ddof=0)
        new = rest[rest.c > m + 3 * s]
        if new.empty:
            break
        flagged.update({k: round_no for k in new.time_key})
    got = {r.time_key: (r.n_errors, r.flag_round) for r in lines.error_burst_seconds(spark, tables).collect()}
    expected = {k: (int(counts.set_index("time_key").c[k]), r) for k, r in flagged.items()}
    assert got == expected


def _java_like(pattern: str):
    try:
        return re.compile(pattern)
    except re.error:
        return None


def test_saved_search_counts_match_python_regex(spark, tables):
    con = duckdb_over(tables)
    searches = con.execute("SELECT pattern_id, pattern FROM search_patterns WHERE enabled").fetchall()
    pos = con.execute(f"WITH {POSITIONAL_TOKENS_SQL} SELECT line, level FROM pos").fetchall()
    expected = {}
    for pid, pattern in searches:
        rx = _java_like(pattern)
        if rx is None:
            continue
        for lv in KNOWN:
            expected[(pid, lv)] = sum(1 for line, level in pos if level == lv and rx.search(line))
    got = {(r.pattern_id, r.level): r.n for r in lines.saved_search_match_counts(spark, tables).collect()}
    assert got == expected


def test_saved_search_buckets_match_python_regex(spark, tables):
    con = duckdb_over(tables)
    searches = con.execute(
        "SELECT pattern_id, pattern, coalesce(seconds, 1) FROM search_patterns WHERE enabled"
    ).fetchall()
    parsed = con.execute(
        f"WITH {layout_parse_sql(ALL_LINES_SQL)} SELECT line, time_key, level FROM parsed WHERE NOT is_malformed"
    ).fetchall()
    expected = {}
    for pid, pattern, width in searches:
        rx = _java_like(pattern)
        if rx is None or width <= 0:
            continue
        for line, key, level in parsed:
            if rx.search(line):
                s = int(key[:2]) * 3600 + int(key[3:5]) * 60 + int(key[6:8])
                b = s - s % width
                k = (pid, f"{b // 3600:02d}:{b // 60 % 60:02d}:{b % 60:02d}")
                expected[k] = expected.get(k, 0) + (level == "ERROR")
    got = {(r.pattern_id, r.bucket_start): r.n_errors for r in layout.saved_search_error_buckets(spark, tables).collect()}
    assert got == expected
    skipped = {r.reason for r in layout.skipped_saved_searches(spark, tables).collect()}
    assert skipped <= {"bad_pattern", "bad_width"}


def test_approximate_distinct_counts(spark, tables):
    con = duckdb_over(tables)
    exact_threads = dict(con.execute(
        f"WITH {layout_parse_sql(ALL_LINES_SQL)} SELECT log_date, count(DISTINCT thread) FROM parsed "
        "WHERE NOT is_malformed GROUP BY log_date"
    ).fetchall())
    got = {r.log_date: r.n_threads for r in layout.approx_distinct_threads_by_day(spark, tables).collect()}
    assert set(got) == set(exact_threads)
    for k, v in exact_threads.items():
        assert abs(got[k] - v) <= 0.05 * v
    exact_msgs = dict(con.execute(
        f"WITH {layout_parse_sql(ALL_LINES_SQL)} SELECT level, count(DISTINCT message) FROM parsed "
        "WHERE NOT is_malformed AND level IN ('DEBUG','ERROR','INFO','WARN') GROUP BY level"
    ).fetchall())
    got = {r.level: r.n_distinct for r in layout.approx_distinct_messages_by_level(spark, tables).collect()}
    assert set(got) == set(exact_msgs)
    for k, v in exact_msgs.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_length_quantiles_within_rank_bounds(spark, tables):
    con = duckdb_over(tables)
    lengths = con.execute(
        f"WITH {layout_parse_sql(ALL_LINES_SQL)} SELECT level, length(message) FROM parsed "
        "WHERE NOT is_malformed AND level IN ('DEBUG','ERROR','INFO','WARN')"
    ).df()
    lengths.columns = ["level", "len"]
    for r in layout.message_length_quantiles(spark, tables).collect():
        values = lengths[lengths.level == r.level]["len"]
        n = len(values)
        assert r.len in set(values)
        assert (values < r.len).sum() <= (r.q + 0.01) * n
        assert (values <= r.len).sum() >= (r.q - 0.01) * n


def test_sampled_shares_within_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    con = duckdb_over(tables)
    true = con.execute(
        f"WITH {POSITIONAL_TOKENS_SQL}, d AS (SELECT DISTINCT file_path, line_no, level FROM pos "
        "WHERE level IS NOT NULL) SELECT level, count(*) FROM d GROUP BY level"
    ).fetchall()
    total = sum(n for _, n in true)
    shares = {lv: n / total for lv, n in true}
    got = lines.sampled_level_shares(spark, tables).collect()
    assert abs(sum(r.share for r in got) - 1.0) < 1e-9
    for r in got:
        p = shares[r.level]
        assert abs(r.share - p) <= 4 * math.sqrt(p * (1 - p) / (0.01 * total))


def test_round_trip_counts_match_python(spark, tables):
    con = duckdb_over(tables)
    events = con.execute("SELECT DISTINCT event_id, ts, thread, level, logger, message FROM log_records").fetchall()
    from logsift.plans.layout import LAYOUT_REGEX

    expected = {}
    for name in ("full", "short", "compact"):
        rx = re.compile(LAYOUT_REGEX[name], re.ASCII)
        ok = 0
        for _, ts, thread, level, logger, message in events:
            t = ts.strftime("%H:%M:%S.") + f"{ts.microsecond // 1000:03d}"
            if name == "compact":
                t = ts.strftime("%H%M:") + f"{ts.second}:{ts.second}." + f"{ts.microsecond // 1000:03d}"
            parts = [t, " [", thread or "", "] ", f"{level or '':<5}"]
            if name == "full":
                parts += [" ", logger or ""]
            parts += [" - ", message or ""]
            m = rx.search("".join(parts))
            if not m:
                continue
            g = m.groups()
            fields = (g[1], g[2], g[4] if name == "full" else g[3])
            same = fields == (thread or "", level or "", message or "")
            if name == "full":
                same = same and g[3] == (logger or "")
            ok += same
        expected[name] = (len(events), ok)
    got = {r.layout: (r.n_events, r.n_round_trip) for r in records.render_parse_round_trip(spark, tables).collect()}
    assert got == expected


def test_classifier_beats_majority(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    predicted = records.level_classifier(spark, tables)
    truth = (
        spark.read.parquet(os.path.join(tables, "log_records.parquet"))
        .select("event_id", "level").dropDuplicates(["event_id"])
    )
    joined = predicted.join(truth, "event_id").toPandas()
    assert len(joined) == predicted.count() and (joined.event_id % 10 == 0).all()
    majority = joined.level.value_counts(normalize=True).iloc[0]
    accuracy = (joined.level == joined.predicted_level).mean()
    assert accuracy >= majority + 0.08


def _expected_shares(ranges):
    """Share of each level when u is uniform on [0, 1): first closed range by low bound wins."""
    ordered = sorted((min(b), max(b), lv.upper()) for lv, b in ranges)
    cuts = sorted({0.0, 1.0, *[x for lo, hi, _ in ordered for x in (lo, hi) if 0.0 <= x <= 1.0]})
    shares = {}
    for a, b in zip(cuts, cuts[1:]):
        mid = (a + b) / 2
        level = next((lv for lo, hi, lv in ordered if lo <= mid <= hi), "INFO")
        shares[level] = shares.get(level, 0.0) + (b - a)
    return shares
