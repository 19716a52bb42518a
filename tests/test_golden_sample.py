"""Rebuild an input from published per-second counts and reproduce every report.

Each cell of the table below becomes that many full-layout lines in its
second (18:23:12 to 18:23:39); the first line of a cell carries a message of
its level's published longest length, the others 12 characters. The lines are
made up for the test from those counts.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logsift.operators import reports as R
from logsift.operators.parsing import parse_log_tokens
from logsift.plans import reports as P

COUNTS = {
    "DEBUG": [0, 0, 4, 2, 5, 2, 4, 5, 8, 7, 6, 8, 4, 6, 5, 3, 11, 11, 6, 10, 3, 8, 5, 2, 8, 9, 5, 4],
    "ERROR": [0, 0, 2, 0, 0, 0, 1, 0, 0, 0, 0, 0, 1, 0, 1, 1, 0, 0, 0, 0, 0, 0, 1, 2, 1, 1, 0, 0],
    "INFO": [1, 3, 17, 26, 34, 36, 41, 40, 41, 48, 42, 42, 40, 47, 46, 50, 43, 35, 44, 44, 54, 41, 41, 50, 46, 44, 48, 19],
    "WARN": [0, 2, 12, 8, 11, 9, 11, 11, 10, 6, 11, 10, 12, 11, 10, 10, 9, 17, 13, 11, 8, 14, 17, 10, 9, 10, 11, 5],
}
LONGEST = {"DEBUG": 68, "ERROR": 58, "INFO": 87, "WARN": 81}


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    for level, cells in COUNTS.items():
        for i, count in enumerate(cells):
            for j in range(count):
                size = LONGEST[level] if j == 0 else 12
                rows.append((f"18:23:{12 + i}.{j:03d} [main] {level:<5} app.Sim - {'x' * size}",))
    return spark.createDataFrame(rows, "line STRING")


def test_level_distribution_cells(lines):
    got = {(r.time_key, r.level): r.n for r in P.level_distribution_from_lines(lines).collect()}
    assert len(got) == 112
    for level, cells in COUNTS.items():
        for i, count in enumerate(cells):
            assert got[(f"18:23:{12 + i}", level)] == count


def test_error_ranking(lines):
    got = [(r.time_key[-2:], r.n_errors) for r in P.error_ranking_from_lines(lines).collect()]
    assert got[:2] == [("14", 2), ("35", 2)]
    assert [k for k, n in got if n == 1] == ["18", "24", "26", "27", "34", "36", "37"]
    assert len(got) == 28 and sum(1 for _, n in got if n == 0) == 19


def test_totals_and_longest(lines):
    assert {r.level: r.n for r in P.level_totals_from_lines(lines).collect()} == {
        "DEBUG": 151, "ERROR": 11, "INFO": 1063, "WARN": 278,
    }
    assert {r.level: r.max_len for r in P.longest_message_from_lines(lines).collect()} == LONGEST


def test_ten_second_buckets(lines):
    logs = R.bucket_time(parse_log_tokens(lines), 10).select("bucket_start", "level")
    got = {(r.bucket_start, r.level): r.n for r in R.level_distribution(logs, ["bucket_start"]).collect()}
    expected = {
        "18:23:10": (22, 3, 198, 64),
        "18:23:20": (69, 3, 434, 106),
        "18:23:30": (60, 5, 431, 108),
    }
    for bucket, values in expected.items():
        for level, value in zip(("DEBUG", "ERROR", "INFO", "WARN"), values):
            assert got[(bucket, level)] == value


def test_result_independent_of_partitioning(lines):
    a = P.level_distribution_from_lines(lines.repartition(1)).collect()
    b = P.level_distribution_from_lines(lines.repartition(7)).collect()
    assert a == b
    assert lines.select(F.count("*")).first()[0] == 1503
