"""Mixing to target weights: exact targets, totals near them, and chances that hold over many orders."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from logsift.llm import mixing

ROW = "doc_id bigint, source string, size bigint, copies string"


def plain_targets(sizes: dict, weights: dict) -> dict:
    """Reshare what limited sources leave until none is above three times its size."""
    free, total = set(sizes), sum(sizes.values())
    while free:
        level = (total - sum(3 * sizes[s] for s in sizes if s not in free)) / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > 3 * sizes[s]}
        if not over:
            break
        free -= over
    return {s: level * weights[s] if s in free else 3 * sizes[s] for s in sizes}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    counts = {"a": 900, "b": 60, "B": 40, "é": 30, "tiny": 2, None: 50}
    made = [(source, int(draw.lognormvariate(4, 1.2))) for source, n in counts.items() for _ in range(n)]
    made += [("a", 40_000), ("empty", 0), ("empty", None), ("b", 0)]
    return [(i, source, size, "clash") for i, (source, size) in enumerate(made)]


def test_targets_and_totals(spark, rows):
    table = spark.createDataFrame(rows, ROW).repartition(5)
    weights = mixing.cycled_weights(table)
    order = ["B", "a", "b", "empty", "tiny", "é", None]
    assert {w.source: w.weight for w in weights.collect()} == {s: i % 3 + 1 for i, s in enumerate(order)}
    mixed = mixing.mix(table, weights)
    assert mixed.columns == ["doc_id", "source", "size", "source_size", "target", "copies"]
    got = mixed.collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in got:
        sizes[row.source] += row.size or 0
        taken[row.source] += row.copies * (row.size or 0)
        assert 0 <= row.copies <= 3
    expected = plain_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    for row in got:
        assert row.target == pytest.approx(expected[row.source]) and row.source_size == sizes[row.source]
    for source, target in expected.items():
        assert taken[source] == pytest.approx(target, abs=60), source
    again = mixing.mix(table.repartition(3), weights).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in got}


def test_preferred_documents_are_taken_more_often(spark):
    rows = [(i, "a" if i < 400 else "b", 10, 1.0 + i % 2) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, liked double")
    weights = spark.createDataFrame([("a", 1), ("b", 3)], "source string, weight int")
    copies = defaultdict(int)
    for row in mixing.mix(table, weights, preference="liked").collect():
        copies[row.source, row.doc_id % 2] += row.copies
    assert copies["a", 0] + copies["a", 1] == pytest.approx(200, abs=2)
    assert copies["b", 0] + copies["b", 1] == pytest.approx(600, abs=2)
    assert copies["a", 1] / copies["a", 0] == pytest.approx(2, abs=0.5)
    assert copies["b", 1] / copies["b", 0] == pytest.approx(2, abs=0.3)


def test_no_rows(spark):
    table = spark.createDataFrame([], ROW)
    assert mixing.mix(table, mixing.cycled_weights(table)).count() == 0
