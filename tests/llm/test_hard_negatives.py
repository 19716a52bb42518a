"""Hard negatives against plain scores, on small vectors made up here."""

from __future__ import annotations

import math

import numpy as np

from logsift.llm import hard_negatives as H

ROW = "vec_id bigint, label string, embedding array<double>, rank string"


def plain(rows, anchors, positives, negatives):
    ok = {
        i: (label, [math.floor(256 * x) for x in v])
        for i, label, v, _ in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for a in anchors & ok.keys():
        score = {i: sum(x * y for x, y in zip(v, ok[a][1])) for i, (_, v) in ok.items()}
        best = sorted(ok, key=lambda i: (-score[i], i))
        own = [i for i in best if ok[i][0] == ok[a][0] and i != a][:positives]
        for p in own:
            fits = [i for i in best if ok[i][0] != ok[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:negatives], 1)]
    return sorted(out)


def test_tables_give_exact_products():
    draw = np.random.default_rng(2)
    for size, most in ((1, 1), (8, 100), (13, 5000), (64, 1 << 20)):
        anchors, rows = draw.integers(-most, most, (300, size)), draw.integers(-most, most, (70, size))
        bits = int(most).bit_length() + 1
        scorer = H.Scorer(anchors, bits)
        found = np.hstack([scorer.scores(H.pack(rows, bits), table) for table in range(len(scorer.tables))])
        assert (found == rows @ anchors.T).all()


def test_same_as_plain_scores(spark, monkeypatch):
    monkeypatch.setattr(H, "ANCHORS", 20)
    draw = np.random.default_rng(5)
    rows = [(i, str(draw.integers(3)), [float(x) for x in draw.normal(size=10).round(1)], "x") for i in range(600)]
    rows += [(i + 600, label, vector, "x") for i, (_, label, vector, _) in enumerate(rows[:50])]
    odd = [None, [], [0.0] * 10, [float("nan")] * 10, [1.0, None], [float("inf")] * 10, [3.0], [-100.5] * 10]
    rows += [(i, "1", vector, "x") for i, vector in enumerate(odd, 700)] + [(709, None, [1.0] * 10, "x")]
    table = spark.createDataFrame(rows, ROW).repartition(3)
    found = H.hard_negatives(table, table.filter("vec_id % 10 = 0"), positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == plain(rows, {r[0] for r in rows if r[0] % 10 == 0}, 3, 4)


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, "a", [1.0], "x")], ROW)
    assert H.hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert H.hard_negatives(table, table.limit(0)).count() == 0
    assert H.hard_negatives(table, table).count() == 0
