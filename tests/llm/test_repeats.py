"""Periodic runs against a search of every period, on small texts made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from logsift.llm import repeats


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of every run, by comparing all words of all periods."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            last = end + period
            shorter = any(words[start : last - p] == words[start + p : last] for p in range(1, period))
            if end > start and last - start >= max(least, 2 * period) and not shorter:
                found.append((start, last, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_text(draw: random.Random) -> list[int]:
    """Random words, repeated blocks with faults, repeats within repeats, or words of a sequence without cubes."""
    letters, size, kind = draw.choice([1, 2, 3, 20]), draw.randint(0, 150), draw.randrange(4)
    block = [draw.randrange(letters) for _ in range(draw.randint(1, 40))]
    if kind == 0:
        return [draw.randrange(letters) for _ in range(size)]
    if kind == 1:
        words = [block[i % len(block)] for i in range(size)]
        for _ in range(draw.randint(0, 2) if words else 0):
            words[draw.randrange(len(words))] = draw.randrange(letters)
        return words
    if kind == 2:
        inner = [block[i % min(5, len(block))] for i in range(draw.randint(1, 30))] + [draw.randrange(letters)]
        return block + inner * draw.randint(2, 4)
    return [i.bit_count() % 2 for i in range(size)]


@pytest.mark.parametrize("short", [4, 8, 16])
def test_every_run_is_found_once(short):
    draw = random.Random(short)
    for _ in range(300):
        texts = [made_text(draw) for _ in range(draw.randint(1, 3))]
        least, numbers, expected = draw.choice([2, 12]), [], []
        for i, words in enumerate(texts):
            expected += [(s + len(numbers), e + len(numbers), p) for s, e, p in plain_runs(words, least)]
            numbers += [*words, -1 - i]
        found = repeats.word_runs(np.array(numbers), max(map(len, texts)), least, short)
        assert list(map(tuple, found.tolist())) == expected


def test_long_texts_of_one_word_and_of_one_long_period():
    words = np.append(np.zeros(50_000, np.int64), -1)
    assert repeats.word_runs(words, 50_000).tolist() == [[0, 50_000, 1]]
    block = np.random.default_rng(1).integers(0, 1000, 9_000)
    words = np.concatenate((block, block, block[:100], [-1]))
    assert repeats.word_runs(words, 18_100).tolist() == [[0, 18_100, 9_000]]


def test_runs_and_rest_of_odd_texts(spark):
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (3, " \t\n", None),
        (4, "one two", "c"),
        (5, "  x y" + " la  di" * 6 + "\n end ", "d"),
        (5, "  x y" + " la  di" * 6 + "\n end ", "d"),
        (6, "A a " * 5 + "A", "e"),
        (7, "word " * 300_000, "f"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").repartition(2)
    found = repeats.collapse_repeats(docs)
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    got = sorted((r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect())
    twice = (5, [(1, 12, 2)], "x y la di end")
    assert got == [
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "one two"), twice, twice, (6, [], "A a A a A a A a A a A"), (7, [(0, 300_000, 1)], "word"),
    ]
    assert repeats.collapse_repeats(docs.limit(0)).count() == 0
