"""Periodic runs of words in texts: passages that repeat themselves back to back.

A run has a period: words that far apart are equal, over at least two periods.
Short periods are found by comparing the words of a text with those one, two and
more words on. For longer ones, every scale picks the least of the word
groups in each window. Inside a run the same groups are picked one period on, so
equal picks at the distances of a scale give the places to look at, and only
there the words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.words import SLICE_BYTES, mix

MIN_WORDS = 12
# Periods below this are found by comparing words directly; a power of two from 4 on.
SHORT_PERIODS = 16
_NEXT = np.uint64(0x9E3779B97F4A7C15)
_RESULT = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class _Found:
    """Runs by period, each period's in order of their starts."""

    def __init__(self) -> None:
        self.by_period: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def shorter(self, at: np.ndarray, period: int) -> np.ndarray:
        """Where ``period`` words from ``at`` on lie in a run whose period divides ``period``.

        Runs of one period overlap by less than it, so only the last one that begins before a place can hold it.
        """
        inside = np.zeros(len(at), bool)
        for known, (starts, ends) in self.by_period.items() if len(at) else ():
            if known < period and period % known == 0:
                last = np.searchsorted(starts, at, "right") - 1
                inside |= (last >= 0) & (ends[last] >= at + period)
        return inside

    def add(self, starts: np.ndarray, ends: np.ndarray, period: int) -> None:
        if len(starts):
            self.by_period[period] = (starts, ends)

    def rows(self) -> np.ndarray:
        """``(start, end, period)`` of all runs, by start and then period."""
        parts = [np.stack([s, e, np.full(len(s), p)], 1) for p, (s, e) in self.by_period.items()]
        rows = np.concatenate([np.zeros((0, 3), np.int64), *parts])
        return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def word_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS, short: int = SHORT_PERIODS) -> np.ndarray:
    """``(start, end, period)`` of every run in ``words``, the numbers of words of one or more texts.

    Each text ends with a negative number that occurs once, and has at most
    ``longest`` words. A run is as long as its period allows, has no smaller
    period, and at least ``min_words`` words and two periods.
    """
    found = _Found()
    for period in range(1, min(short, longest // 2 + 1)):
        same = np.flatnonzero(words[period:] == words[:-period])
        breaks = np.flatnonzero(np.diff(same) > 1)
        starts = same[np.concatenate(([0], breaks + 1))] if len(same) else same
        ends = same[np.concatenate((breaks, [-1]))] + 1 + period if len(same) else same
        long = ends - starts >= max(min_words, 2 * period)
        starts, ends = starts[long], ends[long]
        new = ~found.shorter(starts, period)
        found.add(starts[new], ends[new], period)
    if longest >= 2 * short:
        for period, places in _candidates(words, short):
            places = places[~found.shorter(places, period)]
            stretches, end = [], -1
            for at in places.tolist():
                if at + period >= end:
                    start, end = _stretch(words, at, period)
                    if end - start >= max(min_words, 2 * period):
                        stretches.append((start, end))
            if stretches:
                found.add(*np.array(stretches).T, period)
    return found.rows()


def _stretch(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``period`` apart are equal."""
    end, step = at, 64
    while True:
        right = words[end + period : end + period + step]
        differ = np.flatnonzero(words[end : end + len(right)] != right)
        if len(differ) or not len(right):
            end += int(differ[0]) if len(differ) else 0
            break
        end, step = end + len(right), 2 * step
    start, step = at, 64
    while start:
        left = words[max(0, start - step) : start]
        differ = np.flatnonzero(left != words[start + period - len(left) : start + period])
        if len(differ):
            start -= len(left) - 1 - int(differ[-1])
            break
        start, step = start - len(left), 2 * step
    return start, end + period


def _candidates(words: np.ndarray, short: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(period, places in order)`` where a run of a period of at least ``short`` words may lie.

    Every such run holds one of its places. Scale after scale doubles the
    periods, the word groups and the windows. A run's first window and the one a
    period later hold equal groups, so the least of both are one period apart.
    """
    place = np.arange(len(words))
    ends = np.flatnonzero(words < 0)
    sizes = np.diff(ends, prepend=-1)
    groups, width = mix(words.astype(np.uint64) + _NEXT), 1
    scale = short
    while True:
        # Texts too short for two periods of this scale drop out.
        long = np.repeat(sizes > 2 * scale, sizes)
        groups, place, sizes = groups[long[: len(groups)]], place[long], sizes[sizes > 2 * scale]
        if not len(sizes):
            return
        while width < scale // 2:
            groups = mix(groups[:-width] * _NEXT + groups[width:])
            width *= 2
        yield from _equal_picks(groups, place, scale, width)
        scale *= 2


def _slide(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours, a power of two."""
    step = 1
    while step < width:
        values = choose(values[:-step], values[step:])
        step *= 2
    return values


def _equal_picks(groups: np.ndarray, place: np.ndarray, scale: int, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places of equal picks that are ``scale`` to ``2 * scale - 1`` words apart, by distance."""
    window = scale // 2
    least = np.pad(_slide(groups, window, np.minimum), window - 1)
    picks = np.flatnonzero(_slide(least, window, np.maximum) == groups)
    picks = picks[np.argsort(groups[picks], kind="stable")]
    near = (groups[picks[1:]] == groups[picks[:-1]]) & (np.diff(picks) < 2 * scale)
    picks = picks[np.append(near, False) | np.insert(near, 0, False)] if len(near) else picks[:0]
    if not len(picks):
        return
    new = np.insert(groups[picks[1:]] != groups[picks[:-1]], 0, True)
    group = np.cumsum(new) - 1
    gaps = np.where(new, len(groups), np.diff(picks, prepend=0))
    least_gap = np.minimum.reduceat(gaps, np.flatnonzero(new))[group]
    # Equal groups that overlap at their usual distance continue the stretch of the pick before them. A pair of two
    # such picks follows from the pair before it, so one of each pair must begin a stretch.
    begins = np.flatnonzero((gaps != least_gap) | (gaps > width))
    key = group * (len(groups) + 4 * scale) + picks + 2 * scale
    pairs = []
    for low, high in ((scale, 2 * scale), (1 - 2 * scale, 1 - scale)):
        first, last = np.searchsorted(key, key[begins] + low), np.searchsorted(key, key[begins] + high)
        counts = last - first
        other = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        pairs.append(np.stack([picks[np.repeat(begins, counts)], picks[other]], 1))
    pairs = np.sort(np.concatenate(pairs), 1)
    distance, at = pairs[:, 1] - pairs[:, 0], place[pairs[:, 0]]
    order = np.lexsort((at, distance))
    distance, at = distance[order], at[order]
    for places in np.split(np.arange(len(at)), np.flatnonzero(np.diff(distance)) + 1):
        if len(places):
            yield int(distance[places[0]]), np.unique(at[places])


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts of about ``SLICE_BYTES`` together; a longer text is alone."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SLICE_BYTES, "right"))
        last = max(last, first + 1)
        yield texts.slice(first, last - first)
        first = last


def _collapse(texts: pa.Array, min_words: int) -> pa.Array:
    """The runs of every text and its words without the repeats."""
    split = pc.split_pattern_regex(texts, r"[\x20\x09-\x0D]+")
    words, lengths = split.flatten(), pc.list_value_length(split).to_numpy(zero_copy_only=False)
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts)), lengths)[real]
    words, counts = words.filter(pa.array(real)), np.bincount(text, minlength=len(texts))
    # Each text's words, followed by a number of its own.
    firsts = np.cumsum(counts + 1) - counts - 1
    numbers = np.repeat(-1 - np.arange(len(texts)), counts + 1)
    places = np.arange(len(words)) + text
    numbers[places] = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    runs = word_runs(numbers, int(counts.max(initial=0)), min_words)
    starts, ends, periods = runs.T
    edges = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(edges, starts + periods, 1)
    np.add.at(edges, ends, -1)
    kept = np.cumsum(edges)[places] == 0
    owner = np.searchsorted(firsts, starts, "right") - 1

    def listed(values: pa.Array, owners: np.ndarray) -> pa.Array:
        offsets = np.concatenate(([0], np.cumsum(np.bincount(owners, minlength=len(texts)))))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    fields = [pa.array(x, pa.int64()) for x in (starts - firsts[owner], ends - starts, periods)]
    rest = pc.binary_join(listed(words.filter(pa.array(kept)), text[kept]), " ")
    return pa.StructArray.from_arrays(
        [listed(pa.StructArray.from_arrays(fields, fields=list(_RUN)), owner), rest], ["runs", "collapsed"]
    )


def collapse_repeats(docs: DataFrame, text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``runs`` and ``collapsed``: the periodic runs of every whole text, and the text without their repeats.

    Words are what white space separates. ``runs`` lists ``(start, length,
    period)`` in words, by start and then period. Every run of at least
    ``min_words`` words is found, whatever its period; runs may overlap.
    ``collapsed`` keeps the first period of a run and drops its other words,
    unless another run's repeats hold them; words are joined by one space.

    Null, empty and blank texts have no runs and an empty ``collapsed``. Texts
    are worked on one by one, so repeated rows give repeated results, and memory
    grows with the longest text only. An empty table gives an empty result;
    columns of the added names are replaced.
    """

    @F.arrow_udf(_RESULT)
    def collapsed(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        parts = [_collapse(part, min_words) for part in _slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())]))

    kept = [name for name in docs.columns if name.lower() not in ("runs", "collapsed")]
    found = docs.withColumn("_found", collapsed(F.col(text_column)))
    return found.select(*(F.col(f"`{name}`") for name in kept), "_found.runs", "_found.collapsed")


def document_runs(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs (doc_id, text)``: its longest run, and digests of all runs and of what is left.

    Of equally long runs the first counts, then the one of the shortest period;
    a document without runs has nulls there. ``runs_sha256`` is over a line
    ``start,length,period`` for every run, ``collapsed_sha256`` over the text
    without repeats.
    """
    longest = F.array_sort(
        F.transform("runs", lambda r: F.struct((-r["length"]).alias("order"), r["start"], r["period"], r["length"]))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_repeats(docs.select("doc_id", "text")).withColumn("longest", F.get(longest, 0))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
