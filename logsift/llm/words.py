"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D), with
A-Z lower-cased. All work is on the bytes of a column slice at once, so there
is no Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in slices of about this many bytes, which bounds the memory
# of a task whatever the size of an Arrow batch; a longer text is a slice alone.
SLICE_BYTES = 1 << 20
_POWER = np.uint64(0x9E3779B97F4A7C15 - 2)
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# White space, ASCII punctuation and control characters.
NON_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_WORD_STEPS = np.random.default_rng(7).integers(1, 2**63, 8, np.uint64) | np.uint64(1)


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_BYTE_VALUES = _byte_values()


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``size - 1`` of the base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_POWER), -1, 2**64))
    out = []
    for base in (_POWER, inverse):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of consecutive slices; null texts are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    rows = len(column)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + rows + 1] if rows else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), rows)
        begin, end = offsets[first], offsets[last]
        yield first, data[begin:end], offsets[first : last + 1] - begin
        first = last


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """``(hash of every word in order, number of words of every text)``.

    ``between`` marks the bytes that separate words.
    """
    starts, counts = word_starts(data, offsets, between)
    return hashes_at(data, starts, between), counts


def word_starts(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """``(first byte of every word, number of words of every text)``."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return starts, np.diff(np.searchsorted(starts, offsets))


def hashes_at(data: np.ndarray, starts: np.ndarray, between: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """The hash of the words that begin at ``starts``, which must be all of them."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _powers(1 << max(20, int(len(data) - 1).bit_length()))
    sums = np.add.reduceat(np.where(between, 0, _BYTE_VALUES)[data] * powers[: len(data)], starts)
    return mix(sums * inverses[starts])


def shingle_sets(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(distinct shingle hashes, sorted within each text; their number per text)``.

    A text with fewer than ``size`` words has its whole sequence as its only
    shingle; a text without words has none.
    """
    if not len(words):
        return words, counts
    text = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - position
    hashes = words * _WORD_STEPS[0]
    for step in range(1, min(size, len(words))):
        follows = left > step
        hashes[: len(words) - step] += np.where(follows[: len(words) - step], words[step:] * _WORD_STEPS[step], 0)
    whole = (left >= size) | (position == 0)
    hashes, text = mix(hashes[whole]), text[whole]
    ends = np.cumsum(np.bincount(text, minlength=len(counts)))
    for begin, end in zip(np.concatenate(([0], ends[:-1])), ends):
        hashes[begin:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.bincount(text[new], minlength=len(counts))
