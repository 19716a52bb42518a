"""Toxicity scores from a factorization machine over hashed terms.

The model adds a weight for every term of a text and, for every two terms, the
product of their short factor vectors. So it can learn that two terms are worse
together than each alone, which a linear model cannot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.words import NON_LETTERS, text_slices, word_hashes
from logsift.sources.tables import read_table

# At most this many labelled texts are used for training, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
# A term is used if this many training texts have it and the share of toxic ones among them lies this
# many standard deviations from the share among all, or if it is telling together with another term.
# Other terms would only let the model learn by heart.
TERM_TEXTS = 4
DEVIATIONS = 4.0
# Terms and texts whose pairs are counted at a time.
PAIR_TERMS = 512
PAIR_TEXTS = 1000
JUDGED_TERMS = 32
FACTORS = 4
EPOCHS = 25
BATCH = 128
RATE = 0.1
DECAY = 1e-4


@dataclass
class Model:
    """``terms`` are the sorted hashes that rows 0 to n - 1 of the weights and factors belong to."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def known(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row of every known term, number of them per text)``."""
        if not len(self.terms) or not len(hashes):
            return np.zeros(0, np.int64), np.zeros(len(counts), np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        text = np.repeat(np.arange(len(counts)), counts)[self.terms[at] == hashes]
        pairs = np.unique(text * len(self.terms) + at[self.terms[at] == hashes])
        return pairs % len(self.terms), np.bincount(pairs // len(self.terms), minlength=len(counts))

    def sums(self, rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(raw score of every text, sum of its factors)``."""
        text = np.repeat(np.arange(len(counts)), counts)
        factors = np.stack([np.bincount(text, self.factors[rows, k], len(counts)) for k in range(FACTORS)], 1)
        single = self.weights[rows] - (self.factors[rows] ** 2).sum(1) / 2
        return self.bias + np.bincount(text, single, len(counts)) + (factors**2).sum(1) / 2, factors

    def scores(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return probability(self.sums(*self.known(hashes, counts))[0])


def probability(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _surprise(hits: np.ndarray, misses: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Minus the logarithm of a bound on the chance of that many hits or more, if each has the chance ``share``."""
    found = hits / np.maximum(hits + misses, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(hits > 0, hits * np.log(found / share), 0) + np.where(
            misses > 0, misses * np.log((1 - found) / (1 - share)), 0
        )
    return np.where(found > share, gain, 0)


def telling_together(place: np.ndarray, text: np.ndarray, labels: np.ndarray, uses: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Whether each term has a partner with which it tells the labels apart better than either does alone.

    ``place`` and ``text`` are the term and the text of every use, by text;
    ``uses`` and ``toxic`` count them by term. The limit grows with the number
    of possible pairs, so that less than one is expected to pass by chance.
    """
    positive = labels.mean()
    limit = 2 * np.log(max(2, np.count_nonzero(uses >= TERM_TEXTS)))
    # A pair has no more texts than either of its terms, so the others cannot reach the limit.
    able = np.flatnonzero(np.maximum(toxic * -np.log(positive), (uses - toxic) * -np.log1p(-positive)) >= limit)
    column = np.full(len(uses), -1, np.int32)
    column[able] = np.arange(len(able))
    column, text = column[place], text[column[place] >= 0]
    column = column[column >= 0]
    shares = (toxic[able] / uses[able]).astype(np.float32)
    edges = np.searchsorted(text, np.arange(0, len(labels) + PAIR_TEXTS, PAIR_TEXTS))
    found = np.zeros(len(able), bool)
    for first in range(0, len(able), PAIR_TERMS):
        size = min(PAIR_TERMS, len(able) - first)
        both = np.zeros((2, size, len(able) - first), np.float32)
        for k, (begin, end) in enumerate(zip(edges[:-1], edges[1:])):
            own = labels[k * PAIR_TEXTS : (k + 1) * PAIR_TEXTS]
            later = column[begin:end] >= first
            held = np.zeros((len(own), len(able) - first), np.float32)
            held[text[begin:end][later] - k * PAIR_TEXTS, column[begin:end][later] - first] = 1
            for label in (0, 1):
                rows = held[own == label]
                both[label] += rows[:, :size].T @ rows
        both[:, np.arange(size), np.arange(size)] = 0
        # The bounds need many arrays at once, so only a few terms are judged at a time.
        for begin in range(0, size, JUDGED_TERMS):
            some = slice(begin, min(begin + JUDGED_TERMS, size))
            one, other = shares[first:][some, None], shares[None, first:]
            telling = _surprise(both[1, some], both[0, some], np.maximum(np.maximum(one, other), positive)) >= limit
            telling |= _surprise(both[0, some], both[1, some], 1 - np.minimum(np.minimum(one, other), positive)) >= limit
            found[first:][some] |= telling.any(1)
            found[first:] |= telling.any(0)
    out = np.zeros(len(uses), bool)
    out[able[found]] = True
    return out


def fit(terms: list[np.ndarray], labels: np.ndarray) -> Model:
    """Fit the model to the distinct term hashes of each text and its label, 0 or 1."""
    positive = labels.mean() if len(labels) else 0
    every = np.unique(np.concatenate([*terms, np.zeros(0, np.uint64)]))
    # Looked up text by text into small numbers: there are millions of uses.
    place = np.concatenate([np.zeros(0, np.int32), *(np.searchsorted(every, own).astype(np.int32) for own in terms)])
    uses = np.bincount(place, minlength=len(every))
    toxic = np.bincount(place, np.repeat(labels.astype(np.int8), [len(own) for own in terms]), len(every))
    telling = np.abs(toxic - positive * uses) >= DEVIATIONS * np.sqrt(uses * positive * (1 - positive))
    if 0 < positive < 1:
        text = np.repeat(np.arange(len(terms), dtype=np.int32), [len(own) for own in terms])
        telling |= telling_together(place, text, labels, uses, toxic)
    every = every[(uses >= TERM_TEXTS) & telling]
    random = np.random.default_rng(3)
    model = Model(every, 0.0, np.zeros(len(every)), random.normal(0, 0.01, (len(every), FACTORS)))
    if not 0 < positive < 1:
        model.bias = 30.0 if positive else -30.0
        return model
    known = [model.known(own, np.array([len(own)]))[0] for own in terms]
    # Halfway between the labels' own shares and equal ones: rare labels count, and texts without a sign stay below 0.5.
    importance = np.where(labels == 1, 0.5 / positive, 0.5 / (1 - positive)) ** 0.5
    slopes = [np.full(len(every), 1e-6), np.full((len(every), FACTORS), 1e-6)]
    for _ in range(EPOCHS):
        order = random.permutation(len(labels))
        for first in range(0, len(order), BATCH):
            batch = order[first : first + BATCH]
            rows, counts = np.concatenate([known[i] for i in batch]), np.array([len(known[i]) for i in batch])
            raw, factors = model.sums(rows, counts)
            error = (probability(raw) - labels[batch]) * importance[batch]
            model.bias -= RATE * error.mean()
            used, place = np.unique(rows, return_inverse=True)
            each, text = np.repeat(error, counts), np.repeat(np.arange(len(batch)), counts)
            steps = np.bincount(place, each) / BATCH + DECAY * model.weights[used]
            pulls = each[:, None] * (factors[text] - model.factors[rows])
            bends = np.stack([np.bincount(place, pulls[:, k]) for k in range(FACTORS)], 1) / BATCH
            bends += DECAY * model.factors[used]
            for values, step, past in ((model.weights, steps, slopes[0]), (model.factors, bends, slopes[1])):
                past[used] += step**2
                values[used] -= RATE * step / np.sqrt(past[used])
    return model


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch["text"]):
            hashes, counts = word_hashes(data, offsets, NON_LETTERS)
            own = [np.unique(text).view(np.int64) for text in np.split(hashes, np.cumsum(counts)[:-1])]
            labels = batch["label"].slice(first, len(counts))
            yield pa.RecordBatch.from_arrays([labels, pa.array(own, pa.list_(pa.int64()))], ["label", "terms"])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit the model to ``labels (doc_id, label)`` and the texts of ``docs (doc_id, text)``.

    Uses at most ``rows`` labelled documents, taken by a hash of the id, so the
    same ones at every run; only their term hashes come to the driver. Null
    labels and texts are left out. Without labels of both kinds the model gives
    all texts the same score.
    """
    known = labels.filter("label is not null and doc_id is not null").select("doc_id", F.col("label").cast("int"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = texts.select("label", "text").mapInArrow(_terms, "label int, terms array<bigint>").toArrow()
    if not found.num_rows:
        return fit([], np.zeros(0, np.int64))
    lists = found["terms"].combine_chunks()
    ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
    terms = np.split(lists.flatten().to_numpy().view(np.uint64), ends[:-1])
    order = sorted(range(len(terms)), key=lambda i: crc32(terms[i]))
    return fit([terms[i] for i in order], found["label"].to_numpy()[order])


def score(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to every row.

    Null, empty and white-space texts get the score of a text without known
    terms. All columns and rows are kept as they are; a column named ``score``
    is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        found = [
            shared.value.scores(*word_hashes(data, offsets, NON_LETTERS)) for _, data, offsets in text_slices(texts)
        ]
        return pa.array(np.concatenate([*found, np.zeros(0)]))

    return docs.withColumn("score", scores(F.col(text_column)))


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity labels but for the fifth of all documents that is held out to judge the model."""
    labels = read_table(spark, tables_dir, "labels", "doc_id", F.col("toxic").alias("label"))
    return labels.filter(~held_out())


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    scored = score(docs, train(docs, training_labels(spark, tables_dir)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
