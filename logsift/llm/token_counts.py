"""Token counts of whole texts from a two-tier lookup inside each task.

The first tier is a hash table of frequent words: those of a sample of the texts
and the vocabulary's own entries for whole words. It is made once, has a bounded
size and is broadcast. The second is the worker's memory of the words it had to
encode. So the words of the corpus are never shuffled, and the sample decides
only how fast a word is counted, not its count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.bpe import WordEncoder, group_sums, vocabulary_text, word_keys, words_at, worker_encoder
from logsift.llm.words import text_slices, word_starts
from logsift.session import materialize
from logsift.sources.tables import read_table

TOKEN_LIMIT = 2048
# Share of the texts in which frequent words are counted, and how many of them the table takes at most.
SAMPLED = 0.01
FREQUENT_WORDS = 50_000
# Longer words are left to the second tier, in bytes.
LONGEST = 64


class FrequentLengths:
    """Open-addressed table of word hashes and token counts, looked up for whole arrays."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray):
        self.mask = np.uint64((1 << int(2 * len(hashes) + 1).bit_length()) - 1)
        self.keys = np.zeros(int(self.mask) + 1, np.uint64)
        self.lengths = np.zeros(int(self.mask) + 1, np.uint8)
        for key, length in zip(hashes, lengths):
            at = key & self.mask
            while self.keys[at]:
                at = (at + np.uint64(1)) & self.mask
            self.keys[at], self.lengths[at] = key, length

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The token count of every word, 0 where it is not in the table."""
        at, found = hashes & self.mask, np.zeros(len(hashes), np.int64)
        rest = np.arange(len(hashes))
        while len(rest):
            keys = self.keys[at[rest]]
            hit = keys == hashes[rest]
            found[rest[hit]] = self.lengths[at[rest[hit]]]
            rest = rest[~hit & (keys != 0)]
            at[rest] = (at[rest] + np.uint64(1)) & self.mask
        return found


def _frequent_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent words of a task's texts, with their counts."""
    known, uses = {}, Counter()
    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            starts, _ = word_starts(data, offsets)
            hashes, first, counts = np.unique(word_keys(data, offsets, starts), return_index=True, return_counts=True)
            new = np.array([key not in known for key in hashes.tolist()], bool)
            known.update(zip(hashes[new].tolist(), words_at(data, offsets, starts, first[new])))
            uses.update(dict(zip(hashes.tolist(), counts.tolist())))
            if len(known) > 4 * FREQUENT_WORDS:
                uses = Counter(dict(uses.most_common(FREQUENT_WORDS)))
                known = {key: known[key] for key in uses}
    found = [(known[key], n) for key, n in uses.most_common(FREQUENT_WORDS) if 0 < len(known[key].encode()) <= LONGEST]
    yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["word", "n"])


def frequent_words(docs: DataFrame, text_column: str = "text") -> list[str]:
    """Words that make up one in ``FREQUENT_WORDS`` of a sample of the texts or more, so at most that many."""
    sample = docs.select(text_column).sample(SAMPLED, seed=1)
    counts = sample.mapInArrow(_frequent_in_task, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "sampled-words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [row.word for row in counts.where(F.col("n") * FREQUENT_WORDS >= total).select("word").collect()]


def frequent_lengths(vocabulary: str, words: Iterable[str] = ()) -> FrequentLengths:
    """The first tier: the given words and every word that is an entry of the vocabulary."""
    encoder = WordEncoder(vocabulary)
    words = [*encoder.whole_words(), *words]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    offsets = np.array([0, len(data)])
    starts, _ = word_starts(data, offsets)
    hashes, first = np.unique(word_keys(data, offsets, starts), return_index=True)
    _, lengths = encoder.encode_words(words_at(data, offsets, starts, first))
    short = (lengths < 256) & (hashes != 0)
    return FrequentLengths(hashes[short], lengths[short])


def count_tokens(docs: DataFrame, vocabulary: str, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each whole text, to every row.

    Null and empty texts have none. Special token strings in a text count as
    one token. Rows are independent; a column named ``n_tokens`` is replaced.
    """
    context = docs.sparkSession.sparkContext
    frequent = context.broadcast(frequent_lengths(vocabulary, frequent_words(docs, text_column)))
    shared = context.broadcast(vocabulary)

    @F.arrow_udf("bigint")
    def counts_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_encoder(shared)
        for texts in batches:
            found = [np.zeros(0, np.int64)]
            for _, data, offsets in text_slices(texts):
                starts, counts = word_starts(data, offsets)
                hashes = word_keys(data, offsets, starts)
                lengths = frequent.value.find(hashes)
                missed = np.flatnonzero(lengths == 0)
                lengths[missed] = encoder.lengths_of(data, offsets, starts, hashes, missed)
                found.append(group_sums(lengths, counts))
            yield pa.array(np.concatenate(found))

    return docs.withColumn("n_tokens", counts_of(F.col(text_column)))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds the context of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return count_tokens(docs, vocabulary_text()).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
