"""Byte-pair encoding and decoding with a published word-level vocabulary.

Reads the ``tokenizers`` JSON format of vocabularies that lower-case the text,
split it into letters, single digits and symbols, and mark word ends with a
suffix. Encoding merges the parts of one pre-token at a time and remembers the
result, since most words of a corpus repeat.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from hashlib import blake2b
from heapq import heapify, heappop, heappush
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logsift.llm.words import hashes_at, text_slices, word_starts
from logsift.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
# Pieces of up to these many bytes are merged together; longer ones use a heap each.
SHORT_SIZES = (8, 16, 32, 64)
# So many short pieces are merged at a time, which bounds the memory of the tables of parts and ranks.
MERGED_PIECES = 4096
# A worker starts its memory of encoded words anew at this size.
REMEMBERED_WORDS = 300_000
NO_MERGE = 1 << 40
# Stands between the words of a slice; never part of a common word.
_BREAK = " \x00 "
# Characters on whose class all Unicode versions agree; words with others are split by the library.
_COMMON = re.compile(r"(?!.*<\|)[\x01-\u052f\u2010-\u2027\u3040-\u3096\u4e00-\u9fa5\uac00-\ud7a3]*").fullmatch
_PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\t-\r \x85\xa0\p{L}\p{N}]+").findall


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's text; by default that of ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(256 + others.index(b)) for b in range(256)]


class WordEncoder:
    """Encodes words, which are runs of text without ASCII white space.

    No token of such a vocabulary spans white space, so a text is encoded word
    by word. Ids of the words seen lately are kept by the words' hashes, and a
    column of texts is put together from them. New words of a slice are split
    and merged all at once.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        self.suffix = suffix
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens = {i: token for token, i in (ids | self.special).items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.library = Tokenizer.from_str(vocabulary)
        characters = _byte_characters()
        self.bytes = {character: byte for byte, character in enumerate(characters)}
        self.inner = np.array([ids[c] for c in characters], np.int64)
        self.last = np.array([ids[c + suffix] for c in characters], np.int64)
        pairs = np.array([(ids[a] << 32) + ids[b] for a, b in model["merges"]], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = np.append(pairs[order], -1), np.append(order, NO_MERGE)
        self.merged = np.array([ids[a + b] for a, b in model["merges"]], np.int64)
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ends = np.zeros(1, np.int64)
        self.kept = np.zeros(0, np.uint32)

    def encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(token ids of all texts in order, number of tokens of every text)``."""
        starts, counts = word_starts(data, offsets)
        hashes = word_keys(data, offsets, starts)
        slots = self._slots(data, offsets, starts, hashes, np.arange(len(starts)))
        lengths = self.ends[slots + 1] - self.ends[slots]
        return gathered(self.kept, self.ends[slots], lengths), group_sums(lengths, counts)

    def lengths_of(
        self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, hashes: np.ndarray, chosen: np.ndarray
    ) -> np.ndarray:
        """Number of tokens of the words with the numbers ``chosen``."""
        slots = self._slots(data, offsets, starts, hashes, chosen)
        return self.ends[slots + 1] - self.ends[slots]

    def _slots(
        self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, hashes: np.ndarray, chosen: np.ndarray
    ) -> np.ndarray:
        """Where the ids of the words with the numbers ``chosen`` are kept; encodes the new ones."""
        distinct, first, place = np.unique(hashes[chosen], return_index=True, return_inverse=True)
        if len(self.slots) + len(distinct) > REMEMBERED_WORDS:
            self._forget()
        keys = distinct.tolist()
        found = np.array([self.slots.get(key, -1) for key in keys], np.int64)
        new = np.flatnonzero(found < 0)
        if len(new):
            ids, lengths = self.encode_words(words_at(data, offsets, starts, chosen[first[new]]))
            found[new] = np.arange(len(self.slots), len(self.slots) + len(new))
            self.slots.update(zip((keys[i] for i in new), found[new].tolist()))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(lengths)))
            self.kept = np.concatenate((self.kept, ids))
        return found[place]

    def whole_words(self) -> list[str]:
        """The entries of the vocabulary that are words by themselves."""
        ends = [token.removesuffix(self.suffix) for token in self.tokens.values() if token.endswith(self.suffix)]
        words = [bytes(self.bytes[c] for c in word).decode(errors="ignore") for word in ends]
        return [word for word in words if word.strip()]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(token ids of all words in order, number of tokens of every word)``."""
        common = [bool(_COMMON(word)) for word in words]
        text = _BREAK.join([word if plain else "" for word, plain in zip(words, common)])
        text = text.lower() if text.isascii() else normalize("NFC", text).replace("Σ", "σ").lower()
        pieces: list[str | bytes | int] = _PRE_TOKENS(text)
        if not all(common):
            pieces = self._with_uncommon(words, common, pieces)
        known: dict[str | bytes | int, int] = {}
        at = np.array([known.setdefault(piece, len(known)) for piece in pieces], np.int64)
        ids, lengths = self.merge([piece.encode() if isinstance(piece, str) else piece for piece in known])
        begins = np.cumsum(lengths) - lengths
        breaks = at == known.get(_BREAK.strip(), -1)
        lengths = np.where(breaks, 0, lengths[at])
        word = np.cumsum(breaks)[~breaks]
        return (
            gathered(ids, begins[at], lengths).astype(np.uint32),
            np.bincount(word, lengths[~breaks], len(words)).astype(np.int64),
        )

    def _with_uncommon(self, words: list[str], common: list[bool], pieces: list) -> list[str | bytes | int]:
        """Fill in the pieces of words with special tokens or characters that the library must split."""
        out, rest = [], iter(pieces)
        for i, (word, plain) in enumerate(zip(words, common)):
            if not plain:
                for part in self.split_special(word):
                    if part in self.special:
                        out.append(self.special[part])
                    else:
                        split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
                        out += [bytes(map(self.bytes.__getitem__, piece)) for piece, _ in split]
            for piece in rest:
                out.append(piece)
                if piece == _BREAK.strip():
                    break
        return out

    def merge(self, pieces: list[bytes | int]) -> tuple[np.ndarray, np.ndarray]:
        """``(token ids of all pieces in order, number of tokens of every piece)``; an int is a token id."""
        sizes = np.array([0 if isinstance(piece, int) else len(piece) for piece in pieces], np.int64)
        found: list = [[piece] if isinstance(piece, int) else None for piece in pieces]
        lengths = np.ones(len(pieces), np.int64)
        low = 0
        for high in SHORT_SIZES:
            every = np.flatnonzero((sizes > low) & (sizes <= high))
            for first in range(0, len(every), MERGED_PIECES):
                rows = every[first : first + MERGED_PIECES]
                parts = self._merge_short([pieces[i] for i in rows], sizes[rows], high)
                lengths[rows] = (parts >= 0).sum(1)
                for i, own in zip(rows.tolist(), parts):
                    found[i] = own
            low = high
        for i in np.flatnonzero(sizes > low):
            found[i] = self.merge_long(pieces[i])
            lengths[i] = len(found[i])
        flat = np.concatenate([np.asarray(own, np.int64) for own in found]) if found else np.zeros(0, np.int64)
        return flat[flat >= 0], lengths

    def _merge_short(self, pieces: list[bytes], sizes: np.ndarray, width: int) -> np.ndarray:
        """Merge the adjacent pair of lowest rank, the leftmost first, until none is left.

        Every piece has a row of parts and beside it a row of ranks, where
        entry i is the rank of parts i and i + 1. A merge deletes one boundary
        and refreshes the two ranks next to it. Unused places hold -1.
        """
        parts = np.full((len(pieces), width + 1), -1, np.int64)
        held = np.arange(width + 1) < sizes[:, None]
        data = np.frombuffer(b"".join(pieces), np.uint8)
        parts[held] = self.inner[data]
        ends = np.cumsum(sizes) - 1
        parts[np.arange(len(pieces)), sizes - 1] = self.last[data[ends]]
        ranks = self.ranks_of(parts[:, :-1], parts[:, 1:])
        open_rows, columns = np.arange(len(pieces)), np.arange(width)
        out = parts.copy()
        while True:
            at = ranks.argmin(1)
            best = ranks[np.arange(len(at)), at]
            on = best < NO_MERGE
            out[open_rows[~on]] = parts[~on]
            if not on.any():
                return out
            open_rows, parts, ranks, at, best = open_rows[on], parts[on], ranks[on], at[on], best[on]
            rows = np.arange(len(at))
            parts[rows, at] = self.merged[best]
            after = columns > at[:, None]
            parts[:, :-1] = np.where(after, parts[:, 1:], parts[:, :-1])
            parts[:, -1] = -1
            ranks[:, :-1] = np.where(after[:, 1:], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NO_MERGE
            ranks[rows, at] = self.ranks_of(parts[rows, at], parts[rows, at + 1])
            left = np.maximum(at - 1, 0)
            ranks[rows, left] = self.ranks_of(parts[rows, left], parts[rows, left + 1])

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, ``NO_MERGE`` for pairs that never merge."""
        pairs = (left << 32) + right
        at = np.searchsorted(self.pairs[:-1], pairs)
        return np.where((self.pairs[at] == pairs) & (right >= 0), self.pair_ranks[at], NO_MERGE)

    def merge_long(self, piece: bytes) -> list[int]:
        """The same merges for a long piece, with the pairs in a heap and the parts linked."""
        data = np.frombuffer(piece, np.uint8)
        ids = [*self.inner[data[:-1]].tolist(), int(self.last[data[-1]])]
        first = self.ranks_of(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        heap = [(rank, at, ids[at], ids[at + 1]) for at, rank in enumerate(first) if rank < NO_MERGE]
        heapify(heap)
        while heap:
            rank, at, *pair = heappop(heap)
            right = after[at]
            if right < 0 or [ids[at], ids[right]] != pair:
                continue
            ids[at], ids[right] = int(self.merged[rank]), -1
            after[at] = after[right]
            if after[at] >= 0:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] >= 0:
                    pair = ids[left], ids[after[left]]
                    rank = int(self.ranks_of(np.int64(pair[0]), np.int64(pair[1])))
                    if rank < NO_MERGE:
                        heappush(heap, (rank, left, *pair))
        return [i for i in ids if i >= 0]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined by spaces, as formats without a decoder are read."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def word_keys(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash per word that ignores case except in words that may hold a special token."""
    hashes = hashes_at(data, starts)
    marks = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    special = np.unique(np.searchsorted(starts, marks, "right") - 1)
    for at, word in zip(special, words_at(data, offsets, starts, special)):
        hashes[at] = int.from_bytes(blake2b(word.encode(), digest_size=8).digest())
    return hashes


def words_at(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> list[str]:
    """The words with the numbers ``chosen``."""
    begins = starts[chosen]
    ends = np.append(starts, len(data))[chosen + 1]
    ends = np.minimum(ends, offsets[np.searchsorted(offsets, begins, "right")])
    content = data.tobytes()
    return [content[a:b].rstrip().decode() for a, b in zip(begins.tolist(), ends.tolist())]


def gathered(values: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that start at ``begins``, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over consecutive groups of ``counts`` values."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[np.cumsum(counts)], prepend=0)


_ENCODERS: dict[int, WordEncoder] = {}


def worker_encoder(vocabulary) -> WordEncoder:
    """The encoder of a broadcast vocabulary, built once in each Python worker."""
    text = vocabulary.value
    key = hash(text)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(text)
    return _ENCODERS[key]


def encode(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text.

    Returns the id column, ``n_tokens`` and ``ids`` (binary, little-endian
    32-bit). A null or empty text has no tokens. Special token strings in a
    text become their special ids. Rows are independent, so repeated ids and an
    empty table need no care; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                ids, counts = encoder.encode_slice(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(counts), packed(ids, counts)],
                    ["id", "n_tokens", "ids"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    return (
        docs.select(id_column, text_column)
        .mapInArrow(run, f"id {kind}, n_tokens bigint, ids binary")
        .withColumnRenamed("id", id_column)
    )


def packed(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value of little-endian 32-bit ids per text."""
    ends = np.concatenate(([0], np.cumsum(counts))) * 4
    buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def decode(encoded: DataFrame, vocabulary: str, ids_column: str = "ids") -> DataFrame:
    """Replace the packed ids of :func:`encode` by ``text``, special tokens included."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    at = encoded.columns.index(ids_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared)
        for batch in batches:
            # Decoded texts are several times as long as their ids, so they go out in small batches.
            for rows in (batch.slice(first, 200) for first in range(0, batch.num_rows, 200)):
                texts = [encoder.decode(np.frombuffer(ids or b"", "<u4")) for ids in rows[at].to_pylist()]
                kept = [i for i in range(rows.num_columns) if i != at]
                yield pa.RecordBatch.from_arrays(
                    [*(rows[i] for i in kept), pa.array(texts, pa.string())],
                    [*(rows.schema.names[i] for i in kept), "text"],
                )

    schema = encoded.drop(ids_column).withColumn("text", F.lit("")).schema
    return encoded.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document."""
    vocabulary = vocabulary_text()
    encoded = encode(read_table(spark, tables_dir, "documents", "doc_id", "text"), vocabulary)
    hashed = encoded.withColumn("ids_sha256", F.sha2("ids", 256))
    return decode(hashed, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )
