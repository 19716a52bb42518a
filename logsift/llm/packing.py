"""Packing of tokenised documents into sequences of a fixed length.

Harmonic packing: a document rest that fits k times into a sequence, but not
k + 1 times, belongs to class k, and a sequence of class k takes k of them. So
every worker fills its sequences by itself, in one pass. The room that is left
in a sequence goes to the start of the next document, which is cut there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.bpe import packed, vocabulary_text, worker_encoder
from logsift.llm.words import text_slices
from logsift.sources.tables import read_table

CAPACITY = 4096
END_ID = 2
# Rests that fit more often than this share the last class.
CLASSES = 16


class Packer:
    """Places the documents of one worker, as pieces ``(document, start, length, sequence, offset)``.

    A document is any object, given with its length. At most one sequence has
    room left at any time, and its pieces are the last ones placed.
    """

    def __init__(self, first_sequence: int = 0, capacity: int = CAPACITY):
        self.capacity, self.next = capacity, first_sequence
        self.waiting: list[list[tuple]] = [[] for _ in range(CLASSES + 1)]
        self.used = 0
        self.placed: list[tuple] = []

    def _put(self, document, start: int, length: int) -> None:
        """Add a piece to the open sequence, or open one for it."""
        self.placed.append((document, start, length, self.next, self.used))
        self.used += length
        if self.used == self.capacity:
            self._close()

    def _close(self) -> None:
        self.next += 1
        self.used = 0

    def add(self, document, length: int) -> None:
        start = 0
        while self.used and start < length or length - start >= self.capacity:
            taken = min(length - start, self.capacity - self.used)
            self._put(document, start, taken)
            start += taken
            if start == length:
                return
        if start < length:
            fits = min(self.capacity // (length - start), CLASSES)
            self.waiting[fits].append((document, start, length - start))
            if len(self.waiting[fits]) == fits:
                for piece in self.waiting[fits]:
                    self._put(*piece)
                self.waiting[fits] = []

    def take(self) -> list[tuple]:
        """The pieces of full sequences placed since the last call."""
        full = len(self.placed)
        while self.used and full and self.placed[full - 1][3] == self.next:
            full -= 1
        out, self.placed = self.placed[:full], self.placed[full:]
        return out

    def finish(self) -> list[tuple]:
        """Place what waits, end to end; the last rest goes into sequences of powers of two."""
        out = self.take()
        rest = [piece[:3] for piece in self.placed] + [piece for waiting in self.waiting for piece in waiting]
        self.placed, self.used = [], 0
        left = sum(piece[2] for piece in rest)
        room = 0
        for document, start, length in rest:
            while length:
                room = room or min(self.capacity, 1 << (left.bit_length() - 1))
                taken = min(length, room)
                self.placed.append((document, start, taken, self.next, self.used))
                self.used += taken
                start, length, room, left = start + taken, length - taken, room - taken, left - taken
                if not room:
                    self._close()
        out += self.placed
        self.placed, self.waiting = [], [[] for _ in range(CLASSES + 1)]
        return out


def pack(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise whole texts, end each with token 2 and pack them into sequences of 4096 tokens.

    Returns a row per piece: the document's id, ``start`` (its tokens before the
    piece), ``length``, ``ids`` (binary, little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Every token lies in exactly
    one piece. Sequences are full, but for at most twelve per task, whose
    lengths are powers of two; so no padding is needed where those are allowed.

    A null or empty text is its end token alone. Rows that repeat an id are
    packed as documents of their own. Other columns are ignored; an empty table
    gives no sequences.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema[id_column].dataType.simpleString()
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def rows(pieces: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        documents, starts, lengths, sequences, offsets = zip(*pieces)
        parts = [own[start : start + length] for (_, own), start, length in zip(documents, starts, lengths)]
        columns = [
            pa.array([document for document, _ in documents], id_type),
            pa.array(starts, pa.int64()),
            pa.array(lengths, pa.int64()),
            packed(np.concatenate(parts), np.array(lengths)),
            pa.array([len(own) for _, own in documents], pa.int64()),
            pa.array(sequences, pa.int64()),
            pa.array(offsets, pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, id_type = worker_encoder(shared), Packer(TaskContext.get().partitionId() << 33), None
        for batch in batches:
            id_type = batch.column(0).type
            for first, data, offsets in text_slices(batch.column(1)):
                ids, counts = encoder.encode_slice(data, offsets)
                documents = batch.column(0).slice(first, len(counts)).to_pylist()
                for document, own in zip(documents, np.split(ids, np.cumsum(counts)[:-1])):
                    packer.add((document, np.append(own, np.uint32(END_ID))), len(own) + 1)
                if pieces := packer.take():
                    yield rows(pieces, id_type)
        if pieces := packer.finish():
            yield rows(pieces, id_type)

    schema = (
        f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )
    return docs.select(id_column, text_column).mapInArrow(run, schema).withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of the whole ``documents`` table goes, with a checksum per piece."""
    pieces = pack(read_table(spark, tables_dir, "documents", "doc_id", "text"), vocabulary_text())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
