"""Exact duplicate documents, found with an index of live text digests.

The index is a cuckoo filter: short fingerprints in buckets of four, each
digest in one of two buckets, which both can be computed from the fingerprint
and either bucket. So digests can be deleted as well as added. The full digests
lie in the same buckets; a fingerprint that matches is checked against them,
and when the filter overflows it is rebuilt from them at twice the size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.membership import rows_without
from logsift.session import materialize
from logsift.sources.tables import read_table

BUCKET = 4
MOVES = 200
# A task hands on what it has indexed when it holds this many digests.
LIVE_DIGESTS = 500_000


class DigestIndex:
    """Live digests with the smallest id and the number of the documents that have them."""

    def __init__(self, buckets: int = 1024):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints = bytearray(2 * BUCKET * buckets)
        self.entries: list = [None] * (BUCKET * buckets)
        self.size = 0

    def _places(self, digest: bytes) -> tuple[bytes, int, int]:
        mark = digest[:2] if digest[:2] != b"\0\0" else b"\0\1"
        one = int.from_bytes(digest[2:8]) & self.mask
        return mark, one, self._other(mark, one)

    def _other(self, mark: bytes, bucket: int) -> int:
        return bucket ^ (int.from_bytes(mark) * 0x5BD1E995 & self.mask)

    def _find(self, digest: bytes) -> int:
        """The slot of a digest, or -1: fingerprints first, then the digests they stand for."""
        mark, one, two = self._places(digest)
        for bucket in (one, two):
            begin = 2 * BUCKET * bucket
            if mark in self.prints[begin : begin + 2 * BUCKET]:
                for slot in range(BUCKET * bucket, BUCKET * (bucket + 1)):
                    if self.entries[slot] and self.entries[slot][0] == digest:
                        return slot
        return -1

    def add(self, digest: bytes, first, count: int = 1) -> None:
        """Count ``count`` more documents of a digest, the smallest id of which is ``first``."""
        slot = self._find(digest)
        if slot < 0:
            self._place([digest, first, count])
            return
        entry = self.entries[slot]
        entry[2] += count
        if entry[1] is None or (first is not None and first < entry[1]):
            entry[1] = first

    def delete(self, digest: bytes) -> bool:
        """Remove a digest; whether it was live."""
        slot = self._find(digest)
        if slot >= 0:
            self._set(slot, b"\0\0", None)
            self.size -= 1
        return slot >= 0

    def _set(self, slot: int, mark: bytes, entry) -> None:
        self.prints[2 * slot : 2 * slot + 2] = mark
        self.entries[slot] = entry

    def _place(self, entry: list) -> None:
        mark, one, two = self._places(entry[0])
        self.size += 1
        for turn in range(MOVES):
            for bucket in (one, two):
                for slot in range(BUCKET * bucket, BUCKET * (bucket + 1)):
                    if self.entries[slot] is None:
                        self._set(slot, mark, entry)
                        return
            slot = BUCKET * two + turn % BUCKET
            moved = self.entries[slot]
            self._set(slot, mark, entry)
            entry = moved
            mark, _, _ = self._places(entry[0])
            one = two = self._other(mark, two)
        held = [*filter(None, self.entries), entry]
        self._clear(2 * (self.mask + 1))
        for entry in held:
            self._place(entry)

    def live(self, schema: pa.Schema) -> pa.RecordBatch:
        """A row of digest, smallest id and count for every live digest."""
        columns = zip(*filter(None, self.entries))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _merge(batches: Iterator[pa.RecordBatch], most: float = float("inf")) -> Iterator[pa.RecordBatch]:
    """Run rows ``(digest, first_id, copies)`` through an index; 0 copies delete the digest.

    The index is handed on and begun anew whenever it holds ``most`` digests.
    """
    index, schema = DigestIndex(), None
    for batch in batches:
        schema = batch.schema
        for digest, first, copies in zip(*(batch[name].to_pylist() for name in ("digest", "first_id", "copies"))):
            if copies:
                index.add(digest, first, copies)
            else:
                index.delete(digest)
        if index.size >= most:
            yield index.live(schema)
            index = DigestIndex()
    if index.size:
        yield index.live(schema)


def _merge_within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merge(batches, LIVE_DIGESTS)


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with each run of ASCII white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", " "), 256))


def live_digests(added: DataFrame, live: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Bring an index of digests up to date.

    ``added`` holds a row ``(digest, first_id)`` per new document, ``live`` an
    earlier result of this function and ``removed`` digests of withdrawn texts,
    which are deleted before the new ones are added. Returns a row ``(digest,
    first_id, copies)`` per live digest; null ids count, but are never first
    unless a digest has no other.

    Equal digests are merged inside each task before the shuffle, so a text
    that a third of the documents share costs a row per task. Then every
    partition keeps an index of its own digests, about ``LIVE_DIGESTS`` each.
    """
    kind = added.schema["first_id"].dataType.simpleString()
    schema = f"digest binary, first_id {kind}, copies bigint"
    merged = added.select("digest", "first_id", F.lit(1).cast("bigint").alias("copies"))
    rows = merged.mapInArrow(_merge_within_task, schema).withColumn("turn", F.lit(2))
    if live is not None:
        rows = rows.union(live.select("digest", "first_id", "copies", F.lit(0)))
    if removed is not None:
        rows = rows.union(removed.select("digest", F.lit(None).cast(kind), F.lit(0).cast("bigint"), F.lit(1)))
    total = added.count() + (live.count() if live is not None else 0)
    least = int(added.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.repartition(max(least, math.ceil(total / LIVE_DIGESTS)), "digest")
        .sortWithinPartitions("turn")
        .drop("turn")
        .mapInArrow(_merge, schema)
    )


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find documents whose texts are equal but for the kind and length of white space.

    Returns a row per input row: the id, ``keep_id`` (smallest id with the same
    text), ``group_size`` (rows with the text), ``kept`` (whether the row has
    that id) and ``digest``. Null texts count as empty, and all empty texts are
    equal. Rows without an id are kept only where no row with the text has one.
    Rows that repeat both id and text are all marked kept. Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = materialize(docs.select(F.col(id_column).alias("id"), text_digest(F.col(text_column)).alias("digest")), "digests")
    shared = live_digests(rows.select("digest", F.col("id").alias("first_id"))).filter("copies > 1")
    keep = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("first_id"))
    return rows.join(shared, "digest", "left").select(
        F.col("id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without later copies: of equal texts, one row with the smallest id stays, whole."""
    found = materialize(exact_duplicates(docs, id_column, text_column).filter("group_size > 1"), "copies")
    digest = text_digest(F.col(text_column))
    dropped = found.filter("not kept").select(F.col(id_column).alias("id"), "digest").distinct()
    left = rows_without(docs, dropped, id_column, (digest, "digest"))
    repeated = found.filter("kept").groupBy(id_column, "digest").count().filter("count > 1")
    if repeated.isEmpty():
        return left
    return left.withColumn("_digest", digest).dropDuplicates([id_column, "_digest"]).drop("_digest")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts in the whole ``documents`` table."""
    found = exact_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
