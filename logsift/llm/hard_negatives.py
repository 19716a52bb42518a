"""Hard negatives: vectors of another label that score close to an anchor's best ones of its own label.

Vectors are rounded to whole steps and scored by their exact inner product.
An anchor's components are taken eight at a time, and the sums of all 256
subsets of each eight are written down once. A candidate is stored by its bits:
one byte tells which of eight components have a given bit set. Looking the bytes
up in the anchor's tables, and adding the results shifted by their bit's place, gives the score
without a multiplication.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.session import materialize, new_state_path
from logsift.sources.fs import delete_at_exit

# Anchors that meet all candidates in one pass over them; this bounds what is sent to every task.
ANCHORS = 4096
# Anchors whose tables are looked up together, and the candidates scored at a time.
TABLE_ANCHORS = 256
SCORED_ROWS = 512


class Scorer:
    """Exact inner products of whole-numbered ``anchors`` with packed candidates."""

    def __init__(self, anchors: np.ndarray, bits: int):
        count, size = anchors.shape
        self.bits, self.groups = bits, -(-size // 8)
        small = 2 * (bits - 1) + size.bit_length() < 31
        padded = np.zeros((count, 8 * self.groups), np.int32 if small else np.int64)
        padded[:, :size] = anchors
        self.tables = []
        for first in range(0, count, TABLE_ANCHORS):
            parts = padded[first : first + TABLE_ANCHORS].T.reshape(self.groups, 8, -1)
            sums = np.zeros((self.groups, 256, parts.shape[2]), padded.dtype)
            for i in range(8):
                sums[:, 1 << i : 2 << i] = sums[:, : 1 << i] + parts[:, i : i + 1]
            self.tables.append(sums)

    def scores(self, packed: np.ndarray, table: int) -> np.ndarray:
        """Scores of the candidates (rows) with the anchors (columns) of one table."""
        sums = self.tables[table]
        planes = packed.reshape(len(packed), self.bits, self.groups)
        total = np.zeros((len(packed), sums.shape[2]), sums.dtype)
        found = np.empty_like(total)
        for bit in reversed(range(self.bits)):
            total <<= 1
            # The highest bit of a number tells that it is negative.
            add = np.subtract if bit == self.bits - 1 else np.add
            for group in range(self.groups):
                np.take(sums[group], planes[:, bit, group], axis=0, out=found, mode="clip")
                add(total, found, out=total)
        return total


def pack(vectors: np.ndarray, bits: int) -> np.ndarray:
    """A row of bytes for each whole-numbered vector: for every bit, that bit of eight components a byte."""
    planes = (vectors[:, None, :] >> np.arange(bits)[None, :, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little").reshape(len(vectors), -1)


class _Best:
    """The ``k`` best ``(score, id)`` of every column, by score and then the smaller id."""

    def __init__(self, columns: int, k: int):
        self.k, self.least = k, np.full(columns, np.iinfo(np.int64).min)
        self.column, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def offer(self, columns: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        column, score = np.append(self.column, columns), np.append(self.score, scores)
        found = np.append(self.id, ids)
        order = np.lexsort((found, -score, column))
        column, score, found = column[order], score[order], found[order]
        place = np.arange(len(column)) - np.searchsorted(column, column)
        kept = place < self.k
        self.column, self.score, self.id = column[kept], score[kept], found[kept]
        last = place == self.k - 1
        self.least[column[last]] = score[last]


def _listed(column: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of ``width``, filled up with zeros."""
    values, sizes = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    rows = np.repeat(np.arange(len(column)), sizes)
    out[rows, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _search(
    index: DataFrame, anchors: pa.Table, width: int, bits: int, k: int, same: bool, bounds: np.ndarray
) -> DataFrame:
    """For each anchor and bound, the ``k`` best candidates of every task: ``anchor, bound, id, score``.

    ``same`` tells whether candidates have the anchor's label or another one;
    ``bounds (anchors, number, 2)`` are the least and greatest scores allowed.
    """
    own = anchors["id"].to_numpy(), anchors["label"].to_numpy(), _listed(anchors["vector"].combine_chunks(), width)
    shared = index.sparkSession.sparkContext.broadcast((*own, bounds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, labels, vectors, bounds = shared.value
        scorer, number = Scorer(vectors, bits), bounds.shape[1]
        best = [_Best(number * table.shape[2], k) for table in scorer.tables]
        step = 64
        for batch in batches:
            ids, label = batch["id"].to_numpy(), batch["label"].to_numpy()
            packed = np.frombuffer(b"".join(batch["bits"].to_pylist()), np.uint8).reshape(len(ids), -1)
            first = 0
            while first < len(ids):
                part = slice(first, first + step)
                first, step = first + step, min(SCORED_ROWS, 2 * step)
                for table, found in enumerate(best):
                    some = slice(table * TABLE_ANCHORS, (table + 1) * TABLE_ANCHORS)
                    scores = scorer.scores(packed[part], table)
                    fits = (label[part, None] == labels[None, some]) == same
                    if same:
                        fits &= ids[part, None] != anchor_ids[None, some]
                    for bound in range(number):
                        low = np.maximum(bounds[some, bound, 0], found.least[bound::number])
                        row, column = np.nonzero(fits & (scores >= low) & (scores <= bounds[some, bound, 1]))
                        if len(row):
                            found.offer(column * number + bound, scores[row, column], ids[part][row])
        for table, found in enumerate(best):
            anchor = anchor_ids[found.column // number + table * TABLE_ANCHORS]
            columns = (anchor, (found.column % number).astype(np.int32), found.id, found.score)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor", "bound", "id", "score"])

    return index.mapInArrow(run, "anchor bigint, bound int, id bigint, score bigint")


def _first(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all tasks with their ``rank``."""
    order = Window.partitionBy("anchor", "bound").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    steps: int = 256,
) -> DataFrame:
    """For every anchor and each of its best rows of its own label, the best rows of other labels that score less.

    Every component is rounded down to whole ``1 / steps``; scores are inner
    products of these whole numbers, exact while they fit in 64 bits. An
    anchor's ``positives`` are the best other rows of its label. For each, the
    first ``negatives`` rows of other labels are returned whose score is within
    ``percent`` of the positive's. Ties go to the smaller id, which is a whole number.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. All anchors meet all rows, a block of anchors at a time;
    a task keeps only its best rows for each anchor.

    Rows with a null id, label or vector, or with null or non-finite
    components, take no part. Shorter vectors count as filled up with zeros. Of
    anchors with one id, the one with the smallest label and vector counts. An empty
    table gives an empty result; other columns are not looked at.
    """
    spark = rows.sparkSession

    def usable(table: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        some = table.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).alias("label"), vector.alias("vector"))
        some = some.filter("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").filter(finite)
        return some.select("id", F.xxhash64("label").alias("label"), F.transform("vector", lambda x: F.floor(x * steps)).alias("vector"))

    asked = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("x")).select("id", "x.*")
    asked = materialize(asked, "anchors")
    count = asked.count()
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if not count:
        return spark.createDataFrame([], schema)
    used = usable(rows)
    reach = F.greatest(F.array_max("vector"), -F.array_min("vector") - 1)
    size, most, width = used.agg(F.count("*"), F.max(reach), F.max(F.size("vector"))).first()
    bits, width = int(most or 0).bit_length() + 1, max(width or 0, 1)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [row.tobytes() for row in pack(_listed(batch["vector"], width), bits)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(data, pa.binary())], ["id", "label", "bits"])

    tasks = max(1, min(3 * spark.sparkContext.defaultParallelism, math.ceil(size / SCORED_ROWS)))
    index = materialize(used.mapInArrow(packed, "id bigint, label bigint, bits binary").repartition(tasks, "id"), "candidate-bits")

    out = new_state_path(spark, "hard-negatives")
    blocks = math.ceil(count / ANCHORS)
    for block in range(blocks):
        some = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
        anywhere = np.tile(np.array([[np.iinfo(np.int64).min, np.iinfo(np.int64).max]]), (len(some), 1, 1))
        good = _first(_search(index, some, width, bits, positives, True, anywhere), positives).toArrow()
        place = np.searchsorted(some["id"].to_numpy(), good["anchor"].to_numpy()), good["rank"].to_numpy() - 1
        scores = good["score"].to_numpy()
        bounds = np.tile(np.array([1, 0]), (len(some), positives, 1))
        bounds[place] = np.stack([-(-scores * percent[0] // 100), scores * percent[1] // 100], 1)
        found = _first(_search(index, some, width, bits, negatives, False, bounds), negatives)
        named = spark.createDataFrame(good).select(
            "anchor", (F.col("rank") - 1).alias("bound"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
        )
        joined = found.join(F.broadcast(named), ["anchor", "bound"])
        joined.select(
            F.col("anchor").alias("anchor_id"),
            "positive_id",
            "rank",
            F.col("id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(out)
    delete_at_exit(spark, out)
    return spark.read.schema(schema).parquet(out)
