"""Near-duplicate documents by SetSketch registers, banding and full comparison.

Every document becomes a set of five-word shingles, and every set a sketch of
128 registers. A register holds a minimum of exponentially distributed hash
values, rounded down to an exponentially spaced scale and truncated at its
ends. Registers of a union are the larger of the registers of its parts, and
two sets agree in a register about as often as their Jaccard similarity, so
equal runs of registers (bands) find candidates, and the numbers of larger,
smaller and equal registers estimate the similarity by likelihood. What remains
is compared on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.components import connected_components
from logsift.llm.membership import rows_with
from logsift.llm.words import mix, shingle_sets, text_slices, word_hashes
from logsift.session import materialize
from logsift.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
REGISTERS = 128
# 32 bands of 4 registers: a pair at the similarity limit shares no band once in 200,000 times.
BAND = 4
BASE = 1.001
RATE = 20.0
TOP = 2**16 - 1
# A pair is compared in full unless its estimate is four standard errors below the limit.
MARGIN = 4 * (0.75 * 0.25 / REGISTERS) ** 0.5
# Groups are split into tiles of at most this many documents of either side.
BLOCK = 512
COLUMNS = 4096
_STEPS = np.random.default_rng(11).integers(0, 2**32, (2, REGISTERS), np.uint32) | np.uint32(1)


def registers_of(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The registers of every set: one row of ``REGISTERS`` 16-bit values per set, 0 for an empty one."""
    out = np.zeros((len(counts), REGISTERS), np.uint16)
    filled = counts > 0
    if not filled.any():
        return out
    starts = (np.cumsum(counts) - counts)[filled]
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    lowest = np.empty((len(starts), REGISTERS), np.uint32)
    for i in range(REGISTERS):
        lowest[:, i] = np.minimum.reduceat(short * _STEPS[0, i] + _STEPS[1, i], starts)
    exponential = -np.log1p(-(lowest + 0.5) / 2.0**32) / RATE
    out[filled] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP)
    return out


def may_be_similar(higher: np.ndarray, lower: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether the likeliest Jaccard similarity of each pair is near the limit or above.

    ``higher`` and ``lower`` count the registers in which set a lies above or
    below set b; the set sizes are known. The likelihood of these counts has
    one maximum, so that lies above a similarity where it still rises.
    """
    similarity = SIMILARITY_PERCENT / 100 - MARGIN
    share_a = size_a / (size_a + size_b)
    share_b = 1 - share_a
    only_a, only_b = share_a - share_b * similarity, share_b - share_a * similarity
    possible = (only_a > 0) & (only_b > 0)
    only_a, only_b = np.where(possible, only_a, 0.5), np.where(possible, only_b, 0.5)
    step = (BASE - 1) / BASE
    chance_a, chance_b = (-np.log1p(-x * step) / np.log(BASE) for x in (only_a, only_b))
    slope_a, slope_b = (share * step / np.log(BASE) / (1 - x * step) for share, x in ((share_b, only_a), (share_a, only_b)))
    equal = REGISTERS - higher - lower
    rises = equal * (slope_a + slope_b) / np.maximum(1 - chance_a - chance_b, 1e-9)
    return possible & (rises >= higher * slope_a / chance_a + lower * slope_b / chance_b)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            hashes, counts = shingle_sets(*word_hashes(data, offsets), SHINGLE_WORDS)
            sums = np.zeros((2, len(counts)), np.uint64)
            ends = np.concatenate(([0], np.cumsum(counts)))
            for row, values in enumerate((hashes, mix(hashes + np.uint64(1)))):
                totals = np.zeros(len(values) + 1, np.uint64)
                np.cumsum(values, out=totals[1:])
                sums[row] = totals[ends[1:]] - totals[ends[:-1]]
            packed = registers_of(hashes, counts).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(counts)),
                    pa.array(counts.astype(np.int64)),
                    *(pa.array(x.view(np.int64)) for x in sums),
                    pa.ListArray.from_arrays(
                        np.arange(0, packed.size + 1, packed.shape[1], dtype=np.int32), packed.ravel()
                    ),
                ],
                ["id", "n", "key_1", "key_2", "registers"],
            )


def _unpacked(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().view(np.uint16).reshape(len(column), REGISTERS)


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose registers allow the similarity."""
    for batch in batches:
        if not batch.num_rows:
            continue
        one, two = _unpacked(batch["registers_a"]), _unpacked(batch["registers_b"])
        likely = may_be_similar(
            (one > two).sum(1), (one < two).sum(1), batch["n_a"].to_numpy(), batch["n_b"].to_numpy()
        )
        yield batch.select(["a", "b"]).filter(pa.array(likely))


def _across(rows: pd.DataFrame) -> pd.DataFrame:
    """One link for each two components that a pair within this tile joins.

    Shared shingles of all pairs are counted at once, as products of 0/1
    matrices with a row per document and a column per shingle.
    """
    ids, component = rows["node"].to_numpy(), rows["component"].to_numpy()
    sets = list(_sets(pa.array(rows["text"])))
    sizes = np.array([len(own) for own in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(uses > 1) - 1
    row, column = np.repeat(np.arange(len(ids)), sizes)[uses[column] > 1], common[column[uses[column] > 1]]
    shared = np.zeros((len(ids), len(ids)), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        here = (column >= first) & (column < first + COLUMNS)
        holds = np.zeros((len(ids), COLUMNS), np.float32)
        holds[row[here], column[here] - first] = 1
        shared += holds @ holds.T
    similar = 100 * shared >= SIMILARITY_PERCENT * (sizes[:, None] + sizes - shared)
    one, two = np.nonzero(np.triu(similar & (component[:, None] != component), 1))
    return pd.DataFrame({"a": component[one], "b": component[two]}).drop_duplicates()


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of every text."""
    for _, data, offsets in text_slices(column):
        hashes, counts = shingle_sets(*word_hashes(data, offsets), SHINGLE_WORDS)
        yield from np.split(hashes, np.cumsum(counts)[:-1])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the leading ones of its group, which come first."""
    group, leaders = None, []
    for batch in batches:
        keys = list(zip(batch["a"].to_pylist(), batch["part"].to_pylist()))
        follows, ids = batch["follows"].to_pylist(), batch["id"].to_pylist()
        pairs = []
        for key, later, own_id, own in zip(keys, follows, ids, _sets(batch["text"])):
            if key != group:
                group, leaders = key, []
            if not later:
                leaders.append(own.copy())
            elif any(_similar(own, leader) for leader in leaders):
                pairs.append((key[0], own_id))
        yield pa.RecordBatch.from_arrays(
            [pa.array([p[i] for p in pairs], batch["id"].type) for i in (0, 1)], ["a", "b"]
        )


def _similar(one: np.ndarray, two: np.ndarray) -> bool:
    if not len(one) or not len(two):
        return False
    at = np.minimum(np.searchsorted(two, one), len(two) - 1)
    shared = int((two[at] == one).sum())
    return 100 * shared >= SIMILARITY_PERCENT * (len(one) + len(two) - shared)


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough.

    Texts of the b side travel once per pair. A document with many partners is
    split into parts of about ``BLOCK`` of them, each with a copy of its text.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    placed = pairs.join(parts, "a").select("a", F.expr("pmod(xxhash64(b), parts)").alias("part"), "b")
    wanted = placed.select("a", "part", F.col("b").alias("id"), F.lit(1).alias("follows")).union(
        placed.select("a", "part", F.col("a").alias("id"), F.lit(0).alias("follows")).distinct()
    )
    kind = texts.schema["id"].dataType.simpleString()
    return (
        texts.join(wanted, "id")
        .select("a", "part", "follows", "id", "text")
        .repartition("a", "part")
        .sortWithinPartitions("a", "part", "follows")
        .mapInArrow(_linked, f"a {kind}, b {kind}")
    )


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.75 or more.

    Returns one row per input row: the id, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id that links of similar documents lead to, its
    own included) and ``kept`` (whether the row has that id).

    Documents with equal sets are joined first and go on as one. In every group
    that shares a band, all are compared with the group's smallest id; then,
    between the components this makes, all likely pairs left in the group. So
    a large family of copies costs a comparison each, not one per pair.

    Null and white-space texts have an empty set and are linked with nothing.
    Texts under five words have their whole word sequence as the only shingle.
    Rows that repeat an id count as one document with the links of each. A row
    without an id joins the component of an equal set, else has none and is
    kept. Other columns are ignored; an empty table gives an empty result.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = materialize(
        rows.mapInArrow(
            _sketch, f"id {kind}, n bigint, key_1 bigint, key_2 bigint, registers array<bigint>"
        ),
        "sketches",
    )
    sets = materialize(
        sketches.filter("n > 0").groupBy("n", "key_1", "key_2", "registers").agg(F.min("id").alias("node")),
        "sketch-sets",
    )
    nodes = sets.filter("node is not null").select("node", "n", "registers")
    bands = nodes.select("node", F.posexplode("registers")).select(
        "node", F.xxhash64("pos", "col").alias("band")
    )
    groups = (
        bands.groupBy("band")
        .agg(F.count("*").alias("size"), F.min("node").alias("hub"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .filter("size > 1")
    )
    # Families of copies meet in many bands; each set of members is looked at once.
    groups = groups.groupBy("size", "hub", "members").agg(F.min("band").alias("band"))
    members = materialize(bands.join(groups.drop("members"), "band"), "band-members")
    texts = materialize(rows_with(rows, members.select(F.col("node").alias("id")).distinct()), "band-texts")

    def side(name: str) -> DataFrame:
        return nodes.select(
            F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("registers").alias(f"registers_{name}")
        )

    pairs = members.filter("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    likely = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_likely, f"a {kind}, b {kind}")
    found = connected_components(_confirmed(materialize(likely, "likely-pairs"), texts))

    label = F.coalesce("component", "node").alias("component")
    placed = members.filter("size > 2").join(found, "node", "left").select("band", "size", "hub", "node", label)
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    blocks = F.ceil(F.col("size") / BLOCK)
    tiles = (
        placed.join(mixed.filter("low != high").select("band"), "band")
        .join(texts.withColumnRenamed("id", "node"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )
    links = tiles.groupBy("band", "low", "high").applyInPandas(_across, f"a {kind}, b {kind}")
    labels = connected_components(links.union(found.select("node", "component")))

    labelled = (
        sets.select("n", "key_1", "key_2", "node").join(labels, "node", "left").select("n", "key_1", "key_2", label)
    )
    component = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component"))
    return (
        sketches.drop("registers")
        .join(labelled, ["n", "key_1", "key_2"], "left")
        .select(
            F.col("id").alias(id_column),
            F.col("n").alias("n_shingles"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("id")).alias("kept"),
        )
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text"))
