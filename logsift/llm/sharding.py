"""Shards of bounded size by extendible hashing.

A directory maps the leading bits of a row's address to a shard. It starts with
one shard for everything; only shards above the size limit are split, on one
more bit, so each shard has as many bits as its own rows need.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.session import materialize, new_state_path
from logsift.sources.fs import delete_at_exit
from logsift.sources.tables import read_table

SHARD_BYTES = 64 << 20
ADDRESS_BITS = 62
KEY_BITS = 31
# Bits that are looked at in one pass.
PASS_BITS = 8


def _leaves(cells: DataFrame, first: int, last: int, limit: int) -> DataFrame:
    """Shards among the groups of rows that share their first ``first`` to ``last`` bits.

    ``cells (cell, bytes)`` has the rows' size by their first ``last`` bits. A
    shard is a group within the limit whose parent, a bit shorter, exceeds it;
    at the last possible bit every group is one. Returns ``cell`` and its
    ``shard (id, bytes)``, for cells that are in one.
    """
    prefixes = cells.withColumn("depth", F.explode(F.sequence(F.lit(first), F.lit(last)))).withColumn(
        "prefix", F.expr(f"shiftright(cell, {last} - depth)")
    )
    sizes = prefixes.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"))
    small = F.col("bytes") <= limit
    if last == ADDRESS_BITS:
        small |= F.col("depth") == last
    fitting = prefixes.drop("bytes").join(sizes.filter(small), ["depth", "prefix"])
    best = fitting.groupBy("cell").agg(F.min(F.struct("depth", "prefix", "bytes")).alias("x"))
    bits = F.when(F.col("x.depth") == 0, "").otherwise(F.lpad(F.bin("x.prefix"), F.col("x.depth"), F.lit("0")))
    return best.select("cell", F.struct(bits.alias("id"), "x.bytes").alias("shard"))


def _directory(sizes: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """``(bits, cells with their shards)`` of every pass over ``sizes (address, bytes)``.

    The first pass covers all addresses, a later one all below the cells that
    are still too large, whether or not a row has them.
    """
    spark = sizes.sparkSession
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    first, last = 0, min(ADDRESS_BITS, max(0, math.ceil(math.log2(max(total, 1) / limit))) + 3)
    every = spark.range(1 << last).withColumnRenamed("id", "cell")
    passes = []
    while True:
        summed = sizes.groupBy(F.shiftright("address", ADDRESS_BITS - last).alias("cell")).agg(F.sum("bytes").alias("bytes"))
        cells = materialize(every.join(summed, "cell", "left").fillna(0, "bytes"), "shard-cells")
        passes.append((last, materialize(_leaves(cells, first, last, limit), "shard-directory")))
        large = cells.filter(F.col("bytes") > limit)
        if last == ADDRESS_BITS or large.isEmpty():
            return passes
        first, before, last = last + 1, last, min(ADDRESS_BITS, last + PASS_BITS)
        below = 1 << (last - before)
        every = large.select(F.explode(F.sequence(F.col("cell") * below, F.col("cell") * below + below - 1)).alias("cell"))


def assign_shards(rows: DataFrame, key: str, size: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard_id`` (the shard's bits as text), ``shard_bytes`` and ``n_bytes`` to every row.

    ``size`` names the column with a row's bytes (null: 0). The first 31 bits of
    an address come from the hash of ``key``, so rows with one key stay together
    while they fit; the next 31 come from a number of the row, so a key of any
    size is split. No shard exceeds ``limit``, except one that is a single row
    above it. Null keys are a key like others. Repeated rows are kept. An empty
    table gives an empty result; columns of the added names are replaced.

    Only addresses and sizes are written to lay out the shards. The rows
    themselves are read again with the result, so pass stored ones: their numbers
    are then the same each time. No row is ever lost if they are not, but a
    shard may then be larger than the limit.
    """
    key_bits = F.expr(f"shiftrightunsigned(xxhash64(`{key}`), {64 - KEY_BITS})")
    row_bits = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - KEY_BITS)
    named = rows.drop("shard_id", "shard_bytes").withColumn("n_bytes", F.coalesce(F.col(size), F.lit(0)).cast("bigint"))
    placed = named.withColumn("_address", F.shiftleft(key_bits, KEY_BITS) + row_bits)
    sizes = materialize(placed.select(F.col("_address").alias("address"), F.col("n_bytes").alias("bytes")), "shard-addresses")
    shards = []
    for number, (bits, cells) in enumerate(_directory(sizes, limit)):
        cells = cells.withColumnsRenamed({"cell": f"_cell{number}", "shard": f"_shard{number}"})
        placed = placed.join(cells, F.shiftright("_address", ADDRESS_BITS - bits) == F.col(f"_cell{number}"), "left")
        shards.append(F.col(f"_shard{number}"))
    shard = F.coalesce(*shards)
    return placed.select(*(F.col(f"`{name}`") for name in named.columns), shard["id"].alias("shard_id"), shard["bytes"].alias("shard_bytes"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows of :func:`assign_shards` to one folder per shard.

    There are as many tasks as shards, so each writes about one. Null values,
    repeated rows and all columns are kept; no rows make an empty folder.
    """
    shards = sharded.select("shard_id").distinct().count()
    sharded.repartition(max(1, shards), "shard_id").write.partitionBy("shard_id").parquet(path)


def read_shards(sharded: DataFrame, path: str) -> DataFrame:
    """The rows that :func:`write_shards` wrote to ``path`` from ``sharded``, with the same columns.

    Shard ids stay text, and the id of an only shard, which has no bits, stays empty.
    """
    rows = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    return rows.withColumn("shard_id", F.coalesce("shard_id", F.lit(""))).select(sharded.columns)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole ``documents`` table in shards of at most 64 MB of text; returns the shard each document is in."""
    docs = read_table(spark, tables_dir, "documents").withColumn("n_bytes", F.octet_length("text"))
    sharded = assign_shards(docs, "doc_id", "n_bytes")
    path = new_state_path(spark, "document-shards")
    write_shards(sharded, path)
    delete_at_exit(spark, path)
    return read_shards(sharded, path).select("doc_id", "n_bytes", "shard_id", "shard_bytes")
