"""Joins that leave most rows of a wide table where they are.

A table of texts is costly to shuffle. When only few of its ids matter, a bit
map of their hashes, which has a fixed size, is broadcast and shows which rows
can match; only these are joined. With very many ids the map fills up, and the
join is an ordinary one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The map has at most this many rows of 64 bits, about 2 MB.
MAP_ROWS = 1 << 17


def _place(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(MAP_ROWS))


def _bit(column: str) -> Column:
    return F.pmod(F.xxhash64(column, F.lit(1)), F.lit(64)).cast("int")


def _marked(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Add ``_possible``: false only where the row's id is certainly not in ``ids (id)``."""
    bits = ids.select(_place("id").alias("_place"), F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit("id")).alias("_bit"))
    bits = bits.groupBy("_place").agg(F.bit_or("_bit").alias("_bits"))
    joined = rows.join(F.broadcast(bits), _place(column) == F.col("_place"), "left")
    possible = F.coalesce(F.getbit("_bits", _bit(column)) == 1, F.lit(False))
    return joined.withColumn("_possible", possible).drop("_place", "_bits")


def rows_with(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is in ``ids (id)``, which has each id once."""
    return _marked(rows, ids, "id").filter("_possible").drop("_possible").join(ids, "id")


def rows_without(rows: DataFrame, dropped: DataFrame, column: str, *more: tuple) -> DataFrame:
    """The rows whose ``column`` equals no ``id`` of ``dropped``.

    ``more`` are further pairs of an expression over ``rows`` and a column of
    ``dropped`` that must be equal too. Null ids equal each other.
    """
    marked = _marked(rows, dropped.select("id"), column)
    dropped = dropped.withColumnsRenamed({name: f"_{name}" for name in dropped.columns})
    same = F.col(column).eqNullSafe(F.col("_id"))
    for own, name in more:
        same &= own.eqNullSafe(F.col(f"_{name}"))
    rest = marked.filter("_possible").join(dropped, same, "left_anti")
    return marked.filter("not _possible").union(rest).drop("_possible")
