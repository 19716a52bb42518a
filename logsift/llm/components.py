"""Connected components of an edge table, for graphs of any size and degree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges (a, b)`` with the smallest node it can reach.

    Returns ``node, component`` for the nodes that are not their own smallest;
    every other node is its own component. Loops, repeated edges and an empty
    table are fine; edges with a null end are ignored.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at its smallest one, then its smaller neighbours too. The number
    of rounds grows with the logarithm of the longest path. Minima are combined
    before each shuffle, and a node with very many edges is an ordinary skewed
    join, which adaptive execution splits.
    """
    down = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = materialize(down.distinct(), "components")
    state = _state(current)
    while True:
        both = current.union(current.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        current = materialize(small.filter("a != b").distinct(), "components")
        before, state = state, _state(current)
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
