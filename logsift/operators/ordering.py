"""Order-dependent checks within a file, computed without one task per file.

"The greatest value among earlier lines of the same file" is a running
maximum. A window over a whole file would put a file holding a third of all
lines into one task, so the running maximum is split: lines are cut into
fixed-size blocks of line numbers, each block's maximum is carried forward
over the (far fewer) earlier blocks, and inside a block the window only spans
that block. The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.session import materialize as materialize_table

BLOCK_LINES = 100_000


def max_before(
    df: DataFrame,
    group: str,
    order: str,
    value: str | Column,
    out: str = "max_before",
    block: int = BLOCK_LINES,
    materialize: bool = True,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``group`` with a smaller ``order``.

    Rows with a NULL ``value`` are kept but do not count. NULL when no earlier
    row has a value. A struct that begins with ``order`` carries the last earlier
    row that has one forward, with all its fields. The input is read by two branches (block maxima and the
    windows inside blocks); with ``materialize`` it is computed once and
    written as a table to the session's shared checkpoint folder, so an
    expensive upstream parse is not run twice. Pass narrow rows.
    """
    value = F.col(value) if isinstance(value, str) else value
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block))).withColumn("_value", value)
    if materialize:
        blocked = materialize_table(blocked, "running-max")
    per_block = blocked.groupBy(group, "_block").agg(F.max("_value").alias("_block_max"))
    carried = per_block.select(
        group,
        "_block",
        F.max("_block_max")
        .over(
            Window.partitionBy(group)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        .alias("_carry"),
    )
    within = Window.partitionBy(group, "_block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = blocked.withColumn("_local", F.max("_value").over(within))
    return (
        local.join(carried, [group, "_block"], "left")
        .withColumn(out, F.greatest(F.col("_carry"), F.col("_local")))
        .drop("_block", "_value", "_carry", "_local")
    )


def total_before(
    df: DataFrame, order: Sequence[str | Column], value: str | Column, out: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before each one, in ``order`` within ``groups``.

    With a value of 1 this is the row's position, from 0. The rows are sorted
    across all tasks and written once as consecutive blocks, each with its
    number; the sums of whole blocks are carried forward, so neither one group
    nor all rows ever meet in one task. Sorting reads ``df`` twice and keeps
    rows of equal order together: pass narrow rows that were written before,
    and an order with few ties.
    """
    keys = [F.col(name) for name in groups]
    value = F.col(value) if isinstance(value, str) else value
    ranged = df.withColumn("_value", value).repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    blocks = materialize_table(ranged.withColumn("_block", F.spark_partition_id()), "running-total")
    sums = blocks.groupBy(*groups, "_block").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(
        F.col("_block").alias("_at"),
        *[F.col(name).alias(f"_group{i}") for i, name in enumerate(groups)],
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried"),
    )
    same = F.col("_block") == F.col("_at")
    for i, name in enumerate(groups):
        same &= F.col(name).eqNullSafe(F.col(f"_group{i}"))
    within = Window.partitionBy(*groups, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = blocks.withColumn("_inside", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return inside.join(carried, same).withColumn(out, F.col("_carried") + F.col("_inside")).select(*df.columns, out)
