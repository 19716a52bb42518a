"""Mixing sources of documents to target weights.

A source's target is its share of all words by weight, up to a few times what it
has. Every document is due a number of copies: the whole ones are certain, and
the rest is its chance to be taken once more. These chances are settled by a
random order. A document comes early in it by its random odds divided by the odds
of its chance, so the first ones are a sample in which each has its own chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.ordering import total_before
from logsift.session import materialize
from logsift.sources.tables import read_table

# No document is taken more often than this.
MOST_COPIES = 3
# Documents of similar size are sampled together, the largest first. Sizes of one class differ by up to this factor.
CLASS_STEP = 4


def _with(rows: DataFrame, found: DataFrame, group: str, how: str = "inner") -> DataFrame:
    """Add the columns of ``found``, which has one row per ``group``; a null group is one too."""
    named = found.withColumnRenamed(group, "_group")
    return rows.join(named, F.col(group).eqNullSafe(F.col("_group")), how).drop("_group")


def _levels(shares: DataFrame, group: str) -> DataFrame:
    """``group, level`` so that each group's shares, ``weight * level`` but at most ``most``, add up to its ``total``.

    What the limited shares leave raises the level of the others, until no more become limited.
    """
    levels = shares.groupBy(group).agg(F.try_divide(F.max("total"), F.sum("weight")).alias("level"), F.lit(0).alias("before"))
    full = F.col("weight") * F.col("level") >= F.col("most")
    left = F.max("total") - F.sum(F.when(full, F.col("most")).otherwise(0.0))
    while True:
        raised = F.try_divide(left, F.sum(F.when(~full, F.col("weight"))))
        found = _with(shares, levels, group).groupBy(group).agg(
            F.coalesce(raised, F.max("level"), F.lit(0.0)).alias("level"), F.count_if(full).alias("now"), F.max("before").alias("before")
        )
        found = materialize(found, "mixing-levels")
        if found.filter("now > before").isEmpty():
            return found.select(group, "level")
        levels = found.select(group, "level", F.col("now").alias("before"))


def mix(
    rows: DataFrame,
    weights: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
    preference: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (0 to 3): how often the mix takes each row.

    ``weights (source, weight)`` has the weight of every source, above 0. Sources
    share the size of all rows by weight. A target stops at three times its
    source's size, and the others share what is left. ``preference`` names a
    column of factors above 0 by which a document is due more copies than
    others of its source. Sizes below 1 are 0, as are null ones.

    Each source's sample has a fixed size: large documents are drawn first, and
    smaller ones make up for what whole documents miss, so a source ends within
    about its smallest documents of its target. The order depends on ids and
    ``seed`` only, so reruns agree.

    A null source is a source like others. Rows without an id, repeated ids and
    repeated rows are taken row by row. An empty table gives an empty result;
    columns of the added names are replaced. ``rows`` is read several times and
    sorted: pass narrow rows that are stored.
    """
    names = [name for name in rows.columns if name.lower() not in ("source_size", "target", "copies")]
    rows = rows.select(*(F.col(f"`{name}`") for name in names), F.col(source_column).alias("_source"))
    size = F.greatest(F.coalesce(F.col(size_column), F.lit(0)), F.lit(0)).cast("bigint")
    factor = F.col(preference).cast("double") if preference else F.lit(1.0)
    rows = rows.withColumn("_size", size).withColumn("_factor", factor)

    sizes = rows.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    named = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    sources = materialize(_with(sizes, named, "_source").withColumn("_all", F.lit(0)), "mixing-sources")
    total = sources.groupBy("_all").agg(F.sum("source_size").cast("double").alias("total"))
    most = (MOST_COPIES * F.col("source_size")).cast("double")
    level = _levels(sources.join(total, "_all").withColumn("most", most), "_all")
    target = F.least(most, F.col("weight") * F.col("level")).alias("target")
    sources = sources.join(level, "_all").select("_source", "source_size", target)
    if preference:
        shares = _with(rows, sources, "_source").select(
            "_source",
            F.col("target").alias("total"),
            (F.col("_size") * F.col("_factor")).alias("weight"),
            (F.col("_size") * MOST_COPIES).cast("double").alias("most"),
        )
        sources = _with(sources, _levels(shares, "_source"), "_source")
    else:
        sources = sources.withColumn("level", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    due = F.least(F.lit(float(MOST_COPIES)), F.col("_factor") * F.col("level"))
    rows = _with(rows, sources, "_source").withColumn("copies", F.floor(due).cast("int")).withColumn("_chance", due - F.floor(due))
    return _sampled(rows, id_column, seed).select(*names, "source_size", "target", "copies")


def _sampled(rows: DataFrame, id_column: str, seed: int) -> DataFrame:
    """Add one to ``copies`` of the rows that a sample with ``_chance`` holds; see :func:`mix`."""
    random = (F.shiftrightunsigned(F.xxhash64(F.col(id_column), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    odds = F.try_divide(random / (1 - random), F.col("_chance") / (1 - F.col("_chance")))
    size_class = F.floor(F.log(float(CLASS_STEP), F.greatest(F.col("_size"), F.lit(1)))).cast("int")
    rows = rows.withColumn("_class", size_class).withColumn("_order", F.coalesce(odds, F.lit(float("inf"))))
    rows = materialize(rows, "mixing-chances")
    placed = total_before(rows, ["_order", id_column, "_size"], "_size", "_before", ["_source", "_class"])
    placed = materialize(placed, "mixing-order")
    expected = placed.groupBy("_source", "_class").agg(F.sum(F.col("_chance") * F.col("_size")).alias("expected"))
    expected = materialize(expected, "mixing-expected")

    # A row belongs to the sample if most of it lies before the cut of its source and class.
    taken = F.col("_before") + F.col("_size") / 2 <= F.col("cut")
    used = F.max(F.when(taken, F.col("_before") + F.col("_size"))).alias("used")
    state = expected.select("_source", F.lit(0.0).alias("missed")).distinct()
    cuts = expected.select("_source", "_class", F.lit(0.0).alias("cut"), F.lit(0.0).alias("missed")).limit(0)
    for (number,) in expected.select("_class").distinct().orderBy(F.desc("_class")).collect():
        # What larger documents missed is added to what is expected of this class.
        one = expected.filter(F.col("_class") == number).select("_source", "expected")
        due = _with(state, one, "_source", "left").withColumn("cut", F.coalesce("expected", F.lit(0.0)) + F.col("missed"))
        due = due.select("_source", "cut")
        sums = _with(placed.filter(F.col("_class") == number), due, "_source").groupBy("_source").agg(used)
        missed = F.col("cut") - F.coalesce("used", F.lit(0))
        state = _with(due, sums, "_source", "left").select("_source", F.lit(number).alias("_class"), "cut", missed.alias("missed"))
        state = materialize(state, "mixing-cuts")
        cuts = cuts.union(state)
    cuts = cuts.select(F.struct("_source", "_class").alias("_part"), "cut")
    joined = _with(placed.withColumn("_part", F.struct("_source", "_class")), cuts, "_part")
    return joined.withColumn("copies", F.col("copies") + F.when(taken & (F.col("_chance") > 0), 1).otherwise(0))


def cycled_weights(rows: DataFrame, source_column: str = "source", cycle: int = 3) -> DataFrame:
    """``source, weight``: weights 1 to ``cycle`` in turn for the sources in order of their code points, null last."""
    sources = materialize(rows.select(F.col(source_column).alias("source")).distinct(), "mixing-sources")
    placed = total_before(sources, [F.col("source").asc_nulls_last()], F.lit(1), "place")
    return placed.select("source", (F.col("place") % cycle + 1).alias("weight"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table mixed by source, sources weighing 1, 2, 3 in turn; sizes count words."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "source", "text")
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sized = materialize(docs.select("doc_id", "source", words.alias("size")), "document-sizes")
    mixed = mix(sized, cycled_weights(sized))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
