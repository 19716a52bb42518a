"""URL filter: a list of rules, and character language models for what no rule covers.

Two variable-order Markov models are counted, one over accepted URLs and one
over rejected URLs. A URL's score is the mean difference, per character, of the
log-probabilities that they give it. Everything is SQL functions over tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.session import materialize
from logsift.sources.tables import read_table

# Characters before the one that is predicted.
ORDER = 4
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host (A-Z only) and the path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, "(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(
        F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers a host, or a domain above it, and the start of the path; else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, start = rule.partition("/")
        covered = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(covered & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def _grams(urls: DataFrame) -> DataFrame:
    """A row for every character of ``text``: the characters up to it, ``ORDER`` + 1 in all."""
    padded = F.concat(F.lit("\n" * ORDER), "text")
    return urls.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("text")))).withColumn(
        "gram", F.substring(padded, F.col("at"), F.lit(ORDER + 1))
    )


def gram_ratios(counts: DataFrame, grams: DataFrame) -> DataFrame:
    """``ratio``, the difference of log-probabilities, for every row of ``grams (gram)``.

    ``counts (gram, allow, block)`` holds the occurrences in both classes. The
    probability after a long context is mixed with the one after a shorter
    context, which weighs as much as the different characters seen after the
    long one (Witten-Bell smoothing), down to one in 256 without any context.
    """
    kinds = ("allow", "block")
    table = grams.select("gram", *(F.lit(1 / 256).alias(f"p_{kind}") for kind in kinds))
    for order in range(ORDER + 1):
        tail = F.substring("gram", ORDER + 1 - order, order + 1)
        seen = counts.groupBy(tail.alias("tail")).agg(*(F.sum(kind).alias(kind) for kind in kinds))
        context = F.substring("tail", 1, order)
        after = seen.groupBy(context.alias("context")).agg(
            *(F.sum(kind).alias(f"all_{kind}") for kind in kinds),
            *(F.count_if(F.col(kind) > 0).alias(f"kinds_{kind}") for kind in kinds),
        )
        table = (
            table.withColumn("tail", tail)
            .withColumn("context", context)
            .join(seen, "tail", "left")
            .join(after, "context", "left")
            .select("gram", *(_mixed(kind).alias(f"p_{kind}") for kind in kinds))
        )
    return table.select("gram", (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def _mixed(kind: str) -> Column:
    count, total, different = (F.coalesce(f"{name}{kind}", F.lit(0)) for name in ("", "all_", "kinds_"))
    mixed = (count + different * F.col(f"p_{kind}")) / (total + different)
    return F.when(total > 0, mixed).otherwise(F.col(f"p_{kind}"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Allow or block every URL, by the longest rule that fits it or else by its characters.

    The models learn from the URLs that rules decide, but for a fifth, by whose
    scores the limit is set: the point as many standard deviations above the
    mean of blocked URLs as below that of allowed ones. Where there are none of
    either class, the limit is 0.

    Returns the id, ``host``, ``path``, ``rule`` (or null), ``score`` (null where
    a rule decides) and ``verdict``. Null URLs and those without ``://`` have an
    empty host and path and are scored by their whole text. Equal URLs are
    scored once. An empty table gives an empty result.
    """
    host, path = host_and_path(F.col(url_column))
    judged = pages.select(F.col(id_column), F.col(url_column).alias("text"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    known = reduce(lambda rest, rule: F.when(F.col("rule") == rule, rules[rule]).otherwise(rest), rules, F.lit(None))
    urls = judged.select(F.coalesce("text", F.lit("")).alias("text"), known.cast("string").alias("known")).distinct()
    grams = materialize(_grams(urls.withColumn("tests", F.crc32("text") % 5 == 0)).drop("at"), "url-grams")
    taught = grams.filter("known is not null and not tests")
    counts = materialize(
        taught.groupBy("gram").agg(*(F.count_if(F.col("known") == kind).alias(kind) for kind in ("allow", "block"))),
        "url-gram-counts",
    )
    wanted = grams.filter("known is null or tests")
    ratios = gram_ratios(counts, wanted.select("gram").distinct())
    scores = materialize(
        wanted.join(ratios, "gram").groupBy("text", "known").agg(F.avg("ratio").alias("score")), "url-scores"
    )
    low, high = (
        scores.filter(F.col("known") == kind).agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).first()
        for kind in ("block", "allow")
    )
    limit = 0.0
    if low["mean"] is not None and high["mean"] is not None:
        spread = low["spread"] + high["spread"]
        share = low["spread"] / spread if spread else 0.5
        limit = low["mean"] + share * (high["mean"] - low["mean"])
    found = scores.filter("known is null").select("text", "score")
    by_model = F.when(F.coalesce("score", F.lit(0.0)) >= limit, "allow").otherwise("block")
    return (
        judged.withColumn("known", known)
        .withColumn("text", F.coalesce("text", F.lit("")))
        .join(found, "text", "left")
        .select(id_column, "host", "path", "rule", "score", F.coalesce("known", by_model).alias("verdict"))
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the URLs of the whole ``pages`` table."""
    return judge_urls(read_table(spark, tables_dir, "pages", "page_id", "url"), RULES)
