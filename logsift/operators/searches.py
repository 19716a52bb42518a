"""Saved searches: many regular expressions evaluated in one pass over the lines.

The search table is configuration, a handful of rows, while the lines are the
data. The searches are validated inside Spark (a pattern that does not compile
as a Java regex is reported, not fatal), then turned into one literal ``rlike``
per search, so every search is compiled once per task and all of them run in
the same scan. Searches are taken in chunks of :data:`SEARCHES_PER_PASS`; more
searches mean more passes, never a cap.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("logsift.searches")

SEARCHES_PER_PASS = 64


@dataclass(frozen=True)
class Search:
    pattern_id: int
    pattern: str
    seconds: int | None = None


def compiles_as_java_regex(column: str):
    """True where the text in ``column`` compiles as a Java regex, checked on the executors."""
    return F.expr(f"try_reflect('java.util.regex.Pattern', 'compile', `{column}`)").isNotNull()


def classify_searches(patterns: DataFrame, need_width: bool = False) -> DataFrame:
    """Each enabled search with ``usable`` and, for unusable ones, a ``reason``.

    Reasons: ``bad_pattern`` (does not compile), and with ``need_width``
    ``bad_width`` (a width of 0 or below). A NULL width means one second.
    """
    enabled = patterns.where(F.col("enabled"))
    ok_pattern = compiles_as_java_regex("pattern")
    width = F.coalesce(F.col("seconds"), F.lit(1)) if "seconds" in patterns.columns else F.lit(1)
    reason = F.when(~ok_pattern, F.lit("bad_pattern"))
    if need_width:
        reason = reason.when(width <= 0, F.lit("bad_width"))
    return enabled.select(
        "pattern_id", "pattern", width.alias("seconds"), reason.alias("reason")
    ).withColumn("usable", F.col("reason").isNull())


def usable_searches(patterns: DataFrame, need_width: bool = False) -> list[Search]:
    """The usable searches as driver-side configuration; skipped ones are logged."""
    classified = classify_searches(patterns, need_width)
    rows = classified.orderBy("pattern_id").collect()
    skipped = [(r.pattern_id, r.reason) for r in rows if not r.usable]
    if skipped:
        log.warning("skipping saved searches: %s", skipped)
    return [Search(int(r.pattern_id), r.pattern, int(r.seconds)) for r in rows if r.usable]


def chunks(searches: list[Search], size: int = SEARCHES_PER_PASS) -> list[list[Search]]:
    return [searches[i : i + size] for i in range(0, len(searches), size)]
