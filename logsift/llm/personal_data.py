"""Personal data in texts: fixed formats, and identifiers that stand where those stand.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form. They seed a search for identifiers of unknown form: the two words
before an identifier are its pattern, and patterns and identifiers score each
other in turn. A pattern that mostly introduces identifiers also marks the other
words that follow it, such as user names; ordinary words there speak against it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.session import materialize
from logsift.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
FOUND = "identifier"
# A pattern is trusted from this score on.
TRUST = 0.8
# It must introduce this many different known identifiers, and one in so many of all; so there are at most SEED_SHARE patterns.
SEEDS = 3
SEED_SHARE = 1000
# Known identifiers must be one in so many of the words that follow it, or it is not looked at any further.
KNOWN_SHARE = 5
ROUNDS = 3
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MAY_HOLD = re.compile(r"[0-9@]").search
_NUMBER = re.compile(r"[0-9]")
# A word of unknown form with this many digits looks like an identifier wherever it stands.
DIGITS = 4
_EDGES = "\"'()[]{}<>,.;:!?*#$%&|="
_MARKS = "array<struct<kind:string,start:int,end:int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Looks back from each @, as long runs without one would cost their square."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _is_card(digits: str) -> bool:
    """12 to 19 digits with a right check digit."""
    if not 12 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every span of a known form, by start and then in the order of ``KINDS``."""
    spans = [("email", *span) for span in _emails(text)]
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            spans.append(("ip", *found.span()))
    spans += [("card", *found.span()) for found in _CARD.finditer(text) if _is_card(re.sub("[ -]", "", found[0]))]
    for found in _PHONE.finditer(text):
        if 9 <= len(_NUMBER.findall(found[0])) <= 15:
            spans.append(("phone", *found.span()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _pattern(text: str, start: int) -> str:
    """The two words before a span, in lower case and with 0 for every digit."""
    reach = 64
    while True:
        # The first word of a part may be cut off, so the last two must follow it.
        before = text[max(0, start - reach) : start].split()
        if len(before) > 2 or reach >= start:
            return _NUMBER.sub("0", " ".join(before[-2:]).lower())
        reach *= 4


def _followers(text: str, patterns: frozenset[str]) -> Iterator[tuple[int, int, str]]:
    """``(start, end, pattern)`` of every word after one of ``patterns``, without punctuation at its ends."""
    words = _NUMBER.sub("0", text.lower()).split()
    places = {i for i, pair in enumerate(map(" ".join, zip(words, words[1:])), 2) if pair in patterns}
    # A bracket or quote before a word belongs to its pattern.
    places.update(i for i, word in enumerate(words) if i == 1 or word[0] in _EDGES)
    for i, word in enumerate(re.finditer(r"\S+", text)) if places else ():
        own = word[0].strip(_EDGES) if i in places else ""
        if own:
            start = word.start() + word[0].index(own)
            pattern = _pattern(text, start)
            if pattern in patterns:
                yield start, start + len(own), pattern


def _others(text: str, spans: list[tuple[str, int, int]], patterns: frozenset[str]) -> Iterator[tuple[int, int, str]]:
    """The followers of ``patterns`` that share no character with the known ``spans``."""
    taken, last = 0, 0
    for start, end, pattern in _followers(text, patterns) if patterns else ():
        while taken < len(spans) and spans[taken][1] < end:
            last, taken = max(last, spans[taken][2]), taken + 1
        if last <= start:
            yield start, end, pattern


def marks(text: str | None, patterns: frozenset[str] = frozenset()) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the known spans and of the identifiers that ``patterns`` give away."""
    if not text:
        return []
    spans = known_spans(text) if _MAY_HOLD(text) else []
    return spans + [(FOUND, start, end) for start, end, _ in _others(text, spans, patterns)]


def _pairs(docs: DataFrame, text_column: str, patterns: frozenset[str] | None = None) -> DataFrame:
    """Different ``(pattern, value)`` of the known identifiers, or of the other words after ``patterns``."""
    shared = docs.sparkSession.sparkContext.broadcast(patterns)

    def of_text(text: str) -> Iterator[tuple[str, str]]:
        spans = known_spans(text) if _MAY_HOLD(text) else []
        if shared.value is None:
            return ((_pattern(text, start), text[start:end].lower()) for _, start, end in spans)
        return ((pattern, text[start:end].lower()) for start, end, pattern in _others(text, spans, shared.value))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _lists(batches):
            found = {pair for text in texts if text for pair in of_text(text)}
            columns = [pa.array([pair[i] for pair in found], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, ["pattern", "value"])

    return docs.select(text_column).mapInArrow(of_batches, "pattern string, value string").filter("pattern != ''").distinct()


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str | None]]:
    """The texts of all batches, 200 at a time."""
    for batch in batches:
        for first in range(0, len(batch), 200):
            yield batch[0].slice(first, 200).to_pylist()


def _mostly_known(docs: DataFrame, text_column: str, patterns: frozenset[str]) -> frozenset[str]:
    """Those of ``patterns`` after which known identifiers are common enough, from counts of all that follows them."""
    shared = docs.sparkSession.sparkContext.broadcast(patterns)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Counter[str] = Counter()
        others: Counter[str] = Counter()
        for texts in _lists(batches):
            for text in filter(None, texts):
                spans = known_spans(text) if _MAY_HOLD(text) else []
                known.update(_pattern(text, start) for _, start, _ in spans)
                others.update(pattern for _, _, pattern in _others(text, spans, shared.value))
            for pattern in known.keys() - shared.value:
                del known[pattern]
        names = [*(known.keys() | others.keys())]
        counts = [pa.array([counter[name] for name in names], pa.int64()) for counter in (known, others)]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *counts], ["pattern", "known", "others"])

    counted = docs.select(text_column).mapInArrow(of_batches, "pattern string, known bigint, others bigint")
    sums = counted.groupBy("pattern").agg(F.sum("known").alias("known"), F.sum("others").alias("others"))
    common = sums.filter(F.col("known") * KNOWN_SHARE >= F.col("known") + F.col("others"))
    return frozenset(common.select("pattern").toArrow()["pattern"].to_pylist())


def trusted_patterns(docs: DataFrame, text_column: str = "text") -> frozenset[str]:
    """Patterns that introduce identifiers, at most ``SEED_SHARE`` of them.

    Only patterns of enough known identifiers are looked at, with every word
    that follows them. Most of these are chance: common words that sometimes
    stand before an identifier. Counts alone show that, so their words are never
    listed. For the rest, known identifiers have score 1. In each round a pattern
    scores the mean of its different words, with one of score 0 added. A word
    with many digits scores the best of its patterns; any other word the mean
    of its other patterns, so alone it speaks against the one it follows.
    """
    known = materialize(_pairs(docs, text_column), "known-identifiers")
    least = max(SEEDS, math.ceil(known.count() / SEED_SHARE))
    seeded = known.groupBy("pattern").count().filter(F.col("count") >= least).select("pattern")
    seeds = frozenset(seeded.toArrow()["pattern"].to_pylist())
    seeds = seeds and _mostly_known(docs, text_column, seeds)
    if not seeds:
        return seeds
    pairs = known.filter(F.col("pattern").isin(*seeds)).withColumn("known", F.lit(True))
    pairs = pairs.unionByName(_pairs(docs, text_column, seeds).withColumn("known", F.lit(False)))
    pairs = materialize(pairs.groupBy("pattern", "value").agg(F.max("known").alias("known")), "identifier-patterns")
    coded = F.length(F.regexp_replace("value", "[^0-9]", "")) >= DIGITS
    scored = pairs.withColumn("score", F.col("known").cast("double"))
    for _ in range(ROUNDS):
        patterns = materialize(
            scored.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("trust")), "trusted-patterns"
        )
        rated = pairs.join(patterns, "pattern")
        values = rated.filter("not known").groupBy("value").agg(
            F.max("trust").alias("best"), F.sum("trust").alias("all"), F.count("*").alias("n")
        )
        others = F.when(F.col("n") > 1, (F.col("all") - F.col("trust")) / (F.col("n") - 1)).otherwise(0.0)
        score = F.when(F.col("known"), 1.0).when(coded, F.col("best")).otherwise(others)
        scored = rated.join(values, "value", "left").select("pattern", "value", "known", score.alias("score"))
    return frozenset(patterns.filter(f"trust >= {TRUST}").select("pattern").toArrow()["pattern"].to_pylist())


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every whole text.

    Returns the id, ``known`` (spans of the four known forms) and ``spans``
    (those and the identifiers found by patterns), both arrays of ``(start,
    place, kind, end)`` in order; positions count characters, ends exclusive.
    Null and empty texts have none. Rows that repeat an id are searched one by
    one. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trusted_patterns(docs, text_column))

    @F.arrow_udf(_MARKS)
    def marked(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        out = [pa.array([], kind)]
        for first in range(0, len(texts), 200):
            rows = [
                [{"kind": name, "start": start, "end": end} for name, start, end in marks(text, shared.value)]
                for text in texts.slice(first, 200).to_pylist()
            ]
            out.append(pa.array(rows, kind))
        return pa.concat_arrays(out)

    rows = docs.select(F.col(id_column), marked(F.col(text_column)).alias("marks"))

    def ordered(spans: Column) -> Column:
        kinds = F.array(*map(F.lit, (*KINDS, FOUND)))
        return F.array_sort(
            F.transform(
                spans,
                lambda x: F.struct(
                    x["start"].alias("start"), F.array_position(kinds, x["kind"]).alias("place"), x["kind"].alias("kind"), x["end"].alias("end")
                ),
            )
        )

    known = ordered(F.filter("marks", lambda x: x["kind"] != FOUND))
    return rows.select(id_column, known.alias("known"), ordered(F.col("marks")).alias("spans"))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with every span of personal data replaced by its kind, such as ``[EMAIL]``.

    All rows and columns stay; texts without personal data are unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trusted_patterns(docs, text_column))

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        out = [pa.array([], pa.string())]
        for first in range(0, len(texts), 200):
            rows = [_mask(text, shared.value) for text in texts.slice(first, 200).to_pylist()]
            out.append(pa.array(rows, pa.string()))
        return pa.concat_arrays(out)

    return docs.withColumn(text_column, masked(F.col(text_column)))


def _mask(text: str | None, patterns: frozenset[str]) -> str | None:
    spans = marks(text, patterns)
    if not spans:
        return text
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1:]):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, kinds and places of personal data in the whole ``documents`` table."""
    found = find_personal_data(read_table(spark, tables_dir, "documents", "doc_id", "text"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("known"), 256).alias("base_sha256"), joined("spans").alias("spans"))
