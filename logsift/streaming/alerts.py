"""One alert per host when its errors pile up, then quiet for a while.

Events are watched in the order in which they were received. What a host has to
remember is small, however many errors it has: see :class:`Watch`. It is
stored with the alerts of each micro-batch in one step, so a batch that runs again
finds what the one before it left, and publishes its alerts once.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.sources.fs import exists
from logsift.sources.sinks import write_table
from logsift.streaming.common import run_to_end
from logsift.streaming.records import distinct_records

HOUR = 3600
OUTPUT = "host STRING, received BIGINT, event_id BIGINT, times ARRAY<BIGINT>, last BIGINT"
STORED = "host STRING, alerted_at TIMESTAMP_NTZ, event_id BIGINT, ts TIMESTAMP_NTZ, logger STRING, message STRING, times ARRAY<BIGINT>, last BIGINT"


class Watch:
    """The error times of one host that can still matter, and its last alert, in microseconds.

    Of each stretch of length ``within``, the ``threshold - 1`` first and last times
    are enough: they alone can be near an error outside of it, and an error inside
    meets enough others in any case.
    """

    def __init__(self, times: list[int], last: int | None, threshold: int, within: int, mute: int, max_delay: int):
        self.times, self.last = times, last
        self.others, self.within, self.mute, self.max_delay = threshold - 1, within, mute, max_delay

    def raises(self, time: int, received: int) -> bool:
        """Take in the next error; whether it raises an alert."""
        del self.times[: bisect_left(self.times, received - self.max_delay - self.within)]
        alert = (self.last is None or received > self.last + self.mute) and self._piles_up(time)
        if alert:
            self.last = received
        insort(self.times, time)
        start = time - time % self.within
        first, end = bisect_left(self.times, start), bisect_left(self.times, start + self.within)
        if end - first > 2 * self.others:
            del self.times[first + self.others]
        return alert

    def _piles_up(self, time: int) -> bool:
        at = bisect_left(self.times, time)
        for first in range(max(0, at - self.others), min(at, len(self.times) - self.others) + 1):
            near = [time, *self.times[first : first + self.others]]
            if max(near) - min(near) <= self.within:
                return True
        return False


def _micros(column: str):
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(column))


def run_error_alerts(
    spark: SparkSession,
    landing_dir: str,
    alerts_dir: str,
    checkpoint: str,
    threshold: int = 3,
    within: int = HOUR,
    mute: int = HOUR,
    max_delay: int = 24 * HOUR,
) -> str:
    """Raise an alert for a host at its ``threshold``-th error within ``within`` seconds of event time.

    Only the first alert counts until more than ``mute`` seconds have passed, by the time of
    receipt. Errors received more than ``max_delay`` seconds after they happened do not count.
    Files must land in the order of ``received_at``; how they are cut into batches
    makes no difference. A host's errors pass through one task in order, as three
    numbers each, and are not held in memory.
    """
    limits = [threshold, *(seconds * 1_000_000 for seconds in (within, mute, max_delay))]

    def watched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host = watch = None
        for batch in batches:
            found = []
            for row in zip(*(batch[name].to_pylist() for name in ("host", "received", "event_id", "time", "times", "last"))):
                if row[0] != host:
                    if watch:
                        found.append((host, None, None, watch.times, watch.last))
                    host, watch = row[0], Watch(row[4] or [], row[5], *limits)
                if row[2] is not None and watch.raises(row[3], row[1]):
                    found.append((host, row[1], row[2], None, None))
            yield _as_batch(found)
        if watch:
            yield _as_batch([(host, None, None, watch.times, watch.last)])

    def _batch(batch: DataFrame, batch_id: int) -> None:
        session, path = batch.sparkSession, f"{alerts_dir}/batch_id={batch_id}"
        if exists(session, path):
            return
        errors = batch.where("level = 'ERROR'").withColumns({"time": _micros("ts"), "received": _micros("received_at")})
        errors = errors.where(F.col("received") - F.col("time") <= limits[3])
        none = [F.lit(None).cast("array<bigint>").alias("times"), F.lit(None).cast("bigint").alias("last")]
        before = session.read.schema(f"{STORED}, batch_id BIGINT").parquet(alerts_dir) if exists(session, alerts_dir) else None
        events = errors.select("host", "received", "event_id", "time", *none)
        if before:
            newest = before.agg(F.max("batch_id")).first()[0]
            kept = before.where((F.col("batch_id") == F.lit(newest)) & F.col("times").isNotNull())
            events = events.unionByName(kept.select("host", "times", "last"), allowMissingColumns=True)
        # A host's memory has no time of receipt and comes first.
        ordered = events.repartition("host").sortWithinPartitions("host", "received", "event_id")
        found = ordered.mapInArrow(watched, OUTPUT)
        whole = found.join(errors.select("event_id", "received_at", "ts", "logger", "message"), "event_id", "left")
        write_table(whole.select("host", F.col("received_at").alias("alerted_at"), "event_id", "ts", "logger", "message", "times", "last"), path)

    run_to_end(
        distinct_records(spark, landing_dir, checkpoint)
        .writeStream.option("checkpointLocation", f"{checkpoint}/alerts")
        .foreachBatch(_batch)
        .trigger(availableNow=True)
        .start()
    )
    return alerts_dir


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"host": pa.string(), "received": pa.int64(), "event_id": pa.int64(), "times": pa.list_(pa.int64()), "last": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))


def raised_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """All alerts so far; none if nothing has landed yet."""
    columns = ["host", "alerted_at", "event_id", "ts", "logger", "message"]
    if not exists(spark, alerts_dir):
        return spark.createDataFrame([], STORED).select(columns)
    return spark.read.schema(STORED).parquet(alerts_dir).where("event_id IS NOT NULL").select(columns)
