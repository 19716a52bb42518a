"""Building blocks shared by the streaming jobs.

Inputs arrive as files dropped into a landing folder; Spark's file source
remembers which files it has taken in the query's checkpoint, so a restarted
query resumes where it stopped. Aggregations run in update mode and every
micro-batch attempt writes its updated rows into a folder of its own under
``batch_id=N``. A batch that runs again after a failure recomputes the same
rows, so readers take the newest batch of each key and one copy of it; no
batch is counted twice and nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logsift.sources.fs import exists


def _epoch():
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def event_time(column: str):
    """A wall-clock ``TIMESTAMP_NTZ`` column as the ``TIMESTAMP`` a watermark needs.

    The wall-clock time is read as UTC, whatever the session time zone, so no
    daylight-saving gap or repeat can move an event; :func:`wall_clock` turns
    results back.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), F.col(column)))


def wall_clock(instant):
    """The ``TIMESTAMP_NTZ`` wall-clock time of an instant made by :func:`event_time`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """New Parquet files of ``landing_dir`` as a stream, oldest first.

    Each micro-batch takes every file that has landed since the last one,
    or at most ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.option("recursiveFileLookup", "true").parquet(landing_dir)


def landed_once(
    spark: SparkSession,
    landing_dir: str,
    schema: str,
    keys: Sequence[str],
    day: Column,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Everything that has landed, each row of equal ``keys`` once, as a stream of its own.

    New rows are stored under ``checkpoint`` in partitions by ``day``, which copies
    of a row share. A micro-batch drops its own copies and then those whose
    keys its days already hold. So no key is kept in the state of a stream, only
    the days that a batch touches are read, and a copy is found however late it
    lands. A batch that runs again after a failure finds what it stored before.
    """
    store = f"{checkpoint}/landed-rows"

    def _batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = batch.dropDuplicates(list(keys)).withColumn("landed_day", F.coalesce(day.cast("string"), F.lit("none")))
        if exists(session, store):
            days = [row[0] for row in new.select("landed_day").distinct().collect()]
            stored = session.read.schema(stored_schema).parquet(store).where(F.col("landed_day").isin(days))
            new = new.join(stored.select(*keys), list(keys), "left_anti")
        new.select(*batch.columns, "landed_day").write.mode("append").partitionBy("landed_day").parquet(store)

    stored_schema = f"{schema}, landed_day STRING"
    run_to_end(
        landing_stream(spark, landing_dir, schema, files_per_batch)
        .writeStream.option("checkpointLocation", f"{checkpoint}/landed")
        .foreachBatch(_batch)
        .trigger(availableNow=True)
        .start()
    )
    if not exists(spark, store):
        spark.createDataFrame([], stored_schema).write.partitionBy("landed_day").parquet(store)
    return spark.readStream.schema(stored_schema).parquet(store).drop("landed_day")


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to take in everything that has landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def write_updates(updates: DataFrame, updates_dir: str, checkpoint: str) -> StreamingQuery:
    """Run an update-mode aggregation, each micro-batch to ``updates_dir/batch_id=N``.

    Without any input there is one batch without rows, so results can be read.
    """
    session = updates.sparkSession

    def _batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{updates_dir}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    query = run_to_end(
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch)
        .trigger(availableNow=True)
        .start()
    )
    if not exists(session, updates_dir):
        _batch(session.createDataFrame([], updates.schema), -1)
    return query


def latest_values(spark: SparkSession, updates_dir: str, keys: Sequence[str]) -> DataFrame:
    """The newest update of each key among the batch folders of ``updates_dir``.

    Every batch holds at most one row per key, so this is a ranking within each
    key over that key's few updates.
    """
    updates = spark.read.parquet(updates_dir)
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc(), F.col("attempt"))
    return (
        updates.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .drop("_rank", "batch_id", "attempt")
    )
