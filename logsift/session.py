"""Session settings the jobs rely on, and the shared folder for their state.

Checkpoints, streaming state, trained models and intermediate tables go under
the folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach. The jobs read that setting and never invent a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from logsift.sources.fs import delete_at_exit

# Settings a job wants on any cluster: adaptive execution coalesces small
# shuffle partitions, splits skewed ones (a single host, file or second can
# hold a third of all lines) and turns small joins into broadcasts at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session and return it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises when the session names none: state written to a machine-local
    folder would be lost with that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_state_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run's state."""
    return f"{checkpoint_root(spark)}/logsift/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()`` does, but stores the rows
    columnar and compressed, which keeps per-line intermediate tables small.
    The folder is new for every call and is deleted when the application ends,
    since the returned rows may be read until then.
    """
    path = new_state_path(df.sparkSession, purpose)
    df.write.parquet(path)
    delete_at_exit(df.sparkSession, path)
    return df.sparkSession.read.parquet(path)
