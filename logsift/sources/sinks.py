"""Report and table writers.

Report writers refuse an output folder that exists, write into a staging
folder of their own and move it into place only after Spark commits, so the
output path holds either the whole report or nothing. Rows are written in the
order of the DataFrame: a sorted DataFrame gives part files in key order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.sources import fs


def commit_output(df: DataFrame, path: str, write: Callable[[DataFrame, str], None]) -> str:
    """Run ``write(df, staging)`` and publish the staging folder at ``path``."""
    spark = df.sparkSession
    fs.refuse_existing(spark, path)
    staging = fs.staging_path(path)
    try:
        write(df, staging)
        fs.rename(spark, staging, path)
    except BaseException:
        fs.delete_own(spark, staging)
        raise
    return path


def key_value_lines(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``key parts joined by a space``, a tab, then the value, as one ``value`` column."""
    key = F.concat_ws(" ", *[F.col(k) for k in keys])
    return df.select(F.concat_ws("\t", key, F.col(value).cast("string")).alias("value"))


def write_key_value_text(df: DataFrame, path: str, keys: Sequence[str], value: str) -> str:
    """Write ``key<TAB>value`` lines with no header, keeping the row order of ``df``."""
    lines = key_value_lines(df, keys, value)
    return commit_output(lines, path, lambda d, p: d.write.option("lineSep", "\n").text(p))


def write_csv(df: DataFrame, path: str, sep: str = ",") -> str:
    """Write a header-less CSV report; no white space is added or trimmed."""

    def _write(d: DataFrame, p: str) -> None:
        (
            d.write.option("header", "false")
            .option("sep", sep)
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("lineSep", "\n")
            .csv(p)
        )

    return commit_output(df, path, _write)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new Parquet table, optionally partitioned."""

    def _write(d: DataFrame, p: str) -> None:
        writer = d.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(p)

    return commit_output(df, path, _write)
