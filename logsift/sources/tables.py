"""Readers for the log tables, one Parquet dataset per table name.

Only the columns a job names are read, so the scan prunes the rest and
filters on them reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "log_lines"
LOG_FILES = "log_files"
LOG_RECORDS = "log_records"
SEARCH_PATTERNS = "search_patterns"
SIM_CONFIGS = "sim_configs"
SIM_LEVEL_RANGES = "sim_level_ranges"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, keeping only ``columns`` if given."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def log_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Raw lines: ``file_path, line_no, line``; delivery repeats are exact copies."""
    return read_table(spark, tables_dir, LOG_LINES, *columns)


def log_files(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """File manifest: ``file_path, host, layout_pattern, size_bytes, modified_at``."""
    return read_table(spark, tables_dir, LOG_FILES, *columns)


def log_records(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Structured events; a re-sent event repeats as an exact copy."""
    return read_table(spark, tables_dir, LOG_RECORDS, *columns)


def search_patterns(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, SEARCH_PATTERNS, *columns)


def sim_configs(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, SIM_CONFIGS, *columns)


def sim_level_ranges(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, SIM_LEVEL_RANGES, *columns)
