"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("logsift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        # Tests only: a local folder stands in for the cluster's shared one.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logsift-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(data_root: str) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="logsift-test-")


@pytest.fixture(scope="session")
def busy_tables(spark, tmp_path_factory) -> str:
    """Errors 1 ms to 10 minutes apart across midnight, with traces and cut lines between them."""
    draw, rows, files = random.Random(6), [], []
    for number, size in enumerate([2500, 40, 1, 3]):
        path, ms = f"/var/log/h{number % 2}/app{number}.2024-02-28.log", 86_000_000 - 3_000_000 * (number == 0)
        files.append((path, None if number == 3 else f"h{number % 2}", "%d{HH:mm:ss.SSS} [%thread] %-5level %logger{36} - %msg%n"))
        for line_no in range(1, size + 1):
            ms += draw.choice([0, 0, 1, 999, 1000, 9_999, 10_000, 10_001] if draw.random() < 0.99 else [599_999, 600_000, 600_001, -1500])
            clock = ms % 86_400_000
            text = f"{clock // 3_600_000:02}:{clock // 60_000 % 60:02}:{clock // 1000 % 60:02}.{clock % 1000:03}"
            line = f"{text} [t{draw.randrange(3)}] {draw.choice(['ERROR', 'ERROR', 'INFO '])} app.{draw.choice('AAAB')} - m{line_no}"
            if draw.random() < 0.3:
                line = draw.choice(["\tat a.B(C.java:1)", "\t... 3 more", "Caused by: x", "", "cut", "\tother"])
            rows += [(path, line_no, line)] * draw.choice([1, 1, 2])
    folder = str(tmp_path_factory.mktemp("busy"))
    spark.createDataFrame(rows, "file_path string, line_no bigint, line string").repartition(1).write.parquet(f"{folder}/lines")
    spark.createDataFrame(files, "file_path string, host string, layout_pattern string").coalesce(1).write.parquet(f"{folder}/files")
    for source, name in (("lines", "log_lines"), ("files", "log_files")):
        table = spark.read.parquet(f"{folder}/{source}").toPandas()
        table.to_parquet(f"{folder}/{name}.parquet")
    return folder
