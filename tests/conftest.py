from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.messy_lake import write_messy_lake
from varve import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Compilation and file creation dominate the runtime of small jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "Australia/Sydney",
    }
    session = build_session("varve tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_lake() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_lake() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def messy_lake(tmp_path_factory: pytest.TempPathFactory) -> str:
    lake_dir = tmp_path_factory.mktemp("messy")
    write_messy_lake(lake_dir, seed=1)
    return str(lake_dir)


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory: pytest.TempPathFactory, messy_lake: str) -> str:
    lake_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(messy_lake).iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), lake_dir / table_path.name
        )
    return str(lake_dir)
