"""Helpers for building small SCD2 tables and comparing results as multisets of rows."""

from __future__ import annotations

import calendar
import contextlib
import io
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from pathlib import Path
from typing import Any, NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varve.session import setting

OPEN_END = date(5999, 12, 31)


def month_of(day: date | None) -> date | None:
    return day and day.replace(day=calendar.monthrange(day.year, day.month)[1])


class Version(NamedTuple):
    id: int | None
    eff_from_dt: date | None
    eff_to_dt: date | None = OPEN_END
    value: str | None = "v"
    change_no: int = 0

    @property
    def is_open(self) -> bool:
        return month_of(self.eff_to_dt) == OPEN_END

    @property
    def is_closed(self) -> bool:
        return self.eff_to_dt is not None and not self.is_open

    @property
    def key(self) -> tuple[int | None, date | None]:
        return self.id, self.eff_from_dt

    def covers(self, day: date) -> bool:
        return None not in self[:3] and self.eff_from_dt <= day < self.eff_to_dt


VERSION_SCHEMA = (
    "id bigint, eff_from_dt date, eff_to_dt date, value string, change_no bigint"
)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = VERSION_SCHEMA
) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow to avoid Python worker startup in each test."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def merged(replica: list[Version], increment: list[Version]) -> list[Version]:
    """Compute the expected result of an SCD2 merge in plain Python."""
    closure_keys = {
        row.key for row in increment if row.is_closed and None not in row.key
    }
    return [
        row for row in replica if not (row.is_open and row.key in closure_keys)
    ] + increment


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(_round_if_float(value) for value in row) for row in rows)


def _round_if_float(value: Any) -> Any:
    return float(f"{value:.10g}") if isinstance(value, float) else value


def versions(df: DataFrame) -> Counter:
    return to_multiset(df.select(*Version._fields))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def list_data_files(path: Path | str) -> set[str]:
    """Return file paths relative to the table directory, excluding hidden and metadata files."""
    names = (file.relative_to(path) for file in Path(path).rglob("*") if file.is_file())
    return {
        str(name) for name in names if not any(part[0] in "._" for part in name.parts)
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After `collect`, this is the final adaptive (AQE) plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, Any]) -> Iterator[None]:
    with contextlib.ExitStack() as stack:
        for name, value in values.items():
            stack.enter_context(setting(spark, name, value))
        yield


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs submitted from any thread while `action` runs."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def get_shuffle_partition_counts(df: DataFrame, key: str) -> list[int]:
    """Return the partition count of each planned shuffle whose last hash column is `key`."""
    matches = re.findall(
        rf"Exchange hashpartitioning\(.*{key}#\w+, (\d+)\)", get_physical_plan(df)
    )
    return [int(num_partitions) for num_partitions in matches]


def run_concurrently(
    request: Any, run_case: Callable, *param_names: str
) -> Iterator[dict[tuple, Future]]:
    """Submit `run_case` for each selected test in a module, since jobs on tiny tables are mostly idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    test_params = [
        test.callspec.params
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    cases = [tuple(values[name] for name in param_names) for values in test_params]
    with ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(run_case, *case) for case in cases}
        pool.shutdown(cancel_futures=True)
