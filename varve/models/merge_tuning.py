"""Benchmark real merges under different settings and predict which settings are fastest."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from functools import cache, partial
from typing import TypeVar

from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.dataset import DataSet
from varve.functions.schemas import create_literal_df
from varve.replica import Replica
from varve.session import with_defaults
from varve.sources.layout import Storage
from varve.sources.scratch import passing_scratch

Result = TypeVar("Result")

_SETTING_COLUMNS = ["codec", "rows_per_file", "tasks"]
_SETTING_SCHEMA = "codec string, rows_per_file bigint, tasks int"


def time_call(action: Callable[[], Result]) -> tuple[Result, float]:
    start_time = time.perf_counter()
    return action(), time.perf_counter() - start_time


@dataclass(frozen=True)
class MergeSetting:
    """A merge configuration. `tasks` is the requested parallelism for both scans and shuffles."""

    codec: str
    rows_per_file: int
    tasks: int


def benchmark_merges(
    spark: SparkSession,
    data_set: DataSet,
    settings: Sequence[MergeSetting],
    repeats: int,
) -> DataFrame:
    """Time `repeats` merges per setting in `seconds`, each into a scratch copy of the snapshot.

    A warm-up merge runs first and is discarded. The order of the settings is reversed on each pass,
    so that any further session warm-up doesn't bias the results. The snapshot is loaded once per
    codec and file size, and that replica is copied for each merge.
    """

    @cache
    def load_replica(codec: str, rows_per_file: int) -> Replica:
        snapshot = data_set.snapshot(with_defaults(spark.newSession()))
        storage = Storage(data_set.file_format, codec, rows_per_file)
        path = f"{scratch.path}/{codec}_{rows_per_file}"
        return Replica.load(snapshot, path, storage, data_set.spec)

    def run_trial(setting: MergeSetting) -> float:
        return _time_merge(
            spark, data_set, load_replica(setting.codec, setting.rows_per_file), setting
        )

    run_order = [
        setting for repeat in range(repeats) for setting in settings[:: (-1) ** repeat]
    ]
    with passing_scratch(spark, "replicas") as scratch:
        run_trial(settings[-1])
        trials = [(*astuple(setting), run_trial(setting)) for setting in run_order]
    return create_literal_df(spark, trials, f"{_SETTING_SCHEMA}, seconds double")


def _time_merge(
    spark: SparkSession, data_set: DataSet, base_replica: Replica, setting: MergeSetting
) -> float:
    session = with_defaults(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", setting.tasks)
    session.conf.set("spark.sql.files.minPartitionNum", setting.tasks)
    with passing_scratch(spark, "trial") as scratch:
        path = base_replica.table.scratch_copy(scratch).path
        replica = Replica.open(session, path, spec=data_set.spec)
        return time_call(partial(replica.merge, data_set.increment(session), "trial"))[
            1
        ]


def rank_settings(trials: DataFrame, candidates: Sequence[MergeSetting]) -> DataFrame:
    """Predict each candidate's runtime, benchmarked or not, and flag the fastest as `recommended`.

    Each parameter is assumed to have an independent multiplicative effect on runtime, which a
    log-scale ridge regression can estimate from few trials. `spread_seconds`, the standard
    deviation across a setting's `trials`, helps distinguish a real speedup from noise.
    """

    def add_log_features(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"log_rows": F.log("rows_per_file"), "log_tasks": F.log("tasks")}
        )

    examples = add_log_features(trials).withColumn("log_seconds", F.log("seconds"))
    formula = RFormula(
        formula="log_seconds ~ codec + log_rows + log_tasks", handleInvalid="keep"
    )
    encoder = formula.fit(examples)
    model = LinearRegression(regParam=0.01, solver="normal").fit(
        encoder.transform(examples)
    )

    grid = create_literal_df(
        trials.sparkSession, map(astuple, candidates), _SETTING_SCHEMA
    )
    measured = trials.groupBy(_SETTING_COLUMNS).agg(
        F.count("*").alias("trials"),
        F.avg("seconds").alias("measured_seconds"),
        F.stddev("seconds").alias("spread_seconds"),
    )
    predicted = model.transform(encoder.transform(add_log_features(grid))).select(
        *_SETTING_COLUMNS, F.exp("prediction").alias("predicted_seconds")
    )
    sort_key = F.struct("predicted_seconds", *_SETTING_COLUMNS)
    return predicted.join(measured, _SETTING_COLUMNS, "left").withColumn(
        "recommended", sort_key == predicted.agg(F.min(sort_key)).scalar()
    )
