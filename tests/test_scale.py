"""Query plan tests for large and skewed tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    OPEN_END,
    Version,
    to_multiset,
    list_data_files,
    connect_duckdb,
    create_df,
    get_physical_plan,
    settings,
    versions,
)
from varve import STANDARD, Replica
from varve.jobs import (
    auditing,
    enrichment,
    history,
    marts,
    previews,
    reconciling,
    steps,
)
from varve.operators import range_join
from varve.operators.exclusion import KeySet
from varve.operators.joins import BROADCAST_BYTES_CONF, splittable_join
from varve.operators.merge import get_closure_keys, get_remaining_open_rows
from varve.plans.maintenance import plan_compaction
from varve.plans.merging import plan_merge

JAN, FEB, MAR = (date(2024, month, 10) for month in (1, 2, 3))
BROADCAST = "BroadcastHashJoin"
SHUFFLE = "SortMergeJoin"

# Lower the thresholds so kilobytes of test data are planned as gigabytes would be by default.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def lopsided(spark):
    """Return skewed open versions, a third of which share the same key and start date."""
    df = spark.range(0, 60_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("id"),
        F.lit(JAN).alias("eff_from_dt"),
        F.lit(OPEN_END).alias("eff_to_dt"),
        F.md5(F.col("id").cast("string")).alias("value"),
    )
    return STANDARD.with_months(df)


def test_merge_reads_only_affected_open_partitions_without_shuffle(spark, tmp_path):
    existing_rows = [
        Version(1, JAN),
        Version(2, JAN),
        Version(3, FEB),
        Version(4, JAN, FEB),
    ]
    table = Replica.load(create_df(spark, existing_rows), str(tmp_path)).table
    for path in list_data_files(tmp_path):
        if not path.startswith("eff_to_month=5999-12-31/eff_from_month=2024-01-31"):
            (tmp_path / path).write_text(
                "made up for the test: reading this file would fail"
            )
    rewritten_df = plan_merge(table, create_df(spark, [Version(1, JAN, MAR)])).rewritten
    assert [row.id for row in rewritten_df.collect()] == [2]
    table_files = [path for path in rewritten_df.inputFiles() if str(tmp_path) in path]
    assert table_files and all(
        "eff_to_month=5999-12-31" in path for path in table_files
    )
    assert "ShuffleQueryStage" not in get_physical_plan(rewritten_df)


@pytest.mark.parametrize(
    ("limit", "joins"),
    [(100_000, {BROADCAST}), (5_000, {BROADCAST, SHUFFLE}), (1, {SHUFFLE})],
    ids=["keys_broadcast", "filter_broadcast", "nothing_broadcast"],
)
def test_key_set_size_changes_join_strategy_but_not_result(spark, limit, joins):
    rows = [(key, size) for key in [None, *range(3000)] for size in (1, 9)]
    keys = [(key, 5) for key in [None, 0, *range(0, 4500, 3)]]
    is_below_bound = F.col("size") < F.col("bound")
    key_set = KeySet(
        create_df(spark, keys, "id int, bound int"), ["id"], 1502, is_below_bound
    )
    df = create_df(spark, rows, "id bigint, size int")
    expected_matches = to_multiset((key, 1) for key in range(0, 3000, 3))
    with settings(spark, LARGE_SCALE_CONF | {BROADCAST_BYTES_CONF: limit}):
        matched_df = key_set.matching(df)
        assert to_multiset(matched_df) == expected_matches
        assert to_multiset(key_set.others(df)) == to_multiset(rows) - expected_matches
    assert {
        name for name in (BROADCAST, SHUFFLE) if name in get_physical_plan(matched_df)
    } == joins


def test_variable_width_lookup_is_not_broadcast_based_on_row_count(spark):
    lookup_df = spark.range(3).withColumn("note", F.lit("could be of any length"))
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = splittable_join(spark.range(9), lookup_df, ["id"], lookup_rows=3)
        assert BROADCAST not in get_physical_plan(joined_df)


def test_skew_join_splits_hot_key_between_two_aggregations(spark, lopsided):
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = splittable_join(lopsided, lopsided.groupBy("id").count(), ["id"])
        totals_df = joined_df.groupBy("id").agg(F.max("count"), F.max("value"))
        assert len(totals_df.collect()) == 40_001
    assert "skew=true" in get_physical_plan(totals_df)


def test_null_join_keys_are_distributed_across_partitions(spark):
    df = spark.range(8000).withColumn("parent", F.when(F.col("id") < 10, F.col("id")))
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = splittable_join(
            df, spark.range(5).toDF("parent"), ["parent"], "left_anti"
        )
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 7995
    assert max(sizes) < 1200


def test_skew_join_splits_hot_version_when_closures_exceed_broadcast_limit(
    spark, lopsided
):
    closures_df = STANDARD.with_months(
        create_df(spark, [Version(1, JAN, FEB), Version(2, JAN, FEB)])
    )
    key_set = KeySet(get_closure_keys(closures_df), STANDARD.twin_key, count=2)
    with settings(spark, LARGE_SCALE_CONF | {BROADCAST_BYTES_CONF: 0}):
        remaining_df = key_set.others(lopsided)
        assert len(remaining_df.collect()) == 59_998
    assert "skew=true" in get_physical_plan(remaining_df)


def test_hot_version_is_not_shuffled_for_small_closure_set(spark, lopsided):
    closures_df = STANDARD.with_months(
        create_df(spark, [Version(1, JAN, FEB), Version(2, JAN, FEB)])
    )
    with settings(spark, LARGE_SCALE_CONF):
        remaining_df = get_remaining_open_rows(lopsided, closures_df)
        assert len(remaining_df.collect()) == 59_998
    assert "ShuffleQueryStage" not in get_physical_plan(remaining_df)


def test_large_merge_uses_one_scan_and_one_join_and_reads_increment_twice(
    spark, tmp_path
):
    start_dates = [
        date(year, month, 1) for year in (2022, 2023) for month in range(1, 13)
    ]
    existing_rows = [Version(key, start) for key in range(20) for start in start_dates]
    table = Replica.load(create_df(spark, existing_rows), str(tmp_path)).table
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    closures_df = create_df(spark, [Version(0, start, MAR) for start in start_dates])
    with settings(spark, LARGE_SCALE_CONF | {BROADCAST_BYTES_CONF: 0}):
        plan = get_physical_plan(plan_merge(table, closures_df).rewritten)
        Replica(table).merge(
            closures_df.mapInArrow(count_rows_read, closures_df.schema)
        )
    assert (plan.count("FileScan"), plan.count("LeftAnti"), plan.count(SHUFFLE)) == (
        2,
        1,
        1,
    )
    assert rows_read.value == 2 * len(start_dates)
    assert versions(table.read().where(STANDARD.is_open)) == to_multiset(
        row for row in existing_rows if row.id
    )


@pytest.mark.parametrize("masses", [False, True])
def test_as_of_join_plan_scans_each_table_once(spark, messy_lake, monkeypatch, masses):
    if masses:
        monkeypatch.setattr(range_join, "_MASS_OF_VERSIONS", 0)
        monkeypatch.setattr(range_join, "_MOST_SHARES", 1)
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        joined_df = enrichment.postings_as_of_join(spark, messy_lake)
        plan = get_physical_plan(joined_df)
    assert (
        plan.count("loan_postings.parquet"),
        plan.count("loan_replica.parquet"),
    ) == (1, 1)
    assert plan.count("Exchange hash") == (5 if masses else 2)
    assert to_multiset(joined_df) == to_multiset(
        connect_duckdb(messy_lake).sql(enrichment.ENRICHED_POSTINGS_SQL).fetchall()
    )


def test_rebalance_writes_one_file_per_small_partition(spark, medium_lake, tmp_path):
    for table in ("account_init.parquet", "account_incr.parquet"):
        repartitioned_df = spark.read.parquet(f"{medium_lake}/{table}").repartition(8)
        repartitioned_df.write.parquet(f"{tmp_path}/{table}")
    steps.rebalance_layout(spark, str(tmp_path), f"{tmp_path}/out")
    partitions = [path.rpartition("/")[0] for path in list_data_files(tmp_path / "out")]
    assert len(partitions) == len(set(partitions)) > 20


def test_hot_partition_is_written_by_multiple_tasks(spark, tmp_path, lopsided):
    with settings(spark, LARGE_SCALE_CONF):
        Replica.load(lopsided, str(tmp_path))
    assert len(list_data_files(tmp_path)) == 8


def test_compaction_distributes_small_partitions_across_tasks_without_splitting(
    spark, tmp_path
):
    rows = [
        Version(key, date(2024, month, 1)) for key in range(9) for month in range(1, 13)
    ]
    table = Replica.load(create_df(spark, rows), str(tmp_path)).table
    table.append(table.read())
    assignments_df = plan_compaction(table).rewritten.select(
        "eff_from_month", F.spark_partition_id()
    )
    months, task_ids = zip(*set(assignments_df.collect()))
    assert len(months) == 12
    assert len(set(task_ids)) > 4


def test_large_partition_is_split_even_if_most_rows_are_duplicates(spark, tmp_path):
    df = spark.range(0, 400_000, numPartitions=64).select(
        F.when(F.col("id") < 100, F.col("id")).otherwise(0).alias("id"),
        F.when(F.col("id") < 50, FEB)
        .when(F.col("id") >= 100, JAN)
        .alias("eff_from_dt"),
        F.lit(OPEN_END).alias("eff_to_dt"),
    )
    with settings(spark, LARGE_SCALE_CONF):
        replica_df = Replica.load(df, str(tmp_path)).read()
    rows_per_file = (
        replica_df.groupBy("eff_from_dt", "_metadata.file_name").count().collect()
    )
    small_partition_counts = [
        (day, count) for day, _, count in rows_per_file if day != JAN
    ]
    assert to_multiset(small_partition_counts) == to_multiset([(FEB, 50), (None, 50)])
    large_partition_counts = [count for day, _, count in rows_per_file if day == JAN]
    assert sum(large_partition_counts) == 399_900
    assert max(large_partition_counts) < sum(large_partition_counts) / 4


@pytest.mark.parametrize(
    "job",
    [
        auditing.uncovered_references,
        auditing.validity_overlaps,
        enrichment.postings_as_of_join,
        enrichment.temporal_join_holders,
        marts.average_daily_balance,
        marts.daily_portfolio,
        previews.feed_batch_report,
        reconciling.reconcile_by_id,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, small_lake, job):
    plan = get_physical_plan(job(spark, small_lake))
    assert not [
        name for name in ("Cartesian", "NestedLoop", "Python", "Pandas") if name in plan
    ]


def test_as_of_date_filter_is_pushed_down_to_scan(spark, small_lake):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(history.state_as_of(spark, small_lake))
    assert (
        "LessThanOrEqual(eff_from_dt,2024-03-15), GreaterThan(eff_to_dt,2024-03-15)"
        in plan
    )
    assert "eff_to_month" not in plan
