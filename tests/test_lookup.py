"""Check that the lookup join scales with history size by adding tasks, not rows per task."""

from __future__ import annotations

import pytest

from tests.support import (
    to_multiset,
    connect_duckdb,
    settings,
    get_shuffle_partition_counts,
)
from varve.jobs import marts
from varve.operators import range_join


@pytest.mark.parametrize("mass_of_versions", [10_000, 0])
def test_shuffle_partitions_scale_with_row_count_on_both_join_sides(
    spark, messy_lake, monkeypatch, mass_of_versions
):
    monkeypatch.setattr(range_join, "_MASS_OF_VERSIONS", mass_of_versions)
    connection = connect_duckdb(messy_lake)
    [(version_count,)] = connection.sql("SELECT count(id) FROM loan_replica").fetchall()
    with settings(spark, {"spark.varve.taskRows": str(version_count // 20)}):
        exposure_df = marts.holder_exposure_history(spark, messy_lake)
    probe_partitions, period_partitions = get_shuffle_partition_counts(
        exposure_df, "_share"
    )
    assert probe_partitions == period_partitions >= 20
    assert to_multiset(exposure_df) == to_multiset(
        connection.sql(marts.HOLDER_EXPOSURE_SQL).fetchall()
    )
