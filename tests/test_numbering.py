"""Tests that row numbers are consecutive across partitions and surrogate keys are stable."""

from __future__ import annotations

import random

from tests.support import to_multiset, create_df, settings
from varve.jobs import dimensions
from varve.operators.numbering import generate_surrogate_keys, add_row_numbers


def test_row_numbers_follow_sort_order_across_range_partitions(spark):
    values = random.Random(1).sample(range(-5000, 5000), 2000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_numbers(
            create_df(spark, zip(values), "value int"), ["value"], "no", after=10
        )
    assert len(numbered_df.inputFiles()) > 1
    assert to_multiset(numbered_df) == to_multiset(enumerate(sorted(values), start=11))


def test_generates_surrogate_keys_only_for_new_non_null_keys(spark):
    key_map_df = create_df(spark, [(1, "b"), (7, "d")], "no bigint, code string")
    source_df = create_df(spark, zip(["c", "b", None, "a", "c"]), "code string")
    assert to_multiset(
        generate_surrogate_keys(key_map_df, source_df, ["code"], "no")
    ) == to_multiset([(8, "a"), (9, "c")])
    assert generate_surrogate_keys(key_map_df, key_map_df, ["code"], "no").isEmpty()


def test_surrogate_keys_are_stable_across_reruns(spark, messy_lake, tmp_path):
    first_run = to_multiset(
        dimensions.surrogate_version_keys(spark, messy_lake, str(tmp_path))
    )
    assert (
        to_multiset(dimensions.surrogate_version_keys(spark, messy_lake, str(tmp_path)))
        == first_run
    )
