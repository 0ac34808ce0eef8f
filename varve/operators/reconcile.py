"""Reconcile a merged replica against its source snapshot and increment.

The count check is cheap but assumes that the snapshot contains open rows with ids 1 to N and
that each increment row with a higher id adds one open row. The key-level checks explain count
mismatches and detect errors that cancel out in the totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.values import structs_differ, first_matching_label, zero_if_null
from varve.spec import STANDARD, HistorySpec


def is_new_id(snapshot: DataFrame, spec: HistorySpec = STANDARD) -> Column:
    """Check whether the id exceeds the snapshot's row count (its max id, if ids are dense)."""
    return F.col(spec.keys[0]) > snapshot.agg(F.count("*")).scalar()


def is_closed_by_end_date(spec: HistorySpec = STANDARD) -> Column:
    """Check the source's definition of closed: the end date is not exactly the open-end date."""
    return F.col(spec.valid_to) != F.lit(spec.open_end)


def compute_control_counts(
    snapshot: DataFrame,
    increment: DataFrame | None,
    replica: DataFrame,
    spec: HistorySpec = STANDARD,
) -> DataFrame:
    """Aggregate the three tables at once into one row of five counts and two pass/fail flags."""
    if increment is None:
        increment = snapshot.limit(0)
    flag_dfs = [
        snapshot.select(F.lit(True).alias("init_rows")),
        increment.select(
            is_new_id(snapshot, spec).alias("new_rows"),
            is_closed_by_end_date(spec).alias("closed_incr"),
        ),
        replica.select(
            spec.is_open.alias("open_result"), spec.is_closed.alias("closed_result")
        ),
    ]
    combined = _union_all(flag_dfs)
    return combined.agg(
        *[F.count_if(name).alias(name) for name in combined.columns]
    ).withColumns(
        {
            "open_ok": F.col("init_rows") + F.col("new_rows") == F.col("open_result"),
            "closed_ok": F.col("closed_incr") == F.col("closed_result"),
        }
    )


def summarise_count_checks(counts: DataFrame) -> DataFrame:
    """Unpivot the control counts into one result row each for the open and closed checks."""
    checks = counts.select(
        F.stack(
            F.lit(2),
            *(
                F.lit("open"),
                F.col("init_rows") + F.col("new_rows"),
                "open_result",
                "open_ok",
            ),
            *(F.lit("closed"), "closed_incr", "closed_result", "closed_ok"),
        ).alias("check_name", "expected", "actual", "ok")
    )
    # Keep these messages stable: operators' log searches rely on the exact wording.
    match_template = "%s records match: %s"
    mismatch_template = "ERROR: Expected %s records: %s, actual: %s"
    message = F.when(
        F.col("ok"), F.format_string(match_template, F.initcap("check_name"), "actual")
    )
    return checks.withColumn(
        "message",
        message.otherwise(
            F.format_string(mismatch_template, "check_name", "expected", "actual")
        ),
    )


def find_open_row_mismatches(
    snapshot: DataFrame,
    increment: DataFrame,
    replica: DataFrame,
    spec: HistorySpec = STANDARD,
) -> DataFrame:
    """Return the ids whose open row count differs from what the count check expects."""
    open_rows = replica.filter(spec.is_open)
    sources = {"init_rows": snapshot, "incr_rows": increment, "open_rows": open_rows}
    flag_dfs = [
        df.select(*spec.keys, F.lit(True).alias(name)) for name, df in sources.items()
    ]
    counts = (
        _union_all(flag_dfs)
        .groupBy(*spec.keys)
        .agg(*[F.count(name).alias(name) for name in sources])
    )
    expected = F.col("init_rows") + zero_if_null(
        F.when(is_new_id(snapshot, spec), F.col("incr_rows"))
    )
    return counts.select(
        *spec.keys,
        "init_rows",
        "incr_rows",
        expected.alias("expected_open"),
        "open_rows",
    ).filter(F.col("expected_open") != F.col("open_rows"))


def reconcile_with_extract(
    replica: DataFrame,
    extract: DataFrame,
    payload: Sequence[str],
    spec: HistorySpec = STANDARD,
) -> DataFrame:
    """Compare the open rows with a full extract of the source, which has one row per key.

    `finding` is 'missing' (only in the extract), 'surplus' (only in the replica), 'multiple'
    (more than one open row) or 'differs' (one open row with a different payload).
    """
    replica_state = (
        replica.filter(spec.is_open & spec.has_key)
        .groupBy(*spec.keys)
        .agg(
            F.count("*").alias("open_rows"),
            F.any_value(F.struct(*payload)).alias("_held"),
        )
    )
    source_state = extract.filter(spec.has_key).select(
        *spec.keys, F.struct(*payload).alias("_live")
    )
    finding = first_matching_label(
        {
            "missing": F.col("_held").isNull(),
            "surplus": F.col("_live").isNull(),
            "multiple": F.col("open_rows") > 1,
            "differs": structs_differ(F.col("_held"), F.col("_live"), payload),
        }
    )
    return (
        replica_state.join(source_state, list(spec.keys), "full")
        .select(
            *spec.keys,
            finding.alias("finding"),
            zero_if_null("open_rows").alias("open_rows"),
        )
        .filter(F.col("finding").isNotNull())
    )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    combined = dfs[0]
    for df in dfs[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined
