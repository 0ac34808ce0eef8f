"""Profile increments and check their data quality before they are merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.values import structs_differ, diff_fields, first_matching_label
from varve.operators.exclusion import KeySet
from varve.operators.increment import is_invalid_version
from varve.operators.joins import splittable_join
from varve.operators.reconcile import is_closed_by_end_date
from varve.spec import STANDARD, HistorySpec


def classify_increment_rows(
    replica: DataFrame, increment: DataFrame, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Classify increment rows by their effect on the replica and count the rows per version key.

    `row_class` is 'invalid', 'new_id', 'closes' or 'doubles_open' (a closed or open row whose
    version is open in the replica), 'new_open' or 'extra_closed'.
    """
    incoming = spec.with_months(increment.select(*spec.keys, *spec.period))
    incoming_keys = KeySet.counted(incoming, spec.keys)
    matched = incoming_keys.matching(replica)
    existing_keys = (
        matched.select(*spec.keys).distinct().withColumn("_known", F.lit(True))
    )
    open_keys = matched.filter(spec.is_open).select(spec.twin_key).distinct()
    versions = (
        incoming.groupBy(spec.twin_key)
        .agg(F.count("*").alias("key_rows"))
        .join(open_keys.withColumn("_has_twin", F.lit(True)), spec.twin_key, "left")
        .join(existing_keys, list(spec.keys), "left")
    )
    row_class = first_matching_label(
        {
            "invalid": is_invalid_version(spec),
            "new_id": F.col("_known").isNull(),
            "closes": F.col("_has_twin") & spec.is_closed,
            "doubles_open": F.col("_has_twin"),
            "new_open": spec.is_open,
        },
        otherwise="extra_closed",
    )
    joined = splittable_join(
        incoming,
        versions,
        spec.twin_key,
        "inner",
        null_safe=True,
        lookup_rows=incoming_keys.count,
    )
    return joined.select(
        *spec.keys, *spec.period, row_class.alias("row_class"), "key_rows"
    )


def find_payload_drift(
    replica: DataFrame,
    increment: DataFrame,
    payload_cols: Sequence[str],
    spec: HistorySpec = STANDARD,
) -> DataFrame:
    """Return the payload differences between each closing row and the open version it replaces."""
    id_cols = [*spec.keys, *spec.period]
    old, new = F.col("_old"), F.col("_new")
    closures = spec.with_months(increment).filter(spec.is_closed)
    open_versions = KeySet.counted(closures, spec.version_key).matching(
        replica.filter(spec.is_open)
    )
    pairs = splittable_join(
        closures.select(*id_cols, F.struct(*payload_cols).alias("_new")),
        open_versions.select(
            *spec.version_key, F.struct(*payload_cols).alias("_old")
        ).distinct(),
        spec.version_key,
        "inner",
        where=structs_differ(old, new, payload_cols),
    )
    diffs = pairs.select(*id_cols, F.inline(diff_fields(old, new, payload_cols)))
    return diffs.dropna(subset="column_name").distinct()


def build_batch_quality_report(
    replica: DataFrame, feed: DataFrame, batch_col: str, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Return row counts and data quality metrics for each batch of a feed.

    A row is repeated if its sequence number occurs more than once in its batch, resent if it was in
    an earlier batch, and late if it is not resent but an earlier batch had a higher sequence number
    for its key. Rows sharing a batch and sequence number must be exact duplicates. They are
    deduplicated first, so no window partition has more rows than there are batches.
    """
    keys = list(spec.keys)
    sequence_col = spec.sequence
    deduplicated = (
        feed.groupBy(
            sequence_col,
            batch_col,
            *keys,
            is_closed_by_end_date(spec).alias("_closed"),
            is_invalid_version(spec).alias("_broken"),
        )
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_resent",
            F.min(batch_col).over(Window.partitionBy(sequence_col)) < F.col(batch_col),
        )
    )
    prior_batches = (
        Window.partitionBy(keys)
        .orderBy(batch_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matched = KeySet.counted(feed, keys).matching(replica.select(keys))
    existing_keys = matched.distinct().withColumn("_known", F.lit(True))
    key_stats = (
        feed.filter(spec.has_key)
        .groupBy(*keys, batch_col)
        .agg(F.max(sequence_col).alias("_highest"))
        .withColumn("_highest_before", F.max("_highest").over(prior_batches))
        .join(existing_keys, keys, "left")
    )
    conditions = {
        "row_count": F.lit(True),
        "open_rows": ~F.col("_closed"),
        "closed_rows": F.col("_closed"),
        "broken_rows": F.col("_broken"),
        "resent_rows": F.col("_resent"),
        "late_rows": ~F.col("_resent")
        & (F.col("_highest_before") > F.col(sequence_col)),
    }
    counts = [
        F.sum(F.when(cond, F.col("_rows")).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    ]
    is_new_key = F.col("_known").isNull() & F.col("_highest_before").isNull()
    return (
        splittable_join(deduplicated, key_stats, [*keys, batch_col])
        .groupBy(batch_col)
        .agg(
            *counts[:4],
            F.sum(F.col("_rows") - 1).alias("repeated_rows"),
            *counts[4:],
            F.count_if(is_new_key & (F.col(sequence_col) == F.col("_highest"))).alias(
                "new_ids"
            ),
        )
    )
