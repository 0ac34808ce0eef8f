"""Semantics of merging an increment into an SCD Type 2 replica.

A source closes a version by resending it with an actual end date (a closure). The merge removes
each open replica row that has a matching closure in the increment, then appends the whole
increment. As a result, an open increment row replaces nothing, an unmatched closure is still
appended, rows in the same increment never remove each other, and nothing is deduplicated.

Increments must already be prepared: they have the replica's columns, including the month columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.values import zero_if_null
from varve.operators.exclusion import KeySet
from varve.operators.joins import splittable_join
from varve.spec import STANDARD, HistorySpec


def get_closure_keys(increment: DataFrame, spec: HistorySpec = STANDARD) -> DataFrame:
    """Return the join key that matches each closure to the open row it replaces."""
    return increment.filter(spec.is_closed).select(spec.twin_key)


def get_affected_months(
    increment: DataFrame, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Return the start months in which open rows may be closed, each with a `closed_rows` count."""
    closures = get_closure_keys(increment, spec).filter(
        F.col(spec.from_month).isNotNull()
    )
    return closures.groupBy(spec.from_month).agg(F.count("*").alias("closed_rows"))


def superseded(
    replica: DataFrame, increment: DataFrame, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Return the open replica rows that the increment closes."""
    closures = KeySet.counted(get_closure_keys(increment, spec), spec.twin_key)
    return closures.matching(replica.filter(spec.is_open))


def get_remaining_open_rows(
    replica: DataFrame, increment: DataFrame, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Return the open replica rows that the increment does not close."""
    closures = KeySet.counted(get_closure_keys(increment, spec), spec.twin_key)
    return closures.others(replica.filter(spec.is_open))


def mark_superseded(
    replica: DataFrame, increment: DataFrame, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Return all replica rows with a boolean `superseded` column."""
    closures = (
        get_closure_keys(increment, spec)
        .distinct()
        .withColumn("superseded", F.lit(True))
    )
    is_superseded = F.coalesce(spec.is_open & F.col("superseded"), F.lit(False))
    return splittable_join(replica, closures, spec.twin_key).withColumn(
        "superseded", is_superseded
    )


def merge(
    replica: DataFrame, increment: DataFrame, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Return the replica with the increment merged in. Closed replica rows bypass the join."""
    history = replica.filter(spec.is_not_open)
    return history.unionByName(
        get_remaining_open_rows(replica, increment, spec)
    ).unionByName(increment)


def get_latest_closures(
    df: DataFrame, order: str, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Return each version closed in `df`, with its closures' maximum `order` as `closed_at`."""
    return (
        df.filter(spec.is_closed)
        .groupBy(spec.twin_key)
        .agg(F.max(order).alias("closed_at"))
    )


def drop_superseded(
    df: DataFrame, closure_source: DataFrame, order: str, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Drop open rows that have a matching closure with a higher `order` in `closure_source`."""
    closures = get_latest_closures(closure_source, order, spec)
    is_closed_later = F.col("closed_at") > F.col(order)
    still_open = splittable_join(
        df.filter(spec.is_open),
        closures,
        spec.twin_key,
        "left_anti",
        where=is_closed_later,
    )
    return df.filter(spec.is_not_open).unionByName(still_open)


def combine_batches(
    feed: DataFrame, batch_col: str, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Combine the feed's batches into one increment equivalent to merging them in ascending order.

    Only the open rows that a later batch would remove are dropped. Catching up with this increment
    rewrites the replica's open partitions once instead of once per batch.
    """
    feed = spec.with_months(feed)
    return drop_superseded(feed, feed, batch_col, spec).drop(batch_col)


def track_row_lifetimes(
    replica: DataFrame, feed: DataFrame, batch_col: str, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Return every row that is in the replica at any point as the feed's batches merge in order.

    `added_by` is the batch that inserted the row, or null if it already existed. `removed_by` is
    the first later batch that closes it, or null if none does. Together they allow any intermediate
    state to be reconstructed.
    """
    feed = spec.with_months(feed)
    all_rows = replica.unionByName(
        feed.select(*replica.columns, batch_col), allowMissingColumns=True
    )
    version_window = Window.partitionBy(spec.twin_key).orderBy("removed_by")
    closures = (
        feed.filter(spec.is_closed)
        .select(*spec.twin_key, F.col(batch_col).alias("removed_by"))
        .distinct()
        .withColumn("_closed_before", F.lag("removed_by").over(version_window))
    )
    is_closed_later = F.col(batch_col).isNull() | (
        F.col(batch_col) < F.col("removed_by")
    )
    is_first_closure = F.col("_closed_before").isNull() | (
        F.col("_closed_before") <= F.col(batch_col)
    )
    open_row_lifetimes = splittable_join(
        all_rows.filter(spec.is_open),
        closures,
        spec.twin_key,
        where=is_closed_later & is_first_closure,
        lookup_rows=feed.count(),
    )
    return (
        all_rows.filter(spec.is_not_open)
        .unionByName(
            open_row_lifetimes.drop("_closed_before"), allowMissingColumns=True
        )
        .withColumnRenamed(batch_col, "added_by")
    )


def build_change_feed(
    replica: DataFrame, increment: DataFrame, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Return the rows that a merge deletes and inserts, labelled with a `change_type`.

    'removed' is a superseded open row, 'closing' an increment row that supersedes one, and
    'added' any other increment row.
    """
    removed = superseded(replica, increment, spec)
    removed_keys = (
        removed.select(spec.twin_key).distinct().withColumn("_has_twin", F.lit(True))
    )
    is_closing = spec.is_closed & F.col("_has_twin")
    inserted = splittable_join(increment, removed_keys, spec.twin_key).select(
        F.when(is_closing, "closing").otherwise("added").alias("change_type"),
        *increment.columns,
    )
    return removed.select(F.lit("removed").alias("change_type"), "*").unionByName(
        inserted
    )


def dry_run_merge(
    replica: DataFrame, increment: DataFrame, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Count the existing, superseded and remaining open rows for each affected start month."""
    monthly_counts = (
        mark_superseded(replica.filter(spec.is_open), increment, spec)
        .groupBy(spec.from_month)
        .agg(
            F.count("*").alias("open_rows"),
            F.count_if("superseded").alias("superseded_rows"),
        )
    )
    open_count = zero_if_null("open_rows")
    superseded_count = zero_if_null("superseded_rows")
    return (
        get_affected_months(increment, spec)
        .join(monthly_counts, spec.from_month, "left")
        .select(
            spec.from_month,
            "closed_rows",
            open_count.alias("open_rows"),
            superseded_count.alias("superseded_rows"),
            (open_count - superseded_count).alias("surviving_rows"),
            ((open_count > 0) & (open_count == superseded_count)).alias("emptied"),
        )
    )
