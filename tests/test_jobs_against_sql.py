"""Check that each job expressible in SQL matches its reference query on clean, messy and empty tables."""

from __future__ import annotations

import pytest

from tests.support import to_multiset, connect_duckdb, run_concurrently
from varve.jobs import (
    auditing,
    dimensions,
    enrichment,
    estimates,
    history,
    links,
    loading,
    marts,
    merging,
    previews,
    reconciling,
    recovery,
    steps,
    streams,
    upkeep,
)

REFERENCE_SQL_BY_JOB = {
    loading.init_load_parquet: loading.LOADED_ACCOUNTS_SQL,
    loading.init_load_orc: loading.LOADED_ACCOUNTS_SQL,
    loading.migrate_layout: loading.STORED_LOANS_SQL,
    loading.versions_from_changelog: loading.CARD_VERSIONS_SQL,
    loading.increment_from_extract: loading.EXTRACT_INCREMENT_SQL,
    merging.scd2_merge_in_place: merging.MERGED_ACCOUNTS_SQL,
    merging.scd2_merge_staged_orc: merging.MERGED_ACCOUNTS_SQL,
    merging.merge_into_history: merging.MERGED_LOANS_SQL,
    merging.merge_with_quarantine: merging.MERGED_AND_QUARANTINED_SQL,
    merging.merge_batches_in_order: merging.CAUGHT_UP_LOANS_SQL,
    merging.upsert_versions: merging.UPSERTED_LOANS_SQL,
    merging.merge_with_schema_change: merging.MERGED_HOLDERS_SQL,
    merging.merge_atomic_publish: merging.VERSION_TOTALS_SQL,
    recovery.publish_to_object_store: merging.MERGED_ACCOUNTS_SQL,
    recovery.merge_restart_in_place: merging.MERGED_ACCOUNTS_SQL,
    recovery.merge_restart_staged: merging.MERGED_LOANS_SQL,
    recovery.merge_rollback: recovery.LOANS_BEFORE_LAST_BATCH_SQL,
    recovery.sync_standby_replica: recovery.SYNC_ACTIONS_SQL,
    previews.merge_dry_run: previews.MERGE_IMPACT_SQL,
    previews.merge_change_feed: previews.MERGE_CHANGES_SQL,
    previews.classify_increment: previews.INCREMENT_CLASSES_SQL,
    previews.closure_payload_drift: previews.PAYLOAD_DRIFT_SQL,
    previews.feed_batch_report: previews.DELIVERY_REPORT_SQL,
    reconciling.reconcile_counts: reconciling.CONTROL_COUNTS_SQL,
    reconciling.reconcile_counts_orc: reconciling.CONTROL_COUNTS_SQL,
    reconciling.reconcile_report: reconciling.CHECK_RESULTS_SQL,
    reconciling.load_merge_check: reconciling.STAGE_CHECKS_SQL,
    reconciling.reconcile_by_id: reconciling.OPEN_ROWS_BY_ID_SQL,
    reconciling.reconcile_with_source: reconciling.SOURCE_FINDINGS_SQL,
    upkeep.archive_closed_partitions: upkeep.LOANS_BY_TIER_SQL,
    upkeep.vacuum_replica: upkeep.RETAINED_VERSION_TOTALS_SQL,
    upkeep.erase_holders: upkeep.LOANS_AFTER_ERASURE_SQL,
    upkeep.repair_replica: upkeep.REPAIRED_LOANS_SQL,
    upkeep.apply_backdated_corrections: upkeep.CORRECTED_LOANS_SQL,
    auditing.partition_profile: auditing.PARTITION_PROFILE_SQL,
    auditing.duplicate_version_keys: auditing.DUPLICATE_KEYS_SQL,
    auditing.open_row_audit: auditing.OPEN_ROW_FINDINGS_SQL,
    auditing.validity_overlaps: auditing.OVERLAPS_SQL,
    auditing.validity_gaps: auditing.GAPS_SQL,
    auditing.uncovered_references: auditing.UNCOVERED_LOANS_SQL,
    history.current_state: history.CURRENT_LOANS_SQL,
    history.state_as_of: history.LOANS_AS_OF_SQL,
    history.changes_between_dates: history.NET_CHANGES_SQL,
    history.attribute_change_log: history.ATTRIBUTE_CHANGES_SQL,
    history.status_transitions: history.STATUS_MATRIX_SQL,
    history.rechain_validity: history.RECHAINED_LOANS_SQL,
    history.collapse_unchanged_versions: history.COLLAPSED_LOANS_SQL,
    enrichment.postings_as_of_join: enrichment.ENRICHED_POSTINGS_SQL,
    enrichment.temporal_join_holders: enrichment.LOANS_WITH_HOLDERS_SQL,
    enrichment.restated_postings: enrichment.RESTATED_POSTINGS_SQL,
    dimensions.surrogate_version_keys: dimensions.VERSION_SURROGATE_KEYS_SQL,
    dimensions.infer_missing_holders: dimensions.MISSING_HOLDER_PERIODS_SQL,
    dimensions.status_with_context: dimensions.STATUS_CONTEXT_SQL,
    history.bitemporal_history: history.LOANS_WITH_BATCHES_SQL,
    marts.balance_roll_forward: marts.BALANCE_MOVEMENTS_SQL,
    marts.month_end_mart: marts.MONTH_END_TOTALS_SQL,
    marts.holder_exposure_history: marts.HOLDER_EXPOSURE_SQL,
    marts.daily_portfolio: marts.DAILY_TOTALS_SQL,
    marts.average_daily_balance: marts.MONTHLY_BALANCES_SQL,
    marts.mart_incremental_refresh: marts.OPEN_ACCOUNT_TOTALS_SQL,
    links.refinance_roots: links.LOAN_ROOTS_SQL,
    links.holder_identity_groups: links.HOLDER_GROUPS_SQL,
    links.branch_rollup_as_of: links.BRANCH_TOTALS_SQL,
    streams.stream_merge_feed: streams.STREAM_MERGED_LOANS_SQL,
    streams.stream_land_feed: streams.LANDED_FEED_SQL,
    streams.stream_versions_from_changelog: loading.CARD_VERSIONS_SQL,
    streams.stream_current_state: streams.CURRENT_CARDS_SQL,
    streams.stream_change_monitor: streams.ARRIVAL_METRICS_SQL,
    streams.stream_postings_as_of: streams.POSTING_TOTALS_SQL,
    estimates.approx_hot_keys: estimates.FREQUENT_VALUES_SQL,
    steps.parquet_scan: steps.DELIVERED_INCREMENT_SQL,
    steps.orc_scan: steps.OPEN_AFTER_MERGE_SQL,
    steps.add_periods: steps.INCREMENT_WITH_MONTHS_SQL,
    steps.period_as_string: steps.INCREMENT_FOLDERS_SQL,
    steps.align_schema: steps.ALIGNED_INCREMENT_SQL,
    steps.rebalance_layout: steps.ALIGNED_INCREMENT_SQL,
    steps.closed_rows: steps.CLOSURES_BY_MONTH_SQL,
    steps.closed_rows_by_day: steps.CLOSURES_BY_DAY_SQL,
    steps.new_id_rows: steps.NEW_ACCOUNT_ROWS_SQL,
    steps.closed_keys: steps.CLOSED_KEYS_SQL,
    steps.affected_periods: steps.AFFECTED_MONTHS_SQL,
    steps.target_slice: steps.AFFECTED_ROWS_SQL,
    steps.survivors: steps.RETAINED_ROWS_SQL,
    steps.union_increment: steps.WRITTEN_ROWS_SQL,
    steps.scd2_apply: merging.MERGED_ACCOUNTS_SQL,
    steps.open_rows: steps.OPEN_AFTER_MERGE_SQL,
    steps.append_increment: steps.APPENDED_ACCOUNTS_SQL,
    steps.dynamic_overwrite: steps.OVERWRITTEN_ACCOUNTS_SQL,
    steps.partition_drop: steps.ACCOUNTS_WITHOUT_EMPTIED_MONTHS_SQL,
}
LAKES = ["small_lake", "messy_lake", "empty_lake"]
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


@pytest.fixture(scope="module")
def results(request, spark):
    lake_dirs = {lake: request.getfixturevalue(lake) for lake in LAKES}

    def run_job(job, lake):
        result_df = job(spark, lake_dirs[lake])
        return result_df.dtypes, to_multiset(result_df)

    yield from run_concurrently(request, run_job, "job", "lake")


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
@pytest.mark.parametrize("lake", LAKES)
def test_job_matches_reference_sql(request, results, job, lake):
    expected = connect_duckdb(request.getfixturevalue(lake)).sql(
        REFERENCE_SQL_BY_JOB[job]
    )
    expected_types = [
        SPARK_TYPES.get(name := str(dtype).lower(), name) for dtype in expected.types
    ]
    actual_dtypes, actual_rows = results[job, lake].result()
    assert actual_dtypes == list(zip(expected.columns, expected_types))
    assert actual_rows == to_multiset(expected.fetchall())
