"""Tests that streaming results are independent of arrival order, batch boundaries and crashes."""

from __future__ import annotations

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.support import to_multiset, connect_duckdb
from varve.jobs import loading, streams
from varve.sources.publish import Publication
from varve.streaming.batches import BatchLedger

REFERENCE_SQL_BY_JOB = {
    streams.stream_merge_feed: streams.STREAM_MERGED_LOANS_SQL,
    streams.stream_land_feed: streams.LANDED_FEED_SQL,
    streams.stream_versions_from_changelog: loading.CARD_VERSIONS_SQL,
    streams.stream_current_state: streams.CURRENT_CARDS_SQL,
    streams.stream_change_monitor: streams.ARRIVAL_METRICS_SQL,
    streams.stream_postings_as_of: streams.POSTING_TOTALS_SQL,
}


@pytest.fixture
def random_deliveries(monkeypatch) -> None:
    """Assign rows to random batches, so even duplicates can arrive in different batches."""
    monkeypatch.setattr(
        streams, "equal_spans", lambda df, arrival, n: F.floor(F.rand(7) * n)
    )


@pytest.fixture
def crashes(monkeypatch) -> list[Exception]:
    """Crash during the second commit and right after the third, restarting the query each time."""
    original_finish = Publication.finish
    original_start = DataStreamWriter.start
    call_counter = count(1)
    errors = []

    def finish_with_failures(commit: Publication) -> None:
        call_number = next(call_counter)
        (Publication.replace_partitions if call_number == 2 else original_finish)(
            commit
        )
        if call_number in (2, 3):
            raise RuntimeError("crashed on purpose")

    def start_with_retry(writer: DataStreamWriter):
        query = original_start(writer)
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            assert "crashed on purpose" in str(error)
            errors.append(error)
            return start_with_retry(writer)
        return query

    monkeypatch.setattr(Publication, "finish", finish_with_failures)
    monkeypatch.setattr(DataStreamWriter, "start", start_with_retry)
    return errors


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_results_match_reference_sql_with_random_batches_and_crashes(
    spark, messy_lake, random_deliveries, crashes, job
):
    assert to_multiset(job(spark, messy_lake)) == to_multiset(
        connect_duckdb(messy_lake).sql(REFERENCE_SQL_BY_JOB[job]).fetchall()
    )
    assert len(crashes) == 2


def test_replay_rejects_non_empty_output_directory(spark, messy_lake, tmp_path):
    (tmp_path / "state").mkdir()
    with pytest.raises(ValueError, match="isn't empty"):
        streams.stream_merge_feed(spark, messy_lake, str(tmp_path))


def test_ledger_skips_batches_entirely_below_lower_bound(spark, tmp_path):
    ledger = BatchLedger(spark, str(tmp_path), spark.range(0).schema, "id")
    for batch_id, bounds in enumerate([(0, 10), (0, 0), (10, 20), (5, 7), (20, 30)]):
        ledger.record(spark.range(*bounds, numPartitions=1), batch_id)
    assert ledger.record(spark.range(99), 4).count == 10
    assert to_multiset(ledger.since(6, 3)) == to_multiset(zip([*range(6, 20), 6]))
    assert len(ledger.since(25, 4).inputFiles()) == 1
