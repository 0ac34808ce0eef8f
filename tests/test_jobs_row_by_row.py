"""Compare complex jobs with row-by-row, day-by-day Python implementations on the messy lake."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby, pairwise
from pathlib import Path
from types import SimpleNamespace as Row

import pyarrow.parquet as pq
import pytest

from tests.support import OPEN_END, to_multiset, month_of, run_concurrently
from varve.jobs import (
    auditing,
    dimensions,
    history,
    loading,
    marts,
    previews,
    steps,
    streams,
)

DAY = timedelta(days=1)
YEAR = [
    marts.FIRST_DAY + DAY * n
    for n in range((marts.LAST_DAY - marts.FIRST_DAY).days + 1)
]
MONTH_ENDS = sorted(set(map(month_of, YEAR)))


def text(day: date | None) -> str | None:
    return day and day.isoformat()


def total(values: Iterable[Decimal | None]) -> Decimal | None:
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


def group_rows(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def distinct(rows: Iterable[Row], excluded_column: str = "batch_no") -> list[Row]:
    unique_rows = {
        tuple(item for item in vars(row).items() if item[0] != excluded_column)
        for row in rows
    }
    return [Row(**dict(row)) for row in unique_rows]


def covers(row: Row, day: date) -> bool:
    start, end = row.eff_from_dt, row.eff_to_dt
    return None not in (start, day, end) and start <= day < end


def is_broken(row: Row) -> bool:
    return (
        None in (row.id, row.eff_from_dt, row.eff_to_dt)
        or row.eff_to_dt < row.eff_from_dt
    )


def closes(closure: Row, row: Row) -> bool:
    """Return whether `closure` supersedes the open version `row`.

    Feed rows have no month partition columns, so their months are derived from their dates.
    """
    from_month = getattr(row, "eff_from_month", month_of(row.eff_from_dt))
    to_month = getattr(row, "eff_to_month", month_of(row.eff_to_dt))
    key = closure.id, closure.eff_from_dt
    is_closed = month_of(closure.eff_to_dt) not in (None, OPEN_END)
    keys_match = None not in key and key == (row.id, row.eff_from_dt)
    return (
        is_closed
        and keys_match
        and (from_month, to_month) == (month_of(row.eff_from_dt), OPEN_END)
    )


def get_loans_as_of(lake: Row, day: date) -> dict[int, Row]:
    valid_rows = [
        row for row in lake.loan_replica if row.id is not None and covers(row, day)
    ]
    return {row.id: row for row in sorted(valid_rows, key=lambda row: row.change_no)}


def get_unchanged_intervals(lake: Row) -> list[tuple[date, date]]:
    """Return the date intervals within which no loan or holder version starts or ends."""
    rows = lake.loan_replica + lake.holder_replica
    boundaries = {day for row in rows for day in (row.eff_from_dt, row.eff_to_dt)}
    return list(pairwise(sorted(boundaries - {None})))


def has_version(lake: Row, holder_id: int, day: date) -> bool:
    return any(row.id == holder_id and covers(row, day) for row in lake.holder_replica)


def daily_portfolio(lake: Row) -> Iterator[tuple]:
    for day in YEAR:
        loans, prev_ids = (
            get_loans_as_of(lake, day),
            get_loans_as_of(lake, day - DAY).keys(),
        )
        balance = total(row.balance for row in loans.values()) or 0
        yield text(day), len(loans), len(loans.keys() - prev_ids), len(
            prev_ids - loans.keys()
        ), balance


def average_daily_balance(lake: Row) -> Iterator[tuple]:
    daily_rows = [
        (month_of(day), row)
        for day in YEAR
        for row in get_loans_as_of(lake, day).values()
    ]
    for (loan_id, month), month_rows in group_rows(
        daily_rows, lambda pair: (pair[1].id, pair[0])
    ).items():
        balances = [row.balance for _, row in month_rows if row.balance is not None]
        average = float(sum(balances)) / len(balances) if balances else None
        yield loan_id, text(month), len(month_rows), len(balances), average, max(
            balances, default=None
        )


def month_end_mart(lake: Row) -> Iterator[tuple]:
    for day in MONTH_ENDS:
        groups = group_rows(
            get_loans_as_of(lake, day).values(),
            lambda row: (row.branch_id, row.product),
        )
        for key, rows in groups.items():
            holder_ids = {row.holder_id for row in rows} - {None}
            yield text(day), *key, len(rows), len(holder_ids), total(
                row.balance for row in rows
            )


def balance_roll_forward(lake: Row) -> Iterator[tuple]:
    columns = "opening entered exited moved_in moved_out changed closing".split()
    for day in MONTH_ENDS:
        opening_loans = get_loans_as_of(lake, day.replace(day=1) - DAY)
        closing_loans = get_loans_as_of(lake, day)
        totals_by_product = defaultdict(Counter)
        for loans, other_loans, sign, balance_col, entry_exit_col, transfer_col in (
            (opening_loans, closing_loans, -1, "opening", "exited", "moved_out"),
            (closing_loans, opening_loans, 1, "closing", "entered", "moved_in"),
        ):
            for row in loans.values():
                totals, amount = totals_by_product[row.product], row.balance or 0
                totals[balance_col] += amount
                if row.id in other_loans and other_loans[row.id].product == row.product:
                    totals["changed"] += sign * amount
                else:
                    totals[
                        transfer_col if row.id in other_loans else entry_exit_col
                    ] += amount
        for product, totals in totals_by_product.items():
            yield text(day), product, *(totals[column] for column in columns)


def holder_exposure_history(lake: Row) -> Iterator[tuple]:
    def normalize_open_end(row: Row) -> Row:
        is_open = row.eff_to_dt and row.eff_to_dt >= OPEN_END.replace(day=1)
        return Row(**vars(row) | {"eff_to_dt": OPEN_END}) if is_open else row

    lake = Row(
        loan_replica=list(map(normalize_open_end, lake.loan_replica)), holder_replica=[]
    )
    for holder_id in {row.holder_id for row in lake.loan_replica} - {None}:

        def compute_exposure(
            interval: tuple[date, date], holder_id: int = holder_id
        ) -> tuple:
            loans = [
                row
                for row in get_loans_as_of(lake, interval[0]).values()
                if row.holder_id == holder_id
            ]
            return len(loans), total(row.balance for row in loans) or 0

        for (loan_count, balance), (*intervals,) in groupby(
            get_unchanged_intervals(lake), compute_exposure
        ):
            if loan_count:
                yield holder_id, text(intervals[0][0]), text(
                    intervals[-1][1]
                ), loan_count, balance


def uncovered_references(lake: Row) -> Iterator[tuple]:
    intervals = get_unchanged_intervals(lake)
    known_ids = {row.id for row in lake.holder_replica}
    for row in distinct(lake.loan_replica):
        holder_id, loan_intervals = row.holder_id, [
            interval for interval in intervals if covers(row, interval[0])
        ]
        gaps = [
            (start, end)
            for start, end in loan_intervals
            if not has_version(lake, holder_id, start)
        ]
        if gaps and holder_id is not None:
            gap_days = sum((end - start).days for start, end in gaps)
            yield row.change_no, row.id, holder_id, text(
                gaps[0][0]
            ), gap_days, holder_id in known_ids


def infer_missing_holders(lake: Row) -> Iterator[tuple]:
    for holder_id, rows in group_rows(
        lake.loan_replica, lambda row: row.holder_id
    ).items():
        missing_by_interval = {
            (start, end): any(covers(row, start) for row in rows)
            > has_version(lake, holder_id, start)
            for start, end in get_unchanged_intervals(lake)
        }
        for is_missing, (*intervals,) in groupby(
            missing_by_interval, missing_by_interval.get
        ):
            if is_missing and holder_id is not None:
                yield holder_id, text(intervals[0][0]), text(intervals[-1][1])


def get_card_changes(lake: Row) -> dict[int, list[Row]]:
    sorted_changes = sorted(
        lake.card_changelog, key=lambda row: (row.changed_at, row.change_no)
    )
    return group_rows(sorted_changes, lambda row: row.id)


def card_versions(lake: Row) -> Iterator[tuple]:
    for card_id, rows in get_card_changes(lake).items():
        state_by_day = {
            row.changed_at.date(): row.op != "D"
            and (row.holder_id, row.status, row.credit_limit)
            for row in rows
        }
        start_dates = [
            next(days) for _, days in groupby(state_by_day, state_by_day.get)
        ]
        for period in pairwise([*start_dates, OPEN_END]):
            if state := state_by_day[period[0]]:
                yield card_id, *state, *map(text, [*period, *map(month_of, period)])


def current_cards(lake: Row) -> Iterator[tuple]:
    for *_, row in get_card_changes(lake).values():
        if row.op != "D":
            yield row.id, row.change_no, row.changed_at, row.holder_id, row.status, row.credit_limit


def card_arrivals(lake: Row) -> Iterator[tuple]:
    groups = group_rows(
        lake.card_changelog, lambda row: (text(row.changed_at.date()), row.op)
    )
    for key, rows in groups.items():
        lags = [
            int((row.received_at - row.changed_at).total_seconds())
            for row in distinct(rows)
        ]
        yield *key, len(rows), len(lags), sum(lag > 3600 for lag in lags), max(lags)


def feed_batch_report(lake: Row) -> Iterator[tuple]:
    for batch_no, rows in group_rows(lake.loan_feed, lambda row: row.batch_no).items():
        prior_rows = [row for row in lake.loan_feed if row.batch_no < batch_no]
        new_rows = [
            row
            for row in rows
            if all(prior.change_no != row.change_no for prior in prior_rows)
        ]
        prior_by_id = group_rows(
            (row for row in prior_rows if row.id is not None), lambda row: row.id
        )
        known_ids = {None, *(row.id for row in prior_rows + lake.loan_replica)}
        yield (
            batch_no,
            len(rows),
            sum(row.eff_to_dt == OPEN_END for row in rows),
            sum(row.eff_to_dt not in (OPEN_END, None) for row in rows),
            sum(map(is_broken, rows)),
            len(rows) - len({row.change_no for row in rows}),
            len(rows) - len(new_rows),
            sum(
                any(prior.change_no > row.change_no for prior in prior_by_id[row.id])
                for row in new_rows
            ),
            len({row.id for row in rows} - known_ids),
        )


def classify_increment(lake: Row) -> Iterator[tuple]:
    key_counts = Counter((row.id, row.eff_from_dt) for row in lake.account_incr)
    for row in lake.account_incr:
        as_closure = Row(id=row.id, eff_from_dt=row.eff_from_dt, eff_to_dt=date.min)
        has_open_match = any(closes(as_closure, stored) for stored in lake.account_init)
        if is_broken(row):
            category = "invalid"
        elif all(stored.id != row.id for stored in lake.account_init):
            category = "new_id"
        elif month_of(row.eff_to_dt) == OPEN_END:
            category = "doubles_open" if has_open_match else "new_open"
        else:
            category = "closes" if has_open_match else "extra_closed"
        key_count = key_counts[row.id, row.eff_from_dt]
        yield row.id, text(row.eff_from_dt), text(row.eff_to_dt), category, key_count


def bitemporal_history(lake: Row) -> Iterator[tuple]:
    stored = [(row, None) for row in lake.loan_replica]
    for batch_no, rows in sorted(
        group_rows(lake.loan_feed, lambda row: row.batch_no).items()
    ):
        by_superseded = group_rows(
            stored, lambda entry: any(closes(row, entry[0]) for row in rows)
        )
        yield from (
            (row.change_no, added_by, batch_no) for row, added_by in by_superseded[True]
        )
        stored = by_superseded[False] + [(row, batch_no) for row in rows]
    yield from ((row.change_no, added_by, None) for row, added_by in stored)


def streamed_loans(lake: Row) -> Iterator[tuple]:
    feed = distinct(lake.loan_feed)
    for row in lake.loan_replica + feed:
        if not any(
            closes(other, row) and other.change_no > row.change_no for other in feed
        ):
            yield row.change_no, row.id, row.balance


def landed_rows(lake: Row) -> Iterator[tuple]:
    for row in distinct(lake.loan_feed):
        yield "quarantine" if is_broken(row) else "staging", row.change_no, row.id


def posting_totals(lake: Row) -> Iterator[tuple]:
    def get_group_key(posting: Row) -> tuple:
        loan = get_loans_as_of(lake, posting.value_dt).get(posting.loan_id)
        loan_attributes = (
            (True, loan.product, loan.status) if loan else (False, None, None)
        )
        return text(month_of(posting.value_dt)), *loan_attributes

    for key, rows in group_rows(distinct(lake.loan_postings), get_group_key).items():
        yield *key, len(rows), total(row.amount for row in rows)


# Maps each job to its reference implementation and the columns to compare ("*" for all).
REFERENCE_IMPLEMENTATIONS = {
    marts.daily_portfolio: (daily_portfolio, "*"),
    marts.average_daily_balance: (average_daily_balance, "*"),
    marts.month_end_mart: (month_end_mart, "*"),
    marts.balance_roll_forward: (balance_roll_forward, "*"),
    marts.holder_exposure_history: (holder_exposure_history, "*"),
    auditing.uncovered_references: (uncovered_references, "*"),
    dimensions.infer_missing_holders: (
        infer_missing_holders,
        "id eff_from_dt eff_to_dt",
    ),
    loading.versions_from_changelog: (card_versions, "*"),
    previews.feed_batch_report: (feed_batch_report, "*"),
    previews.classify_increment: (classify_increment, "*"),
    history.bitemporal_history: (bitemporal_history, "change_no added_by removed_by"),
    streams.stream_versions_from_changelog: (card_versions, "*"),
    streams.stream_current_state: (current_cards, "*"),
    streams.stream_change_monitor: (card_arrivals, "*"),
    streams.stream_merge_feed: (streamed_loans, "change_no id balance"),
    streams.stream_land_feed: (landed_rows, "landed_in change_no id"),
    streams.stream_postings_as_of: (posting_totals, "*"),
}


@pytest.fixture(scope="module")
def lake(messy_lake) -> Row:
    tables = {
        path.stem: pq.read_table(path).to_pylist()
        for path in Path(messy_lake).iterdir()
    }
    return Row(**{name: [Row(**row) for row in rows] for name, rows in tables.items()})


@pytest.fixture(scope="module")
def results(request, spark, messy_lake):
    def run_job(job) -> Counter:
        return to_multiset(
            job(spark, messy_lake).select(REFERENCE_IMPLEMENTATIONS[job][1].split())
        )

    yield from run_concurrently(request, run_job, "job")


@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS, ids=lambda job: job.__name__)
def test_job_matches_reference_implementation(lake, results, job):
    expected = to_multiset(REFERENCE_IMPLEMENTATIONS[job][0](lake))
    assert expected
    assert results[job,].result() == expected


def test_affected_months_are_sorted_ascending(spark, small_lake):
    months = [month for month, _ in steps.affected_periods(spark, small_lake).collect()]
    assert len(months) > 10
    assert months == sorted(months)
