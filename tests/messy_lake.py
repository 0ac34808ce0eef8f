"""Generate a small data lake full of nulls, duplicates, overlaps, cycles and outlier dates.

All rows are synthetic. Values are drawn from low-cardinality domains to force collisions, and each
history table is skewed so that id 1 accounts for about a third of its rows.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import OPEN_END, month_of

Row = dict[str, Any]

_MONEY = pa.decimal128(18, 2)
_MAX_AMOUNT = "9999999999999999.99"
_COLUMN_TYPES = {
    **dict.fromkeys(["eff_from_dt", "eff_to_dt", "value_dt"], pa.date32()),
    **dict.fromkeys(["eff_from_month", "eff_to_month"], pa.date32()),
    **dict.fromkeys(["exported_at", "booked_at", "updated_at"], pa.timestamp("us")),
    **dict.fromkeys(["changed_at", "received_at"], pa.timestamp("us")),
    **dict.fromkeys(["balance", "amount", "credit_limit"], _MONEY),
    **dict.fromkeys(["rate_bp", "batch_no"], pa.int32()),
    **dict.fromkeys(
        ["currency", "status", "note", "product", "kind", "op"], pa.string()
    ),
    **dict.fromkeys(["full_name", "segment", "risk_grade", "branch_name"], pa.string()),
    "erase_flag": pa.bool_(),
    "address": pa.struct([("city", pa.string()), ("street", pa.string())]),
    "tags": pa.list_(pa.string()),
}
_DAYS = [
    date.min,
    date(2023, 6, 30),
    date(2023, 12, 30),
    date(2023, 12, 31),
    date(2024, 3, 1),
    date(2024, 3, 15),
    date(2024, 3, 16),
    date(2024, 3, 31),
    date(2024, 6, 1),
    date(2024, 6, 29),
    date(2024, 6, 30),
]
_NONSTANDARD_END_DATES = [date(5999, 12, 1), date(9999, 12, 31), None]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values: Any) -> Any:
        return self.random.choice(values)

    def id(self, max_id: int) -> int | None:
        other_id = self.random.randint(2, max_id)
        return self.random.choices([1, other_id, None], [6, 12, 1])[0]

    def text(self) -> str | None:
        return self.pick("a", "a", "a", "A", " a", "", "я🗝", None)

    def money(self) -> Decimal | None:
        return self.pick(
            *map(Decimal, ["-0.50", "0.00", "10.25", "10.25", _MAX_AMOUNT]), None
        )

    def moment(self) -> datetime:
        offset = timedelta(
            days=self.random.randint(0, 40), hours=self.pick(0, 0, 2, 23)
        )
        return (
            datetime(2024, 3, 25)
            + offset
            + timedelta(microseconds=self.pick(0, 0, 999_999))
        )

    def period(self) -> Row:
        start = self.pick(*_DAYS, *_DAYS, None)
        later_days = [day for day in _DAYS if start and day > start]
        end = self.pick(
            *later_days,
            *later_days,
            *[OPEN_END] * 8,
            self.pick(*_DAYS),
            self.pick(*_NONSTANDARD_END_DATES),
        )
        return {"eff_from_dt": start, "eff_to_dt": end}

    def filed(self, row: Row) -> Row:
        dates = row if self.random.random() < 0.9 else self.period()
        months = {
            f"eff_{bound}_month": month_of(dates[f"eff_{bound}_dt"])
            for bound in ("from", "to")
        }
        return row | months

    def rows(
        self, count: int, make_row: Callable[[int], Row], with_duplicates: bool = True
    ) -> list[Row]:
        rows = [make_row(row_number) for row_number in range(1, count + 1)]
        rows += self.random.choices(rows, k=count // 5) if with_duplicates else []
        return self.random.sample(rows, len(rows))

    def account(self) -> Row:
        return {
            "holder_id": self.id(20),
            "branch_id": self.id(4),
            "currency": self.text(),
            "status": self.text(),
            "balance": self.money(),
            "note": self.pick(None, None, "", 'line\n"two"\t🗝'),
        }

    def loan(self) -> Row:
        return {
            "holder_id": self.pick(1, 1, self.id(45)),
            "branch_id": self.pick(2, 2, self.id(20)),
            "prev_id": self.pick(
                None, self.random.randint(1, 55), self.random.randint(1, 55)
            ),
            "product": self.text(),
            "status": self.text(),
            "rate_bp": self.pick(100, 100, 100, 200, None),
            "balance": self.money(),
        }

    def holder(self) -> Row:
        return {
            "id": self.id(40),
            "full_name": self.text(),
            "segment": self.text(),
            "address": self.pick(None, {"city": self.text(), "street": self.text()}),
            "tags": self.pick(None, [], [None], ["x", None, "x", ""]),
            "erase_flag": self.pick(True, False, False, None),
            "updated_at": self.moment(),
        }


def write_messy_lake(output_dir: Path, seed: int) -> None:
    gen = _RowGenerator(seed)
    pick = gen.pick

    def make_non_null_period() -> Row:
        while None in (row := gen.filed(gen.period())).values():
            pass
        return row

    def make_account_increment(_: int) -> Row:
        random_row = {"id": gen.id(70), **gen.period(), **gen.account()}
        existing_row = {
            name: value for name, value in pick(*accounts).items() if name in random_row
        }
        row = pick(
            random_row,
            random_row | existing_row,
            random_row | existing_row | {"status": gen.text()},
        )
        return row | {"eff_to_dt": random_row["eff_to_dt"], "exported_at": gen.moment()}

    def make_loan_version(change_no: int) -> Row:
        return {"id": gen.id(50), **gen.loan(), "change_no": change_no, **gen.period()}

    def make_feed_row(row_number: int) -> Row:
        change_no, batch_no = deliveries[row_number - 1]
        return pick(feed_versions[change_no], make_loan_version(change_no)) | {
            "batch_no": batch_no
        }

    def make_extract_row(row_number: int) -> Row:
        payload = gen.loan()
        source_row = pick(
            payload, *[row for row in loans if row["id"] == row_number + 8]
        )
        return {"id": row_number + 8} | {name: source_row[name] for name in payload}

    def make_correction(correction_id: int) -> Row:
        rate = {"rate_bp": pick(1, 2, 3, None)}
        return {
            "correction_id": correction_id,
            "loan_id": gen.id(55),
            **rate,
            **gen.period(),
        }

    def make_posting(posting_id: int) -> Row:
        return {
            "posting_id": posting_id,
            "loan_id": gen.id(55),
            "value_dt": pick(*_DAYS, date(2024, 2, 2), OPEN_END, None),
            "booked_at": gen.moment(),
            "kind": gen.text(),
            "amount": gen.money(),
        }

    def make_holder_version(change_no: int) -> Row:
        link = {"same_as_id": pick(None, None, None, gen.random.randint(1, 45))}
        return gen.filed(
            {**gen.holder(), **link, "change_no": change_no, **gen.period()}
        )

    def make_holder_increment(change_no: int) -> Row:
        return {
            **gen.holder(),
            "risk_grade": gen.text(),
            "change_no": change_no,
            **gen.period(),
        }

    def make_card_change(change_no: int) -> Row:
        return {
            "change_no": change_no,
            "id": gen.id(12) or 1,
            "op": pick("I", "U", "U", "U", "D", "d"),
            "changed_at": gen.moment(),
            "received_at": gen.moment(),
            "holder_id": pick(1, None),
            "status": pick("a", "a", None),
            "credit_limit": pick(Decimal("5.00"), None, None),
        }

    accounts = gen.rows(
        60, lambda n: {"id": n, **gen.account(), **make_non_null_period()}, False
    )
    loans = gen.rows(240, lambda change_no: gen.filed(make_loan_version(change_no)))
    feed_versions = {
        change_no: make_loan_version(change_no) for change_no in range(200, 300)
    }
    deliveries = gen.random.sample(
        [(n, batch) for n in feed_versions for batch in (1, 2, 4, 7)], 160
    )
    branches = [
        {"id": gen.id(18) or 2, "parent_id": gen.id(20), "branch_name": gen.text()}
        | make_non_null_period()
        for _ in range(70)
    ]
    tables = {
        "account_init": accounts,
        "account_incr": gen.rows(80, make_account_increment),
        "loan_replica": loans,
        "loan_feed": gen.rows(len(deliveries), make_feed_row),
        "loan_extract": gen.rows(46, make_extract_row, False),
        "loan_corrections": gen.rows(130, make_correction, False),
        "loan_postings": gen.rows(300, make_posting),
        "holder_replica": gen.rows(130, make_holder_version),
        "holder_incr": gen.rows(40, make_holder_increment),
        "card_changelog": gen.rows(250, make_card_change),
        "branch_replica": list(
            {(row["id"], row["eff_from_dt"]): row for row in branches}.values()
        ),
    }
    for name, rows in tables.items():
        schema = pa.schema(
            [(column, _COLUMN_TYPES.get(column, pa.int64())) for column in rows[0]]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
