"""DuckDB SQL fragments shared by the jobs' reference queries.

If a job's output can be expressed in SQL, its module ends with a reference query, written for
clarity rather than scale. Only the tests run these queries, to validate the jobs' output.
"""

from __future__ import annotations

from varve.jobs.bank import ACCOUNT_PAYLOAD, LOAN_PAYLOAD

ACCOUNT_COLUMNS = ", ".join(ACCOUNT_PAYLOAD)
LOAN_COLUMNS = ", ".join(LOAN_PAYLOAD)
PERIOD_AS_TEXT = "eff_from_dt::VARCHAR AS eff_from_dt, eff_to_dt::VARCHAR AS eff_to_dt"
MONTHS_AS_TEXT = (
    "eff_from_month::VARCHAR AS eff_from_month, eff_to_month::VARCHAR AS eff_to_month"
)
PARTITION_AS_TEXT = (
    "eff_to_month::VARCHAR AS eff_to_month, eff_from_month::VARCHAR AS eff_from_month"
)
OPEN_END = "DATE '5999-12-31'"


def select_with_text_dates(query: str) -> str:
    """Wrap a query over replica rows to cast its date columns to strings."""
    return f"SELECT * REPLACE ({PERIOD_AS_TEXT}, {MONTHS_AS_TEXT}) FROM ({query})"


def with_months(query: str) -> str:
    return f"""
        SELECT *, last_day(eff_from_dt) AS eff_from_month, last_day(eff_to_dt) AS eff_to_month
        FROM ({query})"""


def is_superseded(increment: str, extra_condition: str = "true") -> str:
    """Build a predicate: row `r` is open and has a matching closed row `c` in the increment."""
    return f"""EXISTS (
        FROM ({increment}) c
        WHERE r.eff_to_month = {OPEN_END} AND c.eff_to_month <> {OPEN_END}
          AND c.id = r.id AND c.eff_from_dt = r.eff_from_dt AND c.eff_from_month = r.eff_from_month
          AND {extra_condition})"""


def merged(replica: str, increment: str) -> str:
    return f"""
        SELECT r.* FROM {replica} r WHERE NOT {is_superseded(increment)}
        UNION ALL BY NAME FROM ({increment})"""


def merge_feed_batches(feed: str) -> str:
    """Build a query for `loan_replica` after merging the feed's batches in order."""
    batches = with_months(feed)
    return f"""
        SELECT r.* FROM loan_replica r WHERE NOT {is_superseded(batches)}
        UNION ALL BY NAME
        SELECT r.* EXCLUDE (batch_no) FROM ({batches}) r
        WHERE NOT {is_superseded(batches, "c.batch_no > r.batch_no")}"""


def select_row_lifecycles(replica: str, feed: str) -> str:
    """Build a query for every replica and feed row with its `added_by` and `removed_by` batches."""
    return f"""
        SELECT r.*, r.batch_no AS added_by, (
            SELECT min(c.batch_no) FROM ({with_months(feed)}) c
            WHERE r.eff_to_month = {OPEN_END} AND c.eff_to_month <> {OPEN_END} AND c.id = r.id
              AND c.eff_from_dt = r.eff_from_dt AND c.eff_from_month = r.eff_from_month
              AND (r.batch_no IS NULL OR c.batch_no > r.batch_no)) AS removed_by
        FROM (FROM {replica} UNION ALL BY NAME {with_months(feed)}) r"""


def select_loans_as_of(dates_query: str) -> str:
    """Build a query for each loan's latest version valid on each `day` in `dates_query`."""
    return f"""
        SELECT day, l.* FROM ({dates_query}) JOIN loan_replica l ON eff_from_dt <= day AND day < eff_to_dt
        WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY change_no DESC) = 1"""


def select_column_diffs(
    pairs_table: str, key_columns: str, columns: tuple[str, ...]
) -> str:
    """Build a query with one row per column that differs between the `old` and `new` structs."""
    return " UNION ALL ".join(
        f"""SELECT {key_columns}, '{name}' AS column_name,
                old.{name}::VARCHAR AS old_value, new.{name}::VARCHAR AS new_value
            FROM {pairs_table} WHERE old.{name} IS DISTINCT FROM new.{name}"""
        for name in columns
    )


ACCOUNT_INCREMENT = with_months(
    f"SELECT id, {ACCOUNT_COLUMNS}, eff_from_dt, eff_to_dt FROM account_incr"
)
ACCOUNTS_AFTER_MERGE = merged("account_init", ACCOUNT_INCREMENT)
DEDUPLICATED_LOAN_VERSIONS = """
    FROM loan_replica WHERE id IS NOT NULL AND eff_from_dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, eff_from_dt ORDER BY change_no DESC) = 1"""
