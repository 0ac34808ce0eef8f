"""Graph jobs that resolve transitive relationships between loans, customers or branches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.values import zero_if_null
from varve.jobs import bank, bank_sql
from varve.operators import graph, state
from varve.spec import STANDARD


def refinance_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each loan a durable key: the ID of the root loan in its refinancing chain."""
    loans = bank.read(spark, data_dir, "loan_replica").filter(STANDARD.has_key)
    latest_loans = state.latest(
        loans.select("id", "prev_id", "change_no"), ["id"], ["change_no"]
    )
    return graph.find_roots(latest_loans, "id", "prev_id").withColumnRenamed(
        "root", "root_id"
    )


def holder_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate customer records to one master ID through their same-as links."""
    members = graph.components(
        bank.read(spark, data_dir, "holder_replica"), "id", "same_as_id"
    )
    members_with_size = graph.with_component_totals(
        members, F.count("*").alias("group_size")
    )
    return members_with_size.withColumnRenamed("component", "master_id")


def branch_rollup_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 31)
) -> DataFrame:
    """Roll up loan counts and balances through the branch hierarchy as of the reporting date."""
    branch_totals = (
        state.get_state_as_of(
            bank.read(spark, data_dir, "loan_replica"), day, ["branch_id", "balance"]
        )
        .groupBy("branch_id")
        .agg(F.count("*").alias("loans"), F.sum("balance").alias("balance_sum"))
    )
    valid_branches = bank.read(spark, data_dir, "branch_replica").filter(
        STANDARD.valid_on(day)
    )
    hierarchy = state.latest(
        valid_branches.select("id", "parent_id", "eff_from_dt"), ["id"], ["eff_from_dt"]
    )
    measures = {"branches": F.lit(1).cast("bigint")}
    measures |= {name: zero_if_null(name) for name in ("loans", "balance_sum")}
    branches = hierarchy.withColumnRenamed("id", "branch_id").join(
        branch_totals, "branch_id", "left"
    )
    nodes = branches.withColumns(measures)
    return graph.compute_subtree_totals(nodes, "branch_id", "parent_id", list(measures))


# DuckDB reference queries that the tests use to validate the jobs' output.

LOAN_ROOTS_SQL = """
    WITH RECURSIVE loans AS (
        SELECT id, prev_id FROM loan_replica WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_no DESC) = 1),
    rooted AS (
        SELECT id, id AS root_id, 0::BIGINT AS depth FROM loans l
        WHERE NOT EXISTS (FROM loans p WHERE p.id = l.prev_id)
        UNION ALL
        SELECT l.id, root_id, depth + 1 FROM loans l JOIN rooted r ON l.prev_id = r.id)
    SELECT id, root_id, depth, root_id IS NULL AS cyclic FROM loans LEFT JOIN rooted USING (id)"""

HOLDER_GROUPS_SQL = """
    WITH RECURSIVE holders AS (SELECT DISTINCT id FROM holder_replica WHERE id IS NOT NULL),
    pointers AS (
        SELECT id AS a, same_as_id AS b FROM holder_replica
        WHERE id IS NOT NULL AND same_as_id IN (FROM holders)),
    links AS (FROM pointers UNION SELECT b, a FROM pointers),
    reach AS (
        SELECT id, id AS origin FROM holders
        UNION
        SELECT b, origin FROM reach JOIN links ON a = id WHERE origin < b)
    SELECT id, min(origin) AS master_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reach GROUP BY id"""

BRANCH_TOTALS_SQL = f"""
    WITH RECURSIVE branches AS (
        SELECT id, parent_id FROM branch_replica
        WHERE eff_from_dt <= DATE '2024-03-31' AND DATE '2024-03-31' < eff_to_dt
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY eff_from_dt DESC) = 1),
    subtrees AS (
        SELECT id AS top, parent_id, id AS member FROM branches
        UNION
        SELECT top, s.parent_id, b.id FROM subtrees s JOIN branches b ON b.parent_id = member)
    SELECT top AS branch_id, parent_id, count(DISTINCT member) AS branches, count(l.id) AS loans,
        coalesce(sum(balance), 0)::DECIMAL(28, 2) AS balance_sum
    FROM subtrees LEFT JOIN ({bank_sql.select_loans_as_of("SELECT DATE '2024-03-31' AS day")}) l
        ON l.branch_id = member
    GROUP BY top, parent_id"""
