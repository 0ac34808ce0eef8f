"""Iterative graph algorithms for traversing links between keys to any depth.

The number of iterations is logarithmic in the longest path. Each iteration is materialized in the
shared scratch folder, so query plans stay short and losing an executor costs only one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.values import zero_if_null
from varve.operators.exclusion import KeySet
from varve.operators.joins import splittable_join
from varve.sources.scratch import materialize


def _resolve_parent_links(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Add `_up`: the parent key if it exists in `nodes`, otherwise null."""
    known_nodes = nodes.select(F.col(key).alias(parent), F.col(key).alias("_up"))
    return splittable_join(nodes, known_nodes, [parent])


def find_roots(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Find each node's root by pointer doubling. A root is a node without a known parent.

    `nodes` must have one row per key. The result has each node's `root`, its `depth` below that
    root, and a `cyclic` flag for nodes that never reach one.
    """
    is_root = F.col("_up").isNull()
    state = materialize(
        _resolve_parent_links(nodes.select(key, parent), key, parent).select(
            key,
            F.coalesce("_up", key).alias("root"),
            (~is_root).cast("bigint").alias("depth"),
            is_root.alias("_arrived"),
        ),
        arrived=F.count_if("_arrived"),
    )
    resolved_dfs = []
    # If an iteration resolves no nodes, all remaining nodes lead into a cycle.
    while 0 < state.figures["arrived"] < state.count:
        unresolved = state.rows.filter(~F.col("_arrived"))
        ancestor_keys = KeySet(
            unresolved.select("root"), ["root"], state.count - state.figures["arrived"]
        )
        all_nodes = reduce(DataFrame.union, resolved_dfs, state.rows)
        ancestors = ancestor_keys.matching(
            all_nodes.toDF("root", "_root", "_more", "_there")
        )
        joined = splittable_join(unresolved, ancestors, ["root"], "inner")
        resolved_dfs.append(state.rows.filter("_arrived"))
        updated = joined.select(key, "_root", F.col("depth") + F.col("_more"), "_there")
        state = materialize(
            updated.toDF(*state.rows.columns), arrived=F.count_if("_arrived")
        )
    is_resolved = F.col("_arrived")
    return reduce(DataFrame.union, resolved_dfs, state.rows).select(
        key,
        F.when(is_resolved, F.col("root")).alias("root"),
        F.when(is_resolved, F.col("depth")).alias("depth"),
        (~is_resolved).alias("cyclic"),
    )


def components(links: DataFrame, key: str, neighbour: str) -> DataFrame:
    """Label each non-null key with `component`, the smallest key in its connected component.

    Edges are undirected and are ignored unless `neighbour` also occurs as a key. Alternating
    large-star and small-star steps (Kiveris et al., 2014) rewire them until each points to its
    component's smallest key. No step collects an adjacency list or increases the edge count.
    """
    nodes = links.select(key).filter(F.col(key).isNotNull()).distinct()
    pairs = links.select(key, neighbour).filter(F.col(key) != F.col(neighbour))
    edges = splittable_join(
        pairs, nodes.toDF(neighbour), [neighbour], "left_semi"
    ).select(
        F.greatest(key, neighbour).alias("high"), F.least(key, neighbour).alias("low")
    )
    state = materialize(edges.distinct(), moved=F.count("*"))
    while state.figures["moved"]:
        prev_state = state
        state = materialize(
            _run_star_contraction(prev_state.rows), moved=F.count_if("_moved")
        )
        prev_state.folder.discard()
    labels = state.rows.select(F.col("high").alias(key), "low")
    return nodes.join(labels, key, "left").select(
        key, F.coalesce("low", key).alias("component")
    )


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    def with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
        min_neighbours = (
            edges.groupBy("high").agg(F.min("low")).toDF(node_col, "_smallest")
        )
        return splittable_join(edges, min_neighbours, [node_col])

    large_star = with_min_neighbour(edges, "low").select(
        "high",
        F.coalesce("_smallest", "low").alias("low"),
        F.col("_smallest").isNotNull().alias("_moved"),
    )
    needs_rewiring = F.col("low") != F.col("_smallest")
    small_star = with_min_neighbour(large_star, "high").select(
        F.when(needs_rewiring, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("_smallest").alias("low"),
        (F.col("_moved") | needs_rewiring).alias("_moved"),
    )
    return small_star.groupBy("high", "low").agg(F.bool_or("_moved").alias("_moved"))


def with_component_totals(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute `aggregates` per `component` and join them back to each member."""
    return splittable_join(
        members, members.groupBy("component").agg(*aggregates), ["component"]
    )


def compute_subtree_totals(
    nodes: DataFrame, key: str, parent: str, measures: Sequence[str]
) -> DataFrame:
    """Replace each node's measures, which must be non-null, with their sums over its subtree.

    In iteration k, each node propagates its sums to the ancestor 2^k levels up, which avoids
    building all ancestor-descendant pairs. A node on a cycle gets its connected component's totals.
    """
    linked_nodes = _resolve_parent_links(
        nodes.select(key, parent, *measures), key, parent
    )
    initial_state = state = materialize(
        linked_nodes, climbing=F.count("_up"), reached=F.count("*")
    )
    prev_reached = None
    # Each iteration reaches fewer nodes, until only nodes on cycles are reached.
    while state.figures["climbing"] and state.figures["reached"] != prev_reached:
        df = state.rows
        prev_reached = state.figures["reached"]
        descendant_sums = df.groupBy("_up").agg(
            F.struct(*[F.sum(m).alias(m) for m in measures])
        )
        ancestors = df.select(key, "_up").toDF("_up", "_further")
        joined = splittable_join(
            df.join(descendant_sums.toDF(key, "_in"), key, "left"), ancestors, ["_up"]
        )
        updated = joined.select(
            key,
            parent,
            *[(F.col(m) + zero_if_null(F.col("_in")[m])).alias(m) for m in measures],
            F.col("_further").alias("_up"),
            F.col("_in").isNotNull().alias("_reached"),
        )
        prev_state = state
        state = materialize(
            updated, climbing=F.count("_up"), reached=F.count_if("_reached")
        )
        if prev_state is not initial_state:
            prev_state.folder.discard()

    totals = state.rows
    if state.figures["climbing"]:
        members = initial_state.rows.join(
            components(initial_state.rows, key, parent), key
        )
        sums = F.struct(*[F.sum(m).alias(m) for m in measures]).alias("_all")
        component_totals = with_component_totals(members, sums).select(key, "_all")
        totals = totals.join(component_totals, key).withColumns(
            {
                m: F.when(F.col("_reached"), F.col("_all")[m]).otherwise(F.col(m))
                for m in measures
            }
        )
    return totals.select(
        key, parent, *[F.col(m).cast(nodes.schema[m].dataType) for m in measures]
    )
