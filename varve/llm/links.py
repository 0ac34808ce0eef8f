"""Connected components over an edge list of document ids."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.graph import components
from varve.sources.folder import Folder
from varve.sources.scratch import materialize

EDGES_SCHEMA = "doc_id bigint, other bigint"

_LINKS_PER_TASK = 1_000_000


def build_star_edges(ids: np.ndarray, other_ids: np.ndarray) -> dict[str, np.ndarray]:
    """Return `EDGES_SCHEMA` edges from each non-root vertex to the smallest id in its component."""
    vertex_ids, edges = np.unique(np.concatenate([ids, other_ids]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(vertex_ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    is_leaf = root != np.arange(len(vertex_ids))
    return {"doc_id": vertex_ids[is_leaf], "other": vertex_ids[root[is_leaf]]}


def find_connected_components(
    edges: DataFrame, count: int, scratch: Folder
) -> DataFrame:
    """Return `doc_id` and `component` (the smallest reachable id) for every vertex in `edges`.

    `count` is the number of edges. Tasks first contract bounded shards of the edges into star
    graphs, so merging the shards with joins takes only a few iterations.
    """

    def contract_shard(shard: pa.Table) -> pa.Table:
        star_edges = build_star_edges(
            shard["doc_id"].to_numpy(), shard["other"].to_numpy()
        )
        roots = np.unique(star_edges["other"])
        return pa.table(
            {name: np.append(ids, roots) for name, ids in star_edges.items()}
        )

    num_shards = max(1, math.ceil(count / _LINKS_PER_TASK))
    sharded = edges.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)))
    contracted = sharded.groupBy("share").applyInArrow(contract_shard, EDGES_SCHEMA)
    contracted = materialize(contracted, scratch).rows
    if num_shards == 1:
        return contracted.toDF("doc_id", "component")
    return components(contracted, "doc_id", "other")
