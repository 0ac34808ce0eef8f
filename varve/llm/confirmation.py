"""Verify near-duplicates in each neighbourhood by exact Jaccard similarity on full shingle sets.

Documents are compared in tiles, each small enough for one task. A neighbourhood that is too large
for one tile is processed in up to four steps:

1. Hash-partition it into slices twice, with different salts. This connects nearly all of a group
   of mutually similar documents. Members outside the largest component are unmatched (`stray`).
2. If many are unmatched, use prefix filtering to split it into groups that share none of their
   rarest shingles, and so have no edges between them. This separates pages with a common template.
3. Then compare each document with its hubs, the members with the fewest shingles preceding those
   rare ones. This connects near-duplicates that are similar only to their original.
4. Compare the remaining unmatched documents with every slice of their neighbourhood or group.

Steps 1 to 3 have linear cost. They only reduce the input to step 4, which is exhaustive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.llm import arrays
from varve.llm.corpus import DOCUMENT_KEY, get_document_keys
from varve.llm.exchange import Batches, choose_bucket_count
from varve.llm.links import EDGES_SCHEMA, find_connected_components, build_star_edges
from varve.llm.minhash import compute_shingle_sets
from varve.llm.set_join import JaccardThreshold
from varve.llm.texts import MEGABYTE, split_batches_by_bytes
from varve.operators.graph import with_component_totals
from varve.operators.joins import splittable_join
from varve.sources.folder import Folder
from varve.sources.scratch import MaterializedRows, materialize

# Shingles found in more than this many sets of a tile are counted by matrix product, not pairwise.
_SMALL_GROUP_THRESHOLD = 12
# Up to this many blocks of unmatched documents, direct comparison is cheaper than prefix filtering.
_FEW_BLOCKS = 32
_HUBS_PER_DOCUMENT = 3
_SHINGLES_PER_BUCKET = 300_000

_PROFILE_COLUMNS = (*DOCUMENT_KEY, "n_shingles", "load", "unshared")
_SHINGLE_COUNTS_SCHEMA = "home bigint, shingle bigint, holders bigint"
_PREFIXES_SCHEMA = (
    "doc_id bigint, variant int, n_shingles bigint, shingle bigint, unshared bigint"
)


class SimilarityVerifier:
    """Finds similarity edges among `members`, writing intermediate results to `scratch_dir`.

    Each member is a document with `text`, `n_shingles`, `load` (the fraction of a slice it
    occupies), `hood` (its neighbourhood ID) and `slices` (the neighbourhood's slice count).
    """

    def __init__(
        self,
        members: DataFrame,
        shingle_words: int,
        threshold_pct: int,
        scratch_dir: Folder,
    ):
        self._members = materialize(
            members,
            scratch_dir,
            load=F.sum("load"),
            cut=F.count_if(_has_multiple_slices()),
        )
        self._crowds = self._members.rows.filter(_has_multiple_slices())
        self._shingle_words = shingle_words
        self._percent = threshold_pct
        self._scratch = scratch_dir

    def links(self) -> DataFrame:
        """Return enough `EDGES_SCHEMA` rows to connect all similar documents per neighbourhood."""
        edges_df = self._links_in_slices()
        if not self._members.figures["cut"]:
            return edges_df
        verified_edges = materialize(edges_df, self._scratch)
        candidates = self._hopeful(self._profiles(), verified_edges)
        if (candidates.figures["blocks"] or 0) > _FEW_BLOCKS:
            profiles_df = candidates.rows.select(*_PROFILE_COLUMNS)
            texts_df = self._with_texts(profiles_df)
            candidate_edges = find_prefix_candidates(
                texts_df, self._shingle_words, self._percent, self._scratch
            )
            candidate_edges = materialize(candidate_edges, self._scratch)
            hub_edges_df = self._links_to_hubs(profiles_df, candidate_edges.rows)
            verified_edges = materialize(
                verified_edges.rows.union(hub_edges_df), self._scratch
            )
            groups_df = find_connected_components(
                candidate_edges.rows, candidate_edges.count, self._scratch
            ).toDF("doc_id", "hood")
            candidates = self._hopeful(
                profiles_df.join(groups_df, "doc_id"), verified_edges
            )
        return verified_edges.rows.union(self._links_of_strays(candidates))

    def _links_in_slices(self) -> DataFrame:
        salts = F.when(_has_multiple_slices(), F.array(F.lit(0), F.lit(1))).otherwise(
            F.array(F.lit(0))
        )
        salted_df = self._members.rows.withColumn("cut", F.explode(salts))
        tile_id = F.xxhash64("hood", "cut", _salted_partition_id("slices", "cut"))
        return self._links_in_tiles(
            salted_df, tile_id, 2 * (self._members.figures["load"] or 0)
        )

    def _profiles(self) -> DataFrame:
        """Profile oversized neighbourhoods: `unshared` counts shingles unique to each member."""
        shingle_words = self._shingle_words

        def count_shingles(batches: Batches) -> Batches:
            for batch in split_batches_by_bytes(batches, 4 * MEGABYTE):
                shingles, counts = compute_shingle_sets(batch["text"], shingle_words)
                shingles, first_indices, doc_freqs = np.unique(
                    shingles, return_index=True, return_counts=True
                )
                doc_keys = get_document_keys(
                    batch, arrays.counts_to_group_ids(counts)[first_indices]
                )
                yield pa.record_batch(
                    {"shingle": shingles.view(np.int64), "sets": doc_freqs, **doc_keys}
                )

        schema = "shingle bigint, sets bigint, doc_id bigint, variant int"
        batch_counts_df = self._crowds.select(*DOCUMENT_KEY, "text").mapInArrow(
            count_shingles, schema
        )
        key_aggs = [F.min(name).alias(name) for name in DOCUMENT_KEY]
        doc_freqs_df = batch_counts_df.groupBy("shingle").agg(
            F.sum("sets").alias("sets"), *key_aggs
        )
        unshared_df = doc_freqs_df.filter(F.col("sets") == 1).groupBy(*DOCUMENT_KEY)
        unshared_df = unshared_df.agg(F.count("*").alias("unshared"))
        profiles_df = self._crowds.join(unshared_df, list(DOCUMENT_KEY), "left")
        return profiles_df.select(*_PROFILE_COLUMNS, "hood").fillna(0)

    def _hopeful(
        self, profiles_df: DataFrame, verified_edges: MaterializedRows
    ) -> MaterializedRows:
        """Return members that could meet the threshold, in neighbourhoods where one is unmatched.

        `stray` flags unmatched members and `component` holds the neighbourhood ID. `slices` and
        `blocks` are the partition counts for all of its candidates and for the unmatched ones.
        """
        docs_df = profiles_df.join(
            find_connected_components(
                verified_edges.rows, verified_edges.count, self._scratch
            ),
            "doc_id",
            "left",
        )
        docs_df = docs_df.withColumn("component", F.coalesce("component", "doc_id"))
        docs_df = materialize(docs_df, self._scratch).rows
        components_df = docs_df.groupBy("hood", "component").agg(
            F.sum("load").alias("load"), *_min_bound_aggregates()
        )
        neighbourhoods_df = components_df.groupBy("hood").agg(
            F.max(F.struct("load", "component"))["component"].alias("core"),
            *[F.min(name).alias(name) for name in ("least_size", "least_unshared")],
        )
        candidates_df = splittable_join(docs_df, neighbourhoods_df, ["hood"]).filter(
            _can_meet_threshold(self._percent)
        )
        is_unmatched = (F.col("component") != F.col("core")).alias("stray")
        candidates_df = with_component_totals(
            candidates_df.select(
                *_PROFILE_COLUMNS, is_unmatched, F.col("hood").alias("component")
            ),
            F.ceil(F.sum("load")).alias("slices"),
            F.ceil(F.sum(F.col("load") * F.col("stray").cast("int"))).alias("blocks"),
        ).filter(F.col("blocks") > 0)
        num_tiles = F.col("blocks") + F.col("stray").cast("int") * (F.col("slices") - 1)
        metrics = {"load": F.sum(F.col("load") * num_tiles), "blocks": F.max("blocks")}
        return materialize(candidates_df, self._scratch, **metrics)

    def _links_to_hubs(
        self, profiles_df: DataFrame, candidate_edges_df: DataFrame
    ) -> DataFrame:
        """Compare each document with its hubs, the candidate matches with the highest in-degree."""
        with_degree_df = splittable_join(
            candidate_edges_df,
            candidate_edges_df.groupBy("other").count(),
            ["other"],
            "inner",
        )
        rank_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "other")
        ranked_df = with_degree_df.withColumn("rank", F.row_number().over(rank_window))
        top_edges_df = ranked_df.filter(F.col("rank") <= _HUBS_PER_DOCUMENT).select(
            "doc_id", "other"
        )
        spokes_df = profiles_df.join(top_edges_df.toDF("doc_id", "component"), "doc_id")
        spokes_df = with_component_totals(
            spokes_df, F.ceil(F.sum("load")).alias("slices")
        )
        spokes_df = materialize(spokes_df, self._scratch).rows
        hubs_df = spokes_df.select("component", "slices").distinct()
        hubs_df = profiles_df.join(hubs_df, F.col("doc_id") == F.col("component"))
        salted_spokes_df = spokes_df.withColumn("slice", _salted_partition_id("slices"))
        replicated_hubs_df = hubs_df.withColumn("slice", F.explode(_below("slices")))
        assignments = salted_spokes_df.unionByName(replicated_hubs_df)
        assignments = materialize(assignments, self._scratch, load=F.sum("load"))
        tile_id = F.xxhash64("component", "slice")
        return self._links_in_tiles(
            self._with_texts(assignments.rows),
            tile_id,
            assignments.figures["load"] or 0,
        )

    def _links_of_strays(self, candidates: MaterializedRows) -> DataFrame:
        def get_tile_id(slice_no: Column, block_no: Column) -> Column:
            return F.xxhash64("component", slice_no, block_no)

        member_tiles = F.transform(
            _below("blocks"),
            lambda block_no: get_tile_id(_salted_partition_id("slices"), block_no),
        )
        unmatched_tiles = F.transform(
            _below("slices"),
            lambda slice_no: get_tile_id(slice_no, _salted_partition_id("blocks")),
        )
        tile_ids = F.when(
            F.col("stray"), F.array_union(member_tiles, unmatched_tiles)
        ).otherwise(member_tiles)
        texts_df = self._with_texts(candidates.rows)
        return self._links_in_tiles(
            texts_df, F.explode(tile_ids), candidates.figures["load"] or 0
        )

    def _with_texts(self, docs_df: DataFrame) -> DataFrame:
        return self._crowds.select(*DOCUMENT_KEY, "text").join(
            docs_df, list(DOCUMENT_KEY)
        )

    def _links_in_tiles(
        self, members: DataFrame, tile_id: Column, load: float
    ) -> DataFrame:
        """Return enough edges to connect all similar texts per tile. Small tiles share a task."""
        shingle_words = self._shingle_words
        threshold = JaccardThreshold(self._percent)

        def verify_bucket(table: pa.Table) -> pa.Table:
            table = table.sort_by("tile")
            batches = split_batches_by_bytes(table.to_batches(), MEGABYTE)
            shingle_sets = [
                compute_shingle_sets(batch["text"], shingle_words) for batch in batches
            ]
            shingles, sizes = map(np.concatenate, zip(*shingle_sets))
            doc_ids = table["doc_id"].to_numpy()
            offsets = arrays.counts_to_offsets(sizes)
            edge_tables = []
            for start, count in zip(
                *arrays.find_runs(arrays.changes(table["tile"].to_numpy()))
            ):
                set_sizes = sizes[start : start + count]
                intersections = _count_pairwise_intersections(
                    shingles[offsets[start] : offsets[start + count]], set_sizes
                )
                left, right = np.nonzero(
                    np.triu(
                        threshold.holds(intersections, set_sizes[:, None], set_sizes), 1
                    )
                )
                edge_tables.append(
                    pa.table(
                        build_star_edges(doc_ids[start + left], doc_ids[start + right])
                    )
                )
            return pa.concat_tables(edge_tables).combine_chunks()

        num_buckets = F.lit(choose_bucket_count(members.sparkSession, load, 2))
        tiled_df = members.select("doc_id", "text", tile_id.alias("tile"))
        bucketed_df = tiled_df.withColumn("bucket", F.pmod("tile", num_buckets))
        return bucketed_df.groupBy("bucket").applyInArrow(verify_bucket, EDGES_SCHEMA)


def find_prefix_candidates(
    texts_df: DataFrame, shingle_words: int, threshold_pct: int, scratch_dir: Folder
) -> DataFrame:
    """Return unverified edges that connect all similar documents, without enumerating pairs.

    With shingles sorted rarest first, two similar sets must share a shingle in their prefixes. All
    sets with a given prefix shingle link to the same representative. Rows follow `EDGES_SCHEMA`.
    """
    prefixes_df = materialize(
        _compute_prefixes(texts_df, shingle_words, threshold_pct, scratch_dir),
        scratch_dir,
    ).rows
    representative = F.min(F.struct("unshared", "doc_id"))["doc_id"].alias("other")
    shingle_stats_df = prefixes_df.groupBy("shingle").agg(
        representative, *_min_bound_aggregates()
    )
    edges_df = splittable_join(
        prefixes_df, shingle_stats_df, ["shingle"], "inner"
    ).filter(_can_meet_threshold(threshold_pct))
    return (
        edges_df.filter(F.col("doc_id") != F.col("other"))
        .select("doc_id", "other")
        .distinct()
    )


def _compute_prefixes(
    texts_df: DataFrame, shingle_words: int, threshold_pct: int, scratch_dir: Folder
) -> DataFrame:
    """Return each set's shared prefix shingles, with their zero-based position as `unshared`.

    Sets are bucketed without being exploded. Each bucket looks up a shingle's frequency once,
    however many of its sets contain it, and only the prefixes are expanded into rows.
    """

    def count_doc_freqs(table: pa.Table) -> pa.Table:
        shingles, _ = arrays.from_binary(table["shingles"], np.int64)
        shingles, doc_freqs = np.unique(shingles, return_counts=True)
        bucket_ids = pa.repeat(table["bucket"][0], len(shingles))
        return pa.table({"home": bucket_ids, "shingle": shingles, "holders": doc_freqs})

    def extract_prefixes(table: pa.Table, shared_freqs: pa.Table) -> pa.Table:
        shingles, sizes = arrays.from_binary(table["shingles"], np.int64)
        indices = pc.index_in(shingles, shared_freqs["shingle"].combine_chunks())
        doc_freqs = (
            shared_freqs["count"].combine_chunks().take(indices).fill_null(1).to_numpy()
        )
        set_ids = arrays.counts_to_group_ids(sizes)
        positions = arrays.concat_ranges(0, sizes)
        order = np.lexsort([shingles, doc_freqs, set_ids])
        set_size = sizes[set_ids]
        is_shared_prefix = (doc_freqs[order] > 1) & (
            100 * (set_size - positions) >= threshold_pct * set_size
        )
        columns = {
            "n_shingles": set_size,
            "shingle": shingles[order],
            "unshared": positions,
        }
        return pa.table({**get_document_keys(table, set_ids), **columns}).filter(
            is_shared_prefix
        )

    shingle_sets = materialize(
        _extract_shingles(texts_df, shingle_words),
        scratch_dir,
        shingles=F.sum("n_shingles"),
    )
    num_buckets = choose_bucket_count(
        texts_df.sparkSession,
        shingle_sets.figures["shingles"] or 0,
        _SHINGLES_PER_BUCKET,
    )
    bucketed_df = shingle_sets.rows.withColumn(
        "bucket", F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(num_buckets))
    )
    bucket_freqs_df = bucketed_df.groupBy("bucket").applyInArrow(
        count_doc_freqs, _SHINGLE_COUNTS_SCHEMA
    )
    bucket_freqs_df = materialize(bucket_freqs_df, scratch_dir).rows
    global_freqs_df = bucket_freqs_df.groupBy("shingle").agg(
        F.sum("holders").alias("count")
    )
    shared_freqs_df = splittable_join(
        bucket_freqs_df,
        global_freqs_df.filter(F.col("count") > 1),
        ["shingle"],
        "inner",
    )
    return (
        bucketed_df.groupBy("bucket")
        .cogroup(shared_freqs_df.groupBy("home"))
        .applyInArrow(extract_prefixes, _PREFIXES_SCHEMA)
    )


def _extract_shingles(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    def encode_shingle_sets(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, MEGABYTE):
            shingles, counts = compute_shingle_sets(batch["text"], shingle_words)
            encoded_sets = arrays.to_binary(shingles, counts)
            doc_keys = {name: batch[name] for name in DOCUMENT_KEY}
            yield pa.record_batch(
                {**doc_keys, "n_shingles": counts, "shingles": encoded_sets}
            )

    schema = "doc_id bigint, variant int, n_shingles bigint, shingles binary"
    return texts_df.select(*DOCUMENT_KEY, "text").mapInArrow(
        encode_shingle_sets, schema
    )


def _can_meet_threshold(threshold_pct: int) -> Column:
    """Check a set's Jaccard upper bound, derived from `unshared` and `_min_bound_aggregates`."""
    set_size = F.col("n_shingles")
    max_overlap = F.col("n_shingles") - F.col("unshared")
    added_to_union = F.greatest(
        F.col("least_unshared"), F.col("least_size") - max_overlap
    )
    return 100 * max_overlap >= threshold_pct * (set_size + added_to_union)


def _has_multiple_slices() -> Column:
    return F.col("slices") > 1


def _min_bound_aggregates() -> list[Column]:
    return [
        F.min("n_shingles").alias("least_size"),
        F.min("unshared").alias("least_unshared"),
    ]


def _salted_partition_id(num_partitions_col: str, *salt_cols: str) -> Column:
    return F.pmod(
        F.xxhash64(*DOCUMENT_KEY, F.lit(num_partitions_col), *salt_cols),
        F.col(num_partitions_col),
    )


def _below(count: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1)


def _count_pairwise_intersections(
    shingles: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return a square matrix with the intersection size of each pair of sets above the diagonal."""
    num_sets = len(sizes)
    order = np.argsort(shingles, kind="stable")
    set_ids, (_, doc_freqs) = arrays.counts_to_group_ids(sizes)[
        order
    ], arrays.find_runs(arrays.changes(shingles[order]))

    intersections = np.zeros(num_sets * num_sets, np.int64)
    is_rare = (doc_freqs > 1) & (doc_freqs <= _SMALL_GROUP_THRESHOLD)
    rare_set_ids = set_ids[np.repeat(is_rare, doc_freqs)]
    positions = arrays.concat_ranges(0, doc_freqs[is_rare])
    for distance in range(1, doc_freqs[is_rare].max(initial=0)):
        right = np.flatnonzero(positions >= distance)
        np.add.at(
            intersections,
            rare_set_ids[right - distance] * num_sets + rare_set_ids[right],
            1,
        )
    intersections = intersections.reshape(num_sets, num_sets)

    is_frequent = doc_freqs > _SMALL_GROUP_THRESHOLD
    set_ids = set_ids[np.repeat(is_frequent, doc_freqs)]
    doc_freqs = doc_freqs[is_frequent]
    offsets = arrays.counts_to_offsets(doc_freqs)
    for chunk in arrays.slice_by_size(np.full(len(doc_freqs), num_sets), 1 << 21):
        incidence = np.zeros((num_sets, len(doc_freqs[chunk])), np.float32)
        incidence[
            set_ids[offsets[chunk.start] : offsets[chunk.stop]],
            arrays.counts_to_group_ids(doc_freqs[chunk]),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
