"""Cluster near-duplicate documents.

1. Documents with identical shingle sets are deduplicated to one representative.
2. An LSH forest generates candidate pairs, which connect representatives into candidate clusters.
   Where a tree has too many collisions to emit every pair, an exact join on the rarest shingles
   (prefix filtering) connects them.
3. `varve.llm.confirmation` verifies similarity within each candidate cluster on the full shingle
   sets, so no edge inside a cluster is missed, regardless of its size.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.llm import arrays
from varve.llm.confirmation import SimilarityVerifier, find_prefix_candidates
from varve.llm.corpus import DOCUMENT_KEY, Corpus, get_unused_column_name
from varve.llm.exchange import Batches
from varve.llm.links import find_connected_components
from varve.llm.minhash import LshForest, compute_shingle_sets
from varve.llm.texts import MEGABYTE, split_batches_by_bytes
from varve.operators.exclusion import KeySet
from varve.operators.graph import with_component_totals
from varve.operators.joins import splittable_join
from varve.sources.folder import Folder
from varve.sources.scratch import MaterializedRows, materialize, passing_scratch


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents with at least `percent` Jaccard similarity on `shingle_words`-word shingles.

    A slice holds about `slice_documents` documents, or fewer if they exceed 1,000 shingles each.
    """

    shingle_words: int = 5
    percent: int = 80
    forest: LshForest = LshForest()
    slice_documents: int = 500

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

        `component_id` is the smallest id in the connected component, and that document is `kept`.
        Null or blank text has no shingles and no edges. Rows that share an id form one graph node.
        A row with a null id has no edges and no component, and is kept. Text is never truncated,
        empty input gives an empty result, and other columns are ignored.
        """
        return self._grouped(Corpus.of(docs)).drop("variant")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` that `groups` marks as kept, one per id, with all columns."""
        corpus = Corpus.of(docs)
        temp_col = get_unused_column_name(docs, "dropped")
        duplicates = (
            self._grouped(corpus)
            .filter(~F.col("kept"))
            .select(*DOCUMENT_KEY, F.lit(True))
        )
        deduped = (
            corpus.with_finding(duplicates.distinct(), temp_col)
            .filter(F.col(temp_col).isNull())
            .drop(temp_col)
        )
        if not corpus.ids_repeat:
            return deduped
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.desc("text"))
        )
        ranked = deduped.filter(F.col("doc_id").isNotNull()).withColumn(
            temp_col, row_number
        )
        return (
            ranked.filter(F.col(temp_col) == 1)
            .drop(temp_col)
            .union(docs.filter(F.col("doc_id").isNull()))
        )

    def _grouped(self, corpus: Corpus) -> DataFrame:
        with passing_scratch(corpus.docs.sparkSession, "near-copies") as scratch:
            signatures = materialize(self._sets(corpus), scratch)
            eligible = signatures.rows.filter(
                F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
            )
            first_doc = F.min(
                F.struct(*DOCUMENT_KEY, "n_shingles", "signature", "sketch")
            ).alias("first")
            representatives = eligible.groupBy("digest").agg(
                first_doc, F.count("*").alias("copies")
            )
            representatives = materialize(
                representatives.select("first.*", "digest", "copies"), scratch
            ).rows
            duplicate_digests = representatives.filter(F.col("copies") > 1).select(
                "digest", "doc_id"
            )
            exact_edges = splittable_join(
                eligible, duplicate_digests.toDF("digest", "other"), ["digest"], "inner"
            )
            exact_edges = exact_edges.filter(F.col("doc_id") != F.col("other")).select(
                "doc_id", "other"
            )

            members = self._neighbourhoods(corpus, representatives, scratch)
            edges = SimilarityVerifier(
                members, self.shingle_words, self.percent, scratch
            ).links()
            edges = materialize(edges.union(exact_edges), scratch)
            components = find_connected_components(edges.rows, edges.count, scratch)
            labelled = splittable_join(signatures.rows, components, ["doc_id"])
            component = F.coalesce("component", "doc_id")
            is_kept = component.eqNullSafe(F.col("doc_id")).alias("kept")
            result = labelled.select(
                *DOCUMENT_KEY, "n_shingles", component.alias("component_id"), is_kept
            )
            return materialize(result).rows

    def _sets(self, corpus: Corpus) -> DataFrame:
        shingle_words = self.shingle_words
        forest = self.forest

        def compute_signatures(batches: Batches) -> Batches:
            for batch in split_batches_by_bytes(batches, MEGABYTE):
                shingles, counts = compute_shingle_sets(batch["text"], shingle_words)
                yield pa.record_batch(
                    {
                        **{name: batch[name] for name in DOCUMENT_KEY},
                        "n_shingles": counts,
                        "digest": arrays.to_binary(
                            arrays.compute_set_digests(shingles, counts)
                        ),
                        **forest.signatures(shingles, counts),
                    }
                )

        signature_schema = (
            "n_shingles bigint, digest binary, signature binary, sketch binary"
        )
        return corpus.texts().mapInArrow(
            compute_signatures, f"doc_id bigint, variant int, {signature_schema}"
        )

    def _candidates(
        self, corpus: Corpus, representatives: DataFrame, scratch: Folder
    ) -> MaterializedRows:
        """Return unverified `EDGES_SCHEMA` rows from LSH, using prefix filtering for its overflow."""
        lsh_candidates = materialize(
            self.forest.candidates(representatives, self.percent), scratch
        )
        is_overflow_marker = F.col("doc_id") == F.col("other")
        edges = self.forest.across_partitions(
            lsh_candidates.rows, self.percent
        ).distinct()
        edges = materialize(edges, scratch, crowded=F.count_if(is_overflow_marker))
        if not edges.figures["crowded"]:
            return edges
        overflow_ids = edges.rows.filter(is_overflow_marker).select("doc_id")
        texts = KeySet(overflow_ids, ["doc_id"], edges.figures["crowded"]).matching(
            corpus.texts()
        )
        if corpus.ids_repeat:
            texts = texts.dropDuplicates(list(DOCUMENT_KEY))
        texts = materialize(texts, scratch).rows
        prefix_candidates = find_prefix_candidates(
            texts, self.shingle_words, self.percent, scratch
        )
        return materialize(
            edges.rows.filter(~is_overflow_marker).union(prefix_candidates), scratch
        )

    def _neighbourhoods(
        self, corpus: Corpus, representatives: DataFrame, scratch: Folder
    ) -> DataFrame:
        """Return representatives that have candidates, with the columns `SimilarityVerifier` needs."""
        candidates = self._candidates(corpus, representatives, scratch)
        clusters = find_connected_components(candidates.rows, candidates.count, scratch)
        load = F.greatest(F.col("n_shingles") / 1_000, F.lit(1)) / self.slice_documents
        members = representatives.select(
            *DOCUMENT_KEY, "n_shingles", load.alias("load")
        ).join(clusters, "doc_id")
        num_slices = F.least(F.ceil(F.sum("load")), F.count("*")).alias("slices")
        members = materialize(with_component_totals(members, num_slices), scratch)
        member_keys = KeySet(
            members.rows.select(*DOCUMENT_KEY), DOCUMENT_KEY, members.count
        )
        texts = member_keys.matching(corpus.texts()).dropDuplicates(list(DOCUMENT_KEY))
        return texts.join(
            members.rows.withColumnRenamed("component", "hood"), list(DOCUMENT_KEY)
        )
