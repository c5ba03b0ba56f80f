"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Texts that share a bucket in any band are candidates. Candidates whose probability Jaccard
similarity meets the threshold are joined by an edge, and each connected component is a cluster.
To find the clusters without comparing all pairs in a bucket:

1. Deduplicate identical texts into a single node.
2. Compare each node with one hub, the best-connected node in its buckets. This groups any number
   of near-duplicates with one comparison per member.
3. Apply prefix filtering to the texts in buckets that still span multiple groups. With shingles
   sorted rarest first, the first one that two texts share gives an upper bound on their similarity.
   The bound is computed per prefix profile (``kind``) rather than per pair, and prunes texts that
   only share a passage or derive from the same original. All remaining pairs are compared, so no
   edge is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm import arrays, probminhash
from tallyworks.llm.components import connected_components
from tallyworks.llm.corpus import doc_id_sort_key, valid_utf8_text, text_or_empty
from tallyworks.llm.steps import Scratch, find_keys_to_salt, join_lookup_table, store
from tallyworks.operators import joins
from tallyworks.operators.projection import ensure_parallelism
from tallyworks.operators.windows import running_sum, top_n_per_group

Batches = Iterator[pa.RecordBatch]

# Tolerance so that rounding error cannot reject a similarity exactly at the threshold.
_EPSILON = 1e-9
# Within-group pairs are pruned in bulk for groups above this size, and pair by pair otherwise.
_SMALL_GROUP_SIZE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. The default bands miss 1 in 17,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    slots_per_band: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must lie above 0 and not above 1")


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its cluster.

    Case and whitespace are ignored, so null, empty and blank texts form one cluster. Duplicate rows
    are treated like any other duplicates. ``class_id`` is null only if every id in the cluster is
    null. Other columns are ignored, and empty input produces an empty result.
    """
    signatures, clusters = _assign_clusters(docs, similarity)
    return join_lookup_table(
        signatures.select("doc_id", "digest"), clusters, "digest"
    ).select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one row per cluster, keeping all columns of the row with the smallest id.

    Null ids sort last, and ties are broken by a hash of the row.
    """
    _, clusters = _assign_clusters(docs, similarity)
    keyed_rows = docs.select(
        _text_digest(), doc_id_sort_key().alias("doc"), F.struct("*").alias("row")
    )
    sort_keys = ["doc", F.xxhash64(F.col("row").cast("string"))]
    deduplicated = top_n_per_group(keyed_rows, ["digest"], sort_keys, 1)
    return deduplicated.join(clusters.filter("leads"), "digest", "left_semi").select(
        "row.*"
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def _assign_clusters(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's signature and ``digest``, and a mapping from digest to ``class_id``.

    In the mapping, ``leads`` flags the representative of each cluster.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), _text_digest(), valid_utf8_text()
    )
    hashed_docs = ensure_parallelism(texts, "doc_id").mapInArrow(
        partial(_compute_signatures, similarity),
        "doc_id bigint, digest binary, buckets array<bigint>",
    )
    signatures = store(hashed_docs, "signatures")
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        deduplicated = signatures.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
        )
        # Materialize first: ids assigned directly to shuffle output can change on task retry.
        nodes = scratch.store(
            scratch.store(deduplicated).withColumn(
                "node", F.monotonically_increasing_id()
            )
        )
        edges = _SimilaritySearch(scratch, similarity, nodes, texts).links()
        rank = F.struct(doc_id_sort_key().alias("doc"), "digest", "doc_id")
        node_ranks = nodes.select("node", rank.alias("rank"))
        components = scratch.store(
            connected_components(scratch, edges).join(node_ranks, "node")
        )
        representatives = scratch.store(
            components.groupBy("root").agg(F.min("rank").alias("leader"))
        )
        representative = F.coalesce("leader", rank)
        clusters = nodes.join(
            join_lookup_table(components, representatives, "root"), "node", "left"
        ).select(
            "digest",
            representative["doc_id"].alias("class_id"),
            (representative["digest"] == F.col("digest")).alias("leads"),
        )
        return signatures, store(clusters, "classes")


class _SimilaritySearch:
    """Finds enough edges between distinct texts to connect every cluster."""

    def __init__(
        self,
        scratch: Scratch,
        similarity: SimilarityConfig,
        nodes: DataFrame,
        texts: DataFrame,
    ) -> None:
        self._store = scratch.store
        self._similarity = similarity
        self._least = similarity.threshold - 2 * _EPSILON
        bucket_entries = nodes.select("node", F.explode("buckets").alias("bucket"))
        bucket_sizes = (
            bucket_entries.groupBy("bucket").count().filter(F.col("count") > 1)
        )
        self._entries = self._store(
            join_lookup_table(bucket_entries, self._store(bucket_sizes), "bucket")
        )
        connectivity = self._entries.groupBy("node").agg(F.sum("count").alias("reach"))
        candidate_nodes = self._store(
            nodes.select("node", "digest").join(connectivity, "node")
        )
        flagged = joins.flag_members(
            texts.select("digest", "text"), candidate_nodes, "digest", "wanted"
        )
        deduplicated = top_n_per_group(
            flagged.filter("wanted"), ["digest"], ["wanted"], 1
        )
        candidate_texts = deduplicated.join(candidate_nodes, "digest").select(
            "node", "reach", "text"
        )
        self._suspects = self._store(candidate_texts)

    def links(self) -> DataFrame:
        """Return the verified edges as ``source``, ``target`` pairs."""
        hub_edges = self._verify(self._store(self._pairs_with_hubs()))
        grouped = self._entries.join(
            hub_edges.toDF("node", "hub"), "node", "left"
        ).select("node", "bucket", F.coalesce("hub", "node").alias("group"))
        unresolved_nodes = self._in_several_groups(grouped, "bucket").select(
            "node", "group"
        )
        prefixes = self._store(self._openings(self._store(unresolved_nodes.distinct())))
        cross_group_pairs = _cross_group_candidates(prefixes, self._least)
        return hub_edges.union(self._verify(self._store(cross_group_pairs)))

    def _pairs_with_hubs(self) -> DataFrame:
        scored_entries = self._entries.join(
            self._suspects.select("node", "reach"), "node"
        )
        bucket_hubs = scored_entries.groupBy("bucket").agg(
            F.max(F.struct("reach", "node")).alias("hub")
        )
        candidate_hubs = join_lookup_table(
            self._entries, self._store(bucket_hubs), "bucket"
        )
        best_hubs = candidate_hubs.groupBy("node").agg(F.max("hub")["node"])
        return best_hubs.toDF("source", "target").filter("source != target")

    def _openings(self, nodes: DataFrame) -> DataFrame:
        """Return each text's prefix shingles for prefix filtering.

        A prefix shingle could be the rarest one shared with a near-duplicate in another group.
        Each has a profile, ``kind``: the shingle count (``left``) and weight remaining from that
        shingle onward, the text's total weight, and its group if the group is large.
        """
        is_large = (F.count("*") > _SMALL_GROUP_SIZE).alias("large")
        group_flags = self._store(nodes.groupBy("group").agg(is_large))
        texts = self._suspects.select("node", "text").join(
            join_lookup_table(nodes, group_flags, "group"), "node"
        )
        shingles = texts.select("node", "group", "large", "text").mapInArrow(
            partial(_explode_shingles, self._similarity.shingle_words),
            "node bigint, group bigint, large boolean, shingle bigint, weight double, total double",
        )
        suffix_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
        profile = F.struct(
            "shingle",
            F.row_number().over(suffix_window).alias("left"),
            running_sum("weight", suffix_window).alias("weight"),
            "total",
            F.when(F.col("large"), F.col("group")).alias("group"),
        )
        shared_shingles = self._in_several_groups(shingles, "shingle")
        in_prefix = F.col("kind.weight") >= self._least * F.col("kind.total")
        return shared_shingles.select("node", "group", profile.alias("kind")).filter(
            in_prefix
        )

    def _in_several_groups(self, df: DataFrame, key: str) -> DataFrame:
        """Keep rows whose ``key`` spans multiple groups, adding its row count as ``holders``."""
        df = self._store(df)
        key_stats = df.groupBy(key).agg(
            (F.min("group") < F.max("group")).alias("several"),
            F.count("*").alias("holders"),
        )
        return join_lookup_table(
            df, self._store(key_stats.filter("several").drop("several")), key
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        texts = self._suspects.select("node", "text")
        pairs_with_text = pairs
        for join_key in ("source", "target"):
            hot_keys = find_keys_to_salt(pairs, join_key)
            pairs_with_text = joins.salted_join(
                pairs_with_text,
                texts.toDF(join_key, f"{join_key}_text"),
                join_key,
                hot_keys,
            )
        verify_pairs = partial(_verify_candidate_pairs, self._similarity)
        return self._store(
            pairs_with_text.mapInArrow(verify_pairs, "source bigint, target bigint")
        )


def _cross_group_candidates(prefixes: DataFrame, min_similarity: float) -> DataFrame:
    """Return the cross-group pairs whose similarity upper bound meets ``min_similarity``.

    If the shared shingles make up fractions s and t of the two texts' weights, the similarity is at
    most ``1 / (1 / s + 1 / t - 1)``. Each remaining shingle unique to one text weighs at least 1.
    """
    profile_a = F.col("one")
    profile_b = F.col("other")
    max_overlap = F.least(profile_a["left"], profile_b["left"])
    inverse_s, inverse_t = (
        profile["total"] / (profile["weight"] - profile["left"] + max_overlap)
        for profile in (profile_a, profile_b)
    )
    profiles = prefixes.select("kind").distinct()
    profile_pairs = (
        profiles.toDF("one")
        .join(profiles.toDF("other"), profile_a["shingle"] == profile_b["shingle"])
        .filter(
            (profile_a <= profile_b)
            & F.coalesce(profile_a["group"] != profile_b["group"], F.lit(True))
        )
        .filter(inverse_s + inverse_t - 1 <= 1 / min_similarity)
    )
    node_pairs = profile_pairs.join(prefixes.toDF("a", "a_group", "one"), "one").join(
        prefixes.toDF("b", "b_group", "other"), "other"
    )
    endpoints = F.least("a", "b").alias("source"), F.greatest("a", "b").alias("target")
    return node_pairs.filter("a_group != b_group").select(*endpoints).distinct()


def _compute_signatures(similarity: SimilarityConfig, batches: Batches) -> Batches:
    signature_length = similarity.bands * similarity.slots_per_band
    for batch in arrays.slices(batches, "text", arrays.SLICE_BYTES // 4, rows=512):
        shingles = probminhash.weighted_shingles(
            batch["text"], similarity.shingle_words
        )
        buckets = probminhash.band_hashes(
            probminhash.signatures(shingles, signature_length), similarity.bands
        )
        bucket_lists = arrays.to_list_array(
            buckets.ravel(), np.arange(len(batch) + 1) * similarity.bands
        )
        yield batch.select(["doc_id", "digest"]).append_column("buckets", bucket_lists)


def _explode_shingles(width: int, batches: Batches) -> Batches:
    for batch in arrays.slices(batches, "text"):
        hashes, weights, offsets = probminhash.weighted_shingles(batch["text"], width)
        row_indices = arrays.group_indices(np.diff(offsets))
        total_weights = np.add.reduceat(weights, offsets[:-1])[row_indices]
        parent_rows = batch.drop_columns("text").take(row_indices)
        column_names = [*parent_rows.schema.names, "shingle", "weight", "total"]
        yield pa.record_batch(
            [*parent_rows.columns, hashes.view(np.int64), weights, total_weights],
            column_names,
        )


def _verify_candidate_pairs(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in arrays.slices(arrays.slices(batches, "source_text"), "target_text"):
        source_shingles, target_shingles = (
            probminhash.weighted_shingles(batch[column], similarity.shingle_words)
            for column in ("source_text", "target_text")
        )
        exact_scores = [
            probminhash.probability_jaccard(
                source_shingles.of(row), target_shingles.of(row)
            )
            for row in range(len(batch))
        ]
        meets_threshold = np.array(exact_scores) >= similarity.threshold - _EPSILON
        yield batch.select(["source", "target"]).filter(meets_threshold)
