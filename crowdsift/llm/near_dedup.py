"""Cluster near-duplicate documents with Order MinHash, verifying edges by banded edit distance.

Texts with a matching sketch entry share a bucket. All-pairs comparison within a bucket would not
scale, so each member is compared with a single pivot, and the connected components of the verified
edges form clusters. Most buckets then fall within one cluster and need no further comparisons.

The remaining buckets are resolved exactly, with no cap on comparisons. Prefix filtering requires
two texts to share one of their rarest shingles (Xiao et al., "Efficient similarity joins for near
duplicate detection", 2008), which prunes texts that only quote the same passage. The remaining
texts are compared with a pivot again, and finally with every candidate in another cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    max_by,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
)
from xxhash import xxh3_128_digest

from crowdsift.llm import order_minhash
from crowdsift.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    wrap_input_columns,
    document_key,
    unwrap_input_columns,
    checkpoint_and_clean_shuffles,
    text_or_empty,
)
from crowdsift.llm.order_minhash import WORD_HASH_DTYPE, label_occurrences, hash_words
from crowdsift.operators.components import find_connected_components
from crowdsift.operators.skew import lookup_join

_TOLERANCE = (
    1e-9  # Keeps the similarity threshold inclusive despite floating-point error.
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Similarity is ``1 - edit_distance / longer_length`` over two shingle sequences. At 0.8, a
    two-shingle sketch entry matches with probability about 4/9, so 24 ``entries`` miss about one
    such pair in a million. The false negative rate is lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    entries: int = 24
    sample_size: int = 2

    def __post_init__(self) -> None:
        counts = (self.shingle_words, self.entries, self.sample_size)
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and the counts must be positive"
            )

    def shingles(self, word_hashes: bytes) -> np.ndarray:
        """Compute a text's shingle hashes from its serialized word hashes."""
        return order_minhash.shingles(
            np.frombuffer(word_hashes, WORD_HASH_DTYPE), self.shingle_words
        )

    def holds(self, left_hashes: bytes, right_hashes: bytes) -> bool:
        """Return whether two texts, given as serialized word hashes, are near duplicates."""
        shorter, longer = sorted(
            map(self.shingles, (left_hashes, right_hashes)), key=len
        )
        max_edits = int((1 - self.threshold + _TOLERANCE) * len(longer))
        lookup = np.sort(shorter)
        num_unmatched = np.count_nonzero(
            lookup.take(lookup.searchsorted(longer), mode="clip") != longer
        )
        return bool(
            num_unmatched <= max_edits
            and order_minhash.is_within_edit_distance(shorter, longer, max_edits)
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's normalized content hash (``wording``) and sketch ``buckets``."""
    multipliers = order_minhash.generate_hash_multipliers(similarity.entries)

    @arrow_udf("wording binary, buckets array<bigint>")
    def sketch_udf(batch: pa.Array) -> pa.Array:
        content_hashes, buckets = [], []
        for text in batch:
            word_hashes = hash_words(text.as_py()).tobytes()
            labelled_shingles = label_occurrences(similarity.shingles(word_hashes))
            content_hashes.append(xxh3_128_digest(word_hashes))
            buckets.append(
                order_minhash.sketch(
                    labelled_shingles, multipliers, similarity.sample_size
                )
            )
        return pa.StructArray.from_arrays(
            [content_hashes, buckets], ["wording", "buckets"]
        )

    return texts.withColumn("sketch", sketch_udf("text")).select(
        *DOCUMENT_KEY_COLUMNS, "doc_id", "sketch.*"
    )


def _words(text: Column) -> Column:
    @arrow_udf("binary")
    def hash_words_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [hash_words(text.as_py()).tobytes() for text in batch], pa.binary()
        )

    return hash_words_udf(text)


def _verify_candidate_pairs(
    pairs: DataFrame, word_hashes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify (``node``, ``other``) pairs and return edges with the smaller node as ``parent``."""

    @arrow_udf("boolean")
    def is_similar_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        hash_pairs = zip(left, right, strict=True)
        return pa.array(
            [similarity.holds(a.as_py(), b.as_py()) for a, b in hash_pairs], pa.bool_()
        )

    edge_columns = [
        greatest("node", "other").alias("node"),
        least("node", "other").alias("parent"),
    ]
    return (
        pairs.select(*edge_columns)
        .distinct()
        .join(word_hashes, "node")
        .join(word_hashes.toDF("parent", "parent_words"), "parent")
        .filter(is_similar_udf("words", "parent_words"))
        .select("node", "parent")
    )


def _assign_clusters(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the cluster label ``class``: the smallest node in each node's connected component."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("class", coalesce("parent", "node")).drop("parent")


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, with each bucket's largest cluster as ``main``."""
    members = _assign_clusters(members, components)
    cluster_sizes = members.groupBy("bucket", "class").agg(count("*").alias("size"))
    main_cluster = F.max(struct("size", "class"))["class"].alias("main")
    unresolved_buckets = (
        cluster_sizes.groupBy("bucket")
        .agg(main_cluster, count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    return checkpoint_and_clean_shuffles(
        lookup_join(members.drop("main"), unresolved_buckets, "bucket")
    )


def _bucket_by_rare_shingles(
    word_hashes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Bucket texts by each shingle that could be the rarest shared with a match (prefix filtering).

    ``reach`` counts the text's shingles that are at least as frequent as the ``bucket`` shingle,
    giving an upper bound on the overlap. ``need`` is the minimum overlap required for a match.
    """

    @arrow_udf("array<bigint>")
    def label_shingles_udf(batch: pa.Array) -> pa.Array:
        shingle_arrays = [
            label_occurrences(similarity.shingles(value.as_py())) for value in batch
        ]
        return pa.array(
            [hashes.view(np.int64) for hashes in shingle_arrays], pa.list_(pa.int64())
        )

    min_overlap = ceil(size("all") * (similarity.threshold - _TOLERANCE))
    with_shingles = word_hashes.withColumn(
        "all", label_shingles_udf("words")
    ).withColumn("need", min_overlap)
    occurrences = with_shingles.select(
        "node", "need", explode_outer("all").alias("bucket")
    )
    shared_shingles = (
        occurrences.groupBy("bucket").agg(count("*").alias("texts")).filter("texts > 1")
    )
    max_overlap = row_number().over(
        Window.partitionBy("node").orderBy(desc("texts"), "bucket")
    )
    ranked = lookup_join(occurrences, shared_shingles, "bucket").withColumn(
        "reach", max_overlap
    )
    return ranked.filter("reach >= need").drop("texts")


def _generate_candidate_pairs(members: DataFrame, candidates: DataFrame) -> DataFrame:
    candidates = candidates.select(
        "bucket", struct("node", "class", "need", "reach").alias("other")
    )
    can_meet_threshold = least("reach", "other.reach") >= greatest("need", "other.need")
    pairs = members.join(candidates, "bucket").filter(
        (col("class") != col("other.class")) & can_meet_threshold
    )
    return pairs.select("node", col("other.node").alias("other"))


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    """Pair each bucket's members with its pivot, the member with the least unique content."""
    centrality = struct(col("reach") / col("need"), -col("node"))
    pivot = max_by(struct("node", "class", "need", "reach"), centrality).alias("pivot")
    pivots = members.groupBy("bucket").agg(pivot).select("bucket", "pivot.*")
    return _generate_candidate_pairs(members, pivots.hint("rebalance"))


def _pair_outside_main_cluster(members: DataFrame) -> DataFrame:
    """Pair each bucket's members with those outside its largest cluster."""
    return _generate_candidate_pairs(
        members, members.filter(col("class") != col("main"))
    )


def _find_duplicate_edges(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return an edge from each near-duplicate node to the smallest node in its cluster."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    pivots = members.groupBy("bucket").agg(
        F.min("node").alias("other"), count("*").alias("n")
    )
    members = checkpoint_and_clean_shuffles(
        lookup_join(members, pivots.filter("n > 1").drop("n"), "bucket")
    )
    candidate_nodes = nodes.join(members.select("node"), "node", "semi").select(
        "node", *DOCUMENT_KEY_COLUMNS
    )
    candidate_texts = texts.join(candidate_nodes, DOCUMENT_KEY_COLUMNS).dropDuplicates(
        DOCUMENT_KEY_COLUMNS
    )
    word_hashes = checkpoint_and_clean_shuffles(
        candidate_texts.select("node", _words(col("text")).alias("words"))
    )

    pivot_pairs = members.filter("node != other")
    components = find_connected_components(
        _verify_candidate_pairs(pivot_pairs, word_hashes, similarity)
    )
    members = _get_unresolved_members(pivot_pairs.drop("other"), components)
    if members.isEmpty():
        return components

    members = checkpoint_and_clean_shuffles(
        _bucket_by_rare_shingles(word_hashes.join(members, "node", "semi"), similarity)
    )
    members = _get_unresolved_members(members, components)
    new_edges = checkpoint_and_clean_shuffles(
        _verify_candidate_pairs(_pair_with_pivots(members), word_hashes, similarity)
    )
    if not new_edges.isEmpty():
        components = find_connected_components(components.unionByName(new_edges))
        members = _get_unresolved_members(members, components)
    new_edges = checkpoint_and_clean_shuffles(
        _verify_candidate_pairs(
            _pair_outside_main_cluster(members), word_hashes, similarity
        )
    )
    return (
        components
        if new_edges.isEmpty()
        else find_connected_components(components.unionByName(new_edges))
    )


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Add each document's cluster id (``class_id``) and flag one row per cluster as ``kept``.

    A cluster contains documents that match directly or transitively. The first by ``doc_id`` is
    kept and provides the cluster id, which is null only if all member ids are null. Texts with the
    same words, ignoring case, always share a cluster, as do all null and blank texts. At most one
    copy of a duplicate row is kept. Texts shorter than a shingle only match exactly, and long texts
    are compared in full. Existing output columns are overwritten. Empty input gives empty output.
    """
    similarity = similarity or SimilarityConfig()
    texts = docs.select(*document_key(), "doc_id", text_or_empty().alias("text"))
    sketches = checkpoint_and_clean_shuffles(_compute_sketches(texts, similarity))
    first_doc = F.min(struct(*DOCUMENT_KEY_COLUMNS, "doc_id", "buckets")).alias("first")
    distinct_sketches = (
        sketches.groupBy("wording")
        .agg(first_doc)
        .select("wording", "first.*")
        .orderBy(*DOCUMENT_KEY_COLUMNS)
    )
    nodes = checkpoint_and_clean_shuffles(
        distinct_sketches.withColumn("node", monotonically_increasing_id())
    )

    representatives = nodes.select(
        "node", "doc_id", struct(*DOCUMENT_KEY_COLUMNS)
    ).toDF("class", "class_id", "leader")
    clusters = _assign_clusters(
        nodes.select("wording", "node"), _find_duplicate_edges(nodes, texts, similarity)
    )
    is_representative = (struct(*DOCUMENT_KEY_COLUMNS) == col("leader")).alias("leads")
    assignments = sketches.join(clusters.join(representatives, "class"), "wording")
    assignments = checkpoint_and_clean_shuffles(
        assignments.select(
            *DOCUMENT_KEY_COLUMNS, "class_id", is_representative
        ).distinct()
    )

    duplicate_rank = row_number().over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(*DOCUMENT_KEY_COLUMNS)
    )
    clustered_docs = wrap_input_columns(docs, *document_key()).join(
        assignments, DOCUMENT_KEY_COLUMNS
    )
    return unwrap_input_columns(
        clustered_docs.withColumn("kept", col("leads") & (duplicate_rank == 1)),
        "class_id",
        "kept",
    )
