"""Group near-duplicate documents using SuperMinHash, LSH banding, exact verification and union-find.

Two documents match if the Jaccard similarity of their word shingle sets meets the threshold. A single
bucket may contain a third of the corpus, so its pairs are never enumerated:

1. Documents with identical sets are collapsed into one *node*.
2. Each node is verified against one *pivot* in each of its buckets. This resolves nearly all buckets.
3. Nodes whose bucket still spans several components go through an exact search for cross-component matches, using
   their rarest shared shingles. Texts that only share a passage or a template are pruned without a comparison.

Null texts and texts without words have an empty set and match nothing. Rows with duplicate ids are each grouped
by their own text, and a null id is never the minimum of a group with a non-null id. Every row gets a result, and
empty input produces empty output.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import to_list_array, counts_to_offsets, iter_text_slices
from ledgerloom.llm.frames import (
    pack_documents,
    apply_bloom_filter,
    row_key,
    split_by_bloom_filter,
    staged,
    uniform,
)
from ledgerloom.llm.superminhash import compute_band_keys, build_shingle_sets
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.ordering import top_n_per_group

# Approximate number of anchors tried per shingle in the first pass of the exact search, and the growth factor for
# each later pass. This way, components that merge early are never compared again.
ANCHOR_GROWTH = 16
PARITY_WORDS = 16

_ENTRY = (
    "shingle",
    "node",
    "component",
    "size",
    "shared",
    "parity",
    "rest",
    "is_anchor",
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and LSH parameters for candidate generation.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s**rows)**bands``: by default 2 in 100,000
    at the threshold and 1 in 10 million at 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 5

    def is_reached(
        self, shared: Column | int, total_size: Column | int
    ) -> Column | bool:
        """Check the Jaccard threshold for two sets with ``shared`` common elements and sizes summing to ``total_size``."""
        return 100 * shared >= self.percent * (total_size - shared)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept``."""
    return _build_duplicate_groups(docs, similarity).drop("key")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the document with the smallest id in each group, unchanged. Rows with the same id and text are deduplicated.

    Only documents that a Bloom filter flags as possible duplicates are shuffled.
    """
    rows = pack_documents(docs)
    outcomes = staged(
        _build_duplicate_groups(docs, similarity).groupBy("key", "kept").count(),
        "near-duplicates",
    )
    duplicates = outcomes.filter(~F.col("kept") | (F.col("count") > 1))
    flagged_keys = staged(
        split_by_bloom_filter(
            outcomes.filter("kept"), duplicates, "key"
        ).perhaps_listed,
        "doubtful",
    )
    tiebreaker = F.col("doc").dropFields("text").cast("string")
    deduped = top_n_per_group(
        apply_bloom_filter(rows, flagged_keys, "key"),
        1,
        "copy_no",
        ["key"],
        [tiebreaker],
    )
    unflagged = split_by_bloom_filter(rows, duplicates, "key").unlisted
    return unflagged.select("doc.*").union(
        deduped.join(flagged_keys, "key").select("doc.*")
    )


def _build_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(row_key(), "text")
    sketches = staged(
        texts.select("key", _sketch(similarity).alias("sketch")).select(
            "key", "sketch.*"
        ),
        "sketches",
    )
    nodes = staged(
        sketches.filter(F.col("size") > 0)
        .groupBy("fingerprint")
        .agg(
            F.min("key").alias("key"),
            F.min("key.doc_id").alias("first_id"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    bucket_members = _assign_buckets(nodes)
    pivot_pairs = staged(
        bucket_members.select("node", F.col("pivot").alias("other")).distinct(),
        "pivot-pairs",
    )
    shingle_sets = _compute_node_shingles(
        texts,
        nodes.join(
            pivot_pairs.select(F.explode(F.array("*")).alias("node")), "node", "semi"
        ),
        similarity,
    )

    components = _compute_components(_verified(pivot_pairs, shingle_sets, similarity))
    components = _merge_components_exactly(
        _find_cross_component_nodes(bucket_members, components),
        shingle_sets,
        components,
        similarity,
    )

    members = _add_component_labels(
        nodes.select("fingerprint", "node", "first_id"), components
    )
    component_ids = staged(
        members.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "component-names",
    )
    doc_id = F.col("key.doc_id")
    component_id = F.coalesce("component_id", doc_id)
    return sketches.join(
        members.join(component_ids, "component"), "fingerprint", "left"
    ).select(
        "key",
        doc_id,
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(doc_id).alias("kept"),
    )


def _sketch(similarity: SimilarityConfig) -> Column:
    def sketch_chunk(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
        shingles_per_text = np.split(
            shingle_sets.elements, counts_to_offsets(shingle_sets.sizes)[1:-1]
        )
        fingerprints = pa.array(
            [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingles_per_text
            ]
        )
        buckets = compute_band_keys(shingle_sets, similarity.bands, similarity.rows)
        columns = [
            shingle_sets.sizes,
            fingerprints,
            to_list_array(buckets.ravel(), np.full(len(texts), similarity.bands)),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "fingerprint", "buckets"])

    @F.arrow_udf("size bigint, fingerprint binary, buckets array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_chunk(chunk) for chunk in iter_text_slices(texts)]
        )

    return sketch("text")


def _assign_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, pivot)`` for every non-pivot bucket member. The pivot is the bucket's smallest node."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("members")
    )
    pivots = staged(buckets.filter(F.col("members") > 1).drop("members"), "pivots")
    return staged(
        members.join(pivots, "bucket").filter(F.col("node") != F.col("pivot")), "seats"
    )


def _compute_node_shingles(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, shingles)``. Shingle sets are larger than their texts, so they are recomputed where needed."""

    @F.arrow_udf("array<bigint>")
    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = (
            build_shingle_sets(chunk, similarity.shingle_words)
            for chunk in iter_text_slices(batch)
        )
        return pa.concat_arrays(
            [to_list_array(elements, sizes) for elements, sizes in shingle_sets]
        )

    candidates = staged(nodes.select("key", "node"), "candidates")
    deduped = top_n_per_group(
        apply_bloom_filter(texts, candidates, "key"), 1, "copy_no", ["key"], ["key"]
    ).join(candidates, "key")
    return staged(
        deduped.select("node", compute_shingles("text").alias("shingles")), "sets"
    )


def _verified(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify ``pairs`` (node, other) and return a subset of the matches with the same connected components.

    Each task maintains a union-find forest and compares full shingle sets only for pairs it has not yet connected.
    """

    def find_spanning_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while (parent := parents.get(node, node)) != node:
                parents[node], node = parents.get(parent, parent), parent
            return node

        for batch in batches:
            left_sets = _split_list_array(batch["shingles"])
            right_sets = _split_list_array(batch["other_shingles"])
            is_edge = []
            for node, other, left, right in zip(
                batch["node"].tolist(), batch["other"].tolist(), left_sets, right_sets
            ):
                node, other = find_root(node), find_root(other)
                is_edge.append(
                    node != other
                    and similarity.is_reached(
                        _intersection_size(left, right), len(left) + len(right)
                    )
                )
                if is_edge[-1]:
                    parents[node] = other
            yield batch.select(["node", "other"]).filter(pa.array(is_edge, pa.bool_()))

    other_sets = apply_bloom_filter(
        shingle_sets.toDF("other", "other_shingles"), pairs, "other"
    )
    pairs_with_shingles = pairs.join(
        apply_bloom_filter(shingle_sets, pairs, "node"), "node"
    ).join(other_sets, "other")
    return pairs_with_shingles.mapInArrow(
        find_spanning_edges, "node bigint, other bigint"
    )


def _split_list_array(lists: pa.ListArray) -> list[np.ndarray]:
    return np.split(lists.values.to_numpy(), lists.offsets.to_numpy())[1:-1]


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    return staged(connected_components(edges), "components")


def _add_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_cross_component_nodes(
    bucket_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``(node, component)`` for nodes sharing a bucket with a node of another component, excluding pivots."""
    bucket_members = _add_component_labels(bucket_members, components)
    unresolved_buckets = (
        bucket_members.groupBy("bucket")
        .agg(_spans_components().alias("is_open"))
        .filter("is_open")
    )
    unresolved_members = bucket_members.join(
        staged(unresolved_buckets, "open-buckets"), "bucket"
    )
    return staged(
        unresolved_members.select("node", "component").distinct(), "contested"
    )


def _spans_components() -> Column:
    return F.min("component") != F.max("component")


def _merge_components_exactly(
    nodes: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Merge all components that are connected by a matching pair among ``nodes``."""
    entries = _build_prefix_index(
        nodes.join(apply_bloom_filter(shingle_sets, nodes, "node"), "node"), similarity
    )
    for iteration in count(1):
        entries = staged(
            _filter_active_entries(entries, ANCHOR_GROWTH**iteration, similarity),
            "open-entries",
        )
        if entries.isEmpty():
            return components
        pairs = staged(_generate_candidate_pairs(entries, similarity), "anchor-pairs")
        components = _compute_components(
            components.union(_verified(pairs, shingle_sets, similarity))
        )
        entries = entries.withColumn("is_anchor", F.col("is_anchor") & ~F.col("is_due"))
        if entries.filter("is_anchor").isEmpty():
            return components
        entries = _add_component_labels(entries.drop("component"), components)


def _build_prefix_index(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build a prefix filter index (Xiao, Wang, Lin and Yu, WWW 2008) over the shingles shared across components.

    ``rest`` is the suffix length: the number of a node's shared shingles from this entry to its most frequent one.
    At the rarest shingle two nodes have in common, each suffix length bounds their overlap. A match therefore needs
    an entry for both nodes there, and the smaller node's entry is an *anchor*: its suffix is long enough to match
    a node of the same size.

    Each of a node's ``shared`` shingles also flips one bit of its ``parity`` bitmap (Sandes, Teodoro and Melo,
    Information Systems 2020). The Hamming distance of two bitmaps is a lower bound on how many of those shingles differ.
    """
    postings = nodes.select(
        "node", "component", F.size("shingles").cast("bigint").alias("size"), "shingles"
    )
    postings = staged(postings, "contested-sets").select(
        "node", "component", "size", F.explode("shingles").alias("shingle")
    )
    shingles = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), _spans_components().alias("is_shared")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    node_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_index = F.pmod(F.shiftright("shingle", 6), F.lit(PARITY_WORDS))
    bit = F.expr("shiftleft(1L, int(shingle & 63))")
    parity = [
        F.bit_xor(F.when(word_index == word, bit).otherwise(0)).over(node_window)
        for word in range(PARITY_WORDS)
    ]
    rank = F.row_number().over(frequency_window).cast("bigint")
    suffix_length = F.col("rest")
    size = F.col("size")
    return staged(
        postings.join(
            staged(shingles.filter("is_shared"), "shared-shingles"), "shingle"
        )
        .withColumns(
            {
                "rest": rank,
                "shared": F.count("*").over(node_window),
                "parity": F.array(*parity),
            }
        )
        .filter(similarity.is_reached(suffix_length, size + suffix_length))
        .withColumn("is_anchor", similarity.is_reached(suffix_length, 2 * size))
        .select(*_ENTRY),
        "entries",
    )


def _filter_active_entries(
    entries: DataFrame, quota: int, similarity: SimilarityConfig
) -> DataFrame:
    """Keep entries that could still match another component's anchor, marking about ``quota`` anchors per shingle as due."""
    shingles = (
        entries.groupBy("shingle", "component")
        .agg(
            F.count("*").alias("entries"),
            F.count_if("is_anchor").alias("anchors"),
            F.min(F.when(F.col("is_anchor"), F.col("size"))).alias("smallest"),
        )
        .groupBy("shingle")
        .agg(
            _spans_components().alias("is_open"),
            F.max_by("component", "entries").alias("largest_component"),
            F.sum("anchors").alias("anchors"),
            F.min("smallest").alias("smallest"),
        )
        .filter(F.col("is_open") & (F.col("anchors") > 0))
    )
    return (
        entries.join(staged(shingles, "open-shingles"), "shingle")
        .filter(similarity.is_reached(F.col("rest"), F.col("size") + F.col("smallest")))
        .select(
            *_ENTRY,
            (
                F.col("is_anchor") & (uniform("node") * F.col("anchors") < float(quota))
            ).alias("is_due"),
            (F.col("component") == F.col("largest_component")).alias("in_largest"),
        )
    )


def _generate_candidate_pairs(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair this pass's anchors with the entries of other components that pass the prefix and bitmap filters."""
    # Anchors in a shingle's largest component join only entries outside it, to avoid generating pairs within it.
    sides = F.array_distinct(F.array(F.lit(False), ~F.col("in_largest")))
    anchors = entries.filter("is_due").select(
        "shingle", F.struct("*").alias("anchor"), F.explode(sides)
    )
    anchors = anchors.toDF("shingle", "anchor", "in_largest")
    anchor = F.col("anchor")
    hamming_distance = sum(
        F.bit_count(F.col("parity")[word].bitwiseXOR(anchor.parity[word]))
        for word in range(PARITY_WORDS)
    )
    max_overlap = F.least(
        "rest",
        anchor.rest,
        F.shiftright(F.col("shared") + anchor.shared - hamming_distance, 1),
    )
    return (
        entries.join(anchors, ["shingle", "in_largest"])
        .filter(
            (F.col("component") != anchor.component) & (F.col("size") >= anchor.size)
        )
        .filter(similarity.is_reached(max_overlap, F.col("size") + anchor.size))
        .select(
            F.greatest("node", anchor.node).alias("node"),
            F.least("node", anchor.node).alias("other"),
        )
        .distinct()
    )
