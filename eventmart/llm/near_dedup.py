"""Near-duplicate clustering by the weighted Jaccard similarity of word shingles.

Documents with identical shingle multisets collapse into one node, and clusters are the connected components of the
pairs whose exact similarity meets the threshold. All-pairs comparison within a bucket is avoided in three stages:

1. LSH: nodes whose BagMinHash signatures match in a band share a bucket. Each member is compared with one pivot, the
   most likely original, which resolves most buckets in a single pass, even with a million copies of a page.
2. Prefix filtering: nodes in buckets that still span several clusters are rebucketed by their rarest shingles, one of
   which similar nodes must share (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). This
   separates pages with common boilerplate, and clusters from nodes just below the threshold, without losing an edge.
3. In the remaining buckets, members outside the leading cluster are used as pivots, a bounded number per pass.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.arrays import to_list_array, to_struct_array
from eventmart.llm.bag_minhash import Bags, band_keys
from eventmart.llm.texts import text_chunk_slices
from eventmart.operators.graphs import connected_components
from eventmart.operators.joins import join_salted
from eventmart.sources.scratch import Workspace, materialize, materialized

_PORTION_BYTES = 1 << 20

# Maximum pivots per bucket in each pass. For limits up to 1,000, Spark applies a per-task top-k before the shuffle.
PIVOTS_PER_PASS = 256

_PIVOT = ("turn", "node", "size", "shareable", "component")


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. The default bands miss 1 in 14,000 pairs with a similarity of exactly 0.8."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    rows_per_band: int = 5


DEFAULT_SIMILARITY = SimilarityConfig()


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return one row per ``doc_id`` with its cluster's minimum id, ``class_id``, and ``kept``, true if the two match.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle matches only the same
    words; null and empty texts match each other. Duplicate rows count as one document, and an id with several texts
    gets their minimum ``class_id``. Null ids are dropped, other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    with Workspace() as scratch:
        sketches = scratch.keep(
            texts.select("doc_id", _sketch(config).alias("sketch")).select(
                "doc_id", "sketch.*"
            )
        )
        first = F.min(F.struct(F.col("doc_id").alias("node"), "size", "buckets"))
        nodes = scratch.keep(
            sketches.groupBy("digest")
            .agg(first.alias("first"))
            .select("digest", "first.*")
        )
        components = _find_similarity_components(nodes, texts, config, scratch)
        clusters = nodes.join(components, "node", "left").select(
            "digest", F.coalesce("component", "node").alias("id")
        )
        members = join_salted(
            sketches.select("doc_id", "digest"), clusters, ["digest"], ["doc_id"]
        )
        result = members.groupBy("doc_id").agg(F.min("id").alias("class_id"))
        return materialize(
            result.withColumn("kept", F.col("doc_id") == F.col("class_id"))
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the unchanged rows of each cluster's representative document, plus any rows with a null id."""
    duplicates = cluster_near_duplicates(documents, config).filter(~F.col("kept"))
    rows = documents.select(F.struct("*").alias("document"), "doc_id")
    return rows.join(duplicates.hint("shuffle_hash"), "doc_id", "anti").select(
        "document.*"
    )


def _sketch(config: SimilarityConfig) -> Column:
    def sketch_chunk(texts: pa.Array) -> pa.StructArray:
        bags = Bags.of(texts, config.shingle_words)
        keys = band_keys(
            bags.signatures(config.bands * config.rows_per_band), config.bands
        )
        high, low = bags.digests().view(np.int64)
        buckets = to_list_array(
            keys.view(np.int64).ravel(), np.full(len(texts), config.bands)
        )
        return to_struct_array(
            digest=to_struct_array(high=high, low=low), size=bags.sizes, buckets=buckets
        )

    @F.arrow_udf("digest struct<high: long, low: long>, size long, buckets array<long>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        chunks = text_chunk_slices(texts, _PORTION_BYTES, row_cost=1024)
        return pa.concat_arrays([sketch_chunk(texts[chunk]) for chunk in chunks])

    return sketch_udf("text")


def _shingle_multiset(config: SimilarityConfig) -> Column:
    @F.arrow_udf("array<long>")
    def shingle_udf(texts: pa.Array) -> pa.Array:
        batches = (
            Bags.of(texts[chunk], config.shingle_words)
            for chunk in text_chunk_slices(texts, _PORTION_BYTES)
        )
        return pa.concat_arrays(
            [to_list_array(bags.items().view(np.int64), bags.sizes) for bags in batches]
        )

    return shingle_udf("text")


def _find_similarity_components(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig, scratch: Workspace
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to a node with a smaller id.

    A *member* is a node in a ``bucket``. ``shareable`` is an upper bound on its overlap with any match that this
    bucket is responsible for finding.
    """
    threshold, members = config.threshold, scratch.keep(_build_lsh_buckets(nodes))
    candidates = texts.toDF("node", "text").join(
        members.select("node").hint("shuffle_hash"), "node", "semi"
    )
    bags = scratch.keep(
        candidates.distinct().select("node", _shingle_multiset(config).alias("bag"))
    )

    def merge_components(
        components: DataFrame, members: DataFrame, pivots: DataFrame
    ) -> DataFrame:
        with materialized(
            _generate_candidate_pairs(members, pivots, threshold)
        ) as pairs:
            if pairs.isEmpty():
                return components
            return connected_components(
                components.union(_verify_pairs(pairs, bags, threshold)).toDF("a", "b")
            )

    pivots = scratch.keep(
        members.groupBy("bucket")
        .agg(F.min(F.struct(*_PIVOT)).alias("p"))
        .select("bucket", "p.*")
    )
    components = merge_components(
        members.select("node", "component").limit(0), members, pivots
    )

    unresolved = _find_linkable_members(
        scratch.keep(_get_pending_members(members, pivots, components)), threshold
    )
    bags = scratch.replace(
        bags,
        bags.join(
            unresolved.select("node", "turn", "size", "component").distinct(), "node"
        ),
    )
    members = scratch.keep(_build_prefix_filter_buckets(bags, threshold))
    while not (
        members := scratch.replace(members, _find_linkable_members(members, threshold))
    ).isEmpty():
        pivot_candidates = members.filter(~F.col("leads"))
        pivots = scratch.replace(
            pivots, _take_top_members(pivot_candidates, PIVOTS_PER_PASS)
        )
        components = merge_components(components, members, pivots)
        if pivots.count() == pivot_candidates.count():
            break
        members = scratch.replace(
            members, _get_pending_members(members, pivots, components)
        )
    return components


def _build_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node LSH buckets. Nodes with the most collisions rank first, as likely originals."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter(F.col("count") > 1)
    priority = F.struct(-F.sum("count").over(Window.partitionBy("node")), "node")
    initial_state = {
        "turn": priority,
        "component": F.col("node"),
        "shareable": F.col("size"),
        "leads": F.lit(False),
    }
    return (
        join_salted(members, shared_buckets, ["bucket"], ["node"])
        .withColumns(initial_state)
        .drop("count")
    )


def _build_prefix_filter_buckets(bags: DataFrame, threshold: float) -> DataFrame:
    """Bucket each node by its rarest shingles. Each pair is covered by the bucket of its rarest shared shingle.

    The overlap bound ``shareable`` therefore excludes shingles unique to one cluster or rarer than the bucket's own.
    """
    shingles = bags.withColumn("bucket", F.explode("bag")).drop("bag")
    doc_freqs = shingles.groupBy("bucket").agg(
        F.count("*").alias("holders"), _has_multiple_components().alias("is_mixed")
    )
    frequency_rank = F.dense_rank().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "bucket")
    )
    members = join_salted(shingles, doc_freqs.filter("is_mixed"), ["bucket"], ["node"])
    members = members.withColumn("shareable", F.least(frequency_rank, "size")).select(
        "bucket", *_PIVOT
    )
    return members.filter(F.col("shareable") / F.col("size") >= threshold)


def _get_pending_members(
    members: DataFrame, pivots: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members not yet used as pivots, with their current components."""
    pending = members.drop("component", "leads").join(components, "node", "left")
    pending = pending.withColumn("component", F.coalesce("component", "node"))
    return pending.join(pivots.select("bucket", "node"), ["bucket", "node"], "anti")


def _can_reach_threshold(
    threshold: float, overlap: Column, other_size: Column
) -> Column:
    return overlap / (F.col("size") + other_size - overlap) >= threshold


def _find_linkable_members(members: DataFrame, threshold: float) -> DataFrame:
    """Return members of multi-component buckets that can still match. ``leads`` flags the top-ranked component."""
    leader = F.min(F.struct("turn", "component")).component.alias("leader")
    buckets = members.groupBy("bucket").agg(
        leader,
        F.min("size").alias("least"),
        _has_multiple_components().alias("is_mixed"),
    )
    best_case_size = F.greatest("least", "shareable")
    linkable = join_salted(members, buckets.filter("is_mixed"), ["bucket"], ["node"])
    linkable = linkable.filter(
        _can_reach_threshold(threshold, F.col("shareable"), best_case_size)
    )
    return linkable.select(
        *members.columns, (F.col("component") == F.col("leader")).alias("leads")
    )


def _has_multiple_components() -> Column:
    return F.min("component") != F.max("component")


def _take_top_members(members: DataFrame, limit: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("turn"))
    return members.withColumn("place", rank).filter(F.col("place") <= limit)


def _generate_candidate_pairs(
    members: DataFrame, pivots: DataFrame, threshold: float
) -> DataFrame:
    """Return distinct candidate pairs of a ``node`` and a same-bucket pivot, ``other``, from another component."""

    def is_candidate(pivot: Column) -> Column:
        may_be_similar = _can_reach_threshold(
            threshold, F.least(pivot.shareable, "shareable"), pivot["size"]
        )
        pivot_has_priority = F.col("leads") | (pivot.turn < F.col("turn"))
        return (
            (pivot.component != F.col("component"))
            & may_be_similar
            & pivot_has_priority
        )

    pivot_list = F.collect_list(F.struct(*_PIVOT)).alias("pivots")
    joined = join_salted(
        members, pivots.groupBy("bucket").agg(pivot_list), ["bucket"], ["node"]
    )
    return joined.select(
        "node", F.explode(F.filter("pivots", is_candidate).node).alias("other")
    ).distinct()


def _verify_pairs(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs whose exact weighted Jaccard similarity meets the threshold."""
    bags = bags.select("node", "bag")
    joined = join_salted(
        pairs, bags.toDF("other", "other_bag"), ["other"], ["node"]
    ).join(bags, "node")
    union = F.size(F.array_union("bag", "other_bag"))
    return joined.filter(
        (F.size("bag") + F.size("other_bag") - union) / union >= threshold
    ).select("node", "other")
