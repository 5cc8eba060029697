"""Skew-aware exact deduplication that avoids shuffling the most frequently duplicated texts.

A Misra-Gries summary finds candidate heavy-hitter digests, and an exact count of only those candidates confirms
them. The record to keep for each heavy hitter is broadcast, so its rows are resolved without a shuffle. All other
rows are shuffled by digest, and none of their groups exceeds ``1 / num_counters`` of the corpus.

Texts are compared by SHA-256 digest, with null treated as empty. Among duplicates, the row with the largest
``doc_id`` is kept. Null ids have the lowest priority, and exactly one row is kept in a tie.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.columns import null_to_empty
from eventmart.sources.scratch import materialize, materialized

HEAVY_HITTER_COUNTERS = 4096


def mark_exact_duplicates(
    documents: DataFrame, num_counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Duplicate rows each count towards ``group_size``. Other columns are ignored, and empty input gives empty output.
    """
    digests = materialize(_compute_digests(documents))
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, num_counters))
    digest_window = Window.partitionBy("digest")
    non_skewed = digests.join(heavy_hitters, "digest", "anti").withColumns(
        {
            "winner": F.max("claim").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return non_skewed.unionByName(digests.join(heavy_hitters, "digest")).select(
        "claim.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("claim.row") == F.col("winner.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, num_counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Deduplicate documents by text, preserving all input columns regardless of their names."""
    with materialized(_compute_digests(documents)) as digests:
        heavy_hitters = find_heavy_hitters(digests, num_counters).withColumnRenamed(
            "digest", "heavy_digest"
        )
    hashed = documents.select(F.struct("*").alias("document"), "doc_id", _digest())
    is_duplicate = (F.col("digest") == F.col("heavy_digest")) & ~F.col(
        "doc_id"
    ).eqNullSafe(F.col("winner.doc_id"))
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id"))
    )
    ranked = hashed.join(F.broadcast(heavy_hitters), is_duplicate, "anti").withColumn(
        "place", row_number
    )
    return ranked.filter(F.col("place") == 1).select("document.*")


def find_heavy_hitters(digests: DataFrame, num_counters: int) -> DataFrame:
    """Return the ``winner`` and ``group_size`` of duplicated digests in more than ``1 / num_counters`` of the rows.

    The result has fewer than ``num_counters`` rows.
    """
    # freqItems is Spark's mergeable Misra-Gries summary. A single task merges them, so build only one per core.
    num_cores = digests.sparkSession.sparkContext.defaultParallelism
    summary = digests.coalesce(num_cores).freqItems(["digest"], 1 / num_counters)
    candidates = summary.select(F.explode("digest_freqItems").alias("digest"))
    groups = (
        digests.join(F.broadcast(candidates), "digest", "semi")
        .groupBy("digest")
        .agg(F.max("claim").alias("winner"), F.count("*").alias("group_size"))
    )
    return materialize(
        groups.filter(F.col("group_size") > max(1, digests.count() // num_counters))
    )


def _digest() -> Column:
    return F.sha2(null_to_empty(), 256).alias("digest")


def _compute_digests(documents: DataFrame) -> DataFrame:
    """Compute each row's digest and ranking key (``claim``). Row ids break ties and are stable once materialized."""
    return documents.select(
        _digest(),
        F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("claim"),
    )
