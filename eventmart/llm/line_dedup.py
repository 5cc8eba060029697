"""Corpus-wide passage deduplication using sliding windows of lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.columns import (
    total_span_length,
    complement_spans,
    null_to_empty,
    span,
)
from eventmart.operators.joins import join_salted
from eventmart.sources.scratch import materialize, materialized


def remove_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove every line in a window of ``window_size`` consecutive lines that duplicates an earlier window.

    Lines are split on line feeds and compared exactly, using a 128-bit hash of each window. Occurrences are ordered
    by ``doc_id`` (nulls last) and then by position, so duplicates within a document are also removed.
    Whitespace-only windows never count as duplicates.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and the merged
    spans of line numbers that were ``removed``. Null and empty texts have no lines and are left unchanged, as are
    texts shorter than a window. Duplicate rows are treated as one document and get the same result. Other columns
    are ignored, and empty input gives empty output.
    """
    lines = F.when(null_to_empty() != "", F.split("text", "\n")).otherwise(F.array())
    document_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    texts = documents.select(document_key.alias("document"), "text")
    with materialized(
        _hash_line_windows(texts.select("document", lines.alias("lines")), window_size)
    ) as windows:
        duplicates = materialize(_find_duplicate_windows(windows))

    removed_spans = _merge_window_spans(F.coalesce("starts", F.array()), window_size)
    # The duplicates grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    marked = texts.join(duplicates.hint("shuffle_hash"), "document", "left")
    marked = marked.withColumns({"lines": lines, "removed": removed_spans})
    remaining = F.transform(
        complement_spans(F.col("removed"), F.size("lines")),
        lambda gap: F.slice("lines", gap.start + 1, gap.end - gap.start),
    )
    return marked.select(
        "document.doc_id",
        F.when(F.isnotnull("text"), F.array_join(F.flatten(remaining), "\n")).alias(
            "text"
        ),
        F.size("lines").cast("long").alias("n_lines"),
        total_span_length(F.col("removed")).alias("n_removed"),
        "removed",
    )


def _hash_line_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the ``document``, ``start`` line and ``digest`` of every non-blank window."""

    def hash_window(start: Column) -> Column:
        passage = F.slice("lines", start, window_size)
        return F.when(
            F.exists(passage, lambda line: line.rlike(r"\S")),
            F.unhex(F.md5(F.array_join(passage, "\n"))),
        )

    num_windows = F.size("lines") - window_size + 1
    digests = F.when(
        num_windows > 0, F.transform(F.sequence(F.lit(1), num_windows), hash_window)
    )
    return texts.select(
        "document", F.posexplode(digests).alias("start", "digest")
    ).dropna(subset="digest")


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return the sorted ``starts`` of duplicate windows for each ``document``, excluding first occurrences."""
    position = F.struct("document", "start")
    digest_stats = windows.groupBy("digest").agg(
        F.min(position).alias("first"), F.count("*").alias("occurrences")
    )
    repeated = join_salted(
        windows,
        digest_stats.filter(F.col("occurrences") > 1),
        ["digest"],
        ["document", "start"],
    )
    duplicates = repeated.filter(position > F.col("first"))
    return duplicates.groupBy("document").agg(
        F.sort_array(F.collect_set("start")).alias("starts")
    )


def _merge_window_spans(starts: Column, window_size: int) -> Column:
    """Convert sorted window ``starts`` to spans, merging overlapping or adjacent windows."""

    def has_gap(prev_start: Column, next_start: Column) -> Column:
        return F.coalesce(next_start - prev_start > window_size, F.lit(True))

    first_starts = F.filter(
        starts, lambda start, i: has_gap(F.get(starts, i - 1), start)
    )
    last_starts = F.filter(
        starts, lambda start, i: has_gap(start, F.get(starts, i + 1))
    )
    return F.zip_with(
        first_starts, last_starts, lambda first, last: span(first, last + window_size)
    )
