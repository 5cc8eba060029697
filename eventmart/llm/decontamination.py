"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards, builds an FM-index per shard and searches it for the benchmark's word
n-grams, so the corpus is never shuffled. The benchmark is split by total size into bounded blocks, which are
broadcast one at a time; each additional block costs another pass over the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from eventmart.llm.columns import total_span_length, complement_spans
from eventmart.llm.fm_index import FmIndex
from eventmart.llm.sharing import broadcast
from eventmart.llm.texts import Words, WordScan, text_chunk_slices
from eventmart.sources.scratch import Workspace

SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SPANS_SCHEMA = (
    "array<struct<start: long, end: long, first_word: long, end_word: long>>"
)

# The index reserves 0 for "no symbol" and 1 as a document separator, so matches cannot span documents.
_BETWEEN_TEXTS, _FIRST_WORD = 1, 2


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 13,
    threshold_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the words in each ``text`` that are covered by a benchmark n-gram of ``ngram_size`` words.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Shorter items are matched whole, and items without words
    are ignored. ASCII letters are lowercased on both sides. Adds ``n_words``, ``n_hit``, the merged ``spans`` as code
    point and word offsets, the sorted distinct ``item_ids`` as strings, and ``contaminated``, which is true when at
    least one word and at least ``threshold_percent`` percent of all words match.

    A null text has no words. Items with a null id still match but are omitted from ``item_ids``, and duplicate items
    have no effect. The five output columns are overwritten if they exist; other columns, and null or duplicate rows,
    pass through.
    """
    items_df = benchmark_df.select(F.col("item_id").cast("string"), "text")
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()[0]
        or 0
    )
    n_blocks = total_bytes // block_bytes + 1
    df = docs_df.withColumns(
        {
            "spans": F.array().cast(_SPANS_SCHEMA),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    workspace, checkpoint_df = Workspace(), None
    for block in range(n_blocks):
        if block:
            df = checkpoint_df = (
                workspace.keep(df)
                if checkpoint_df is None
                else workspace.replace(checkpoint_df, df)
            )
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
        ).distinct()
        ngrams_bc = broadcast(
            docs_df.sparkSession, _Windows.of(block_df.toArrow(), ngram_size)
        )
        df = _add_block_matches(df, ngrams_bc, shard_bytes)
    n_hit = F.col("n_hit")
    df = df.withColumn(
        "n_hit", total_span_length(F.col("spans"), "first_word", "end_word")
    )
    return df.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= threshold_percent * F.col("n_words")),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    annotated_df = find_contamination(
        docs_df.select(F.struct("*").alias("document"), "text"), benchmark_df, **options
    )
    return annotated_df.filter(~F.col("contaminated")).select("document.*")


def remove_contaminated_spans(annotated_df: DataFrame) -> DataFrame:
    """Remove the ``spans`` found by :func:`find_contamination` from each ``text``. A null text stays null."""
    gaps = complement_spans(F.col("spans"), F.length("text"))
    clean_parts = F.transform(
        gaps, lambda gap: F.substr("text", gap.start + 1, gap.end - gap.start)
    )
    return annotated_df.withColumn(
        "text", F.when(F.isnotnull("text"), F.array_join(clean_parts, ""))
    )


@dataclass(frozen=True)
class _Windows:
    """The word n-grams of a block of benchmark items.

    For each n-gram, ``item`` is its item index, ``ends`` its exclusive end offset and ``lengths`` its word count.
    """

    item_ids: pa.Array
    words: Words
    item: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> "_Windows":
        words = WordScan(items["text"].combine_chunks(), _SEPARATORS).words()
        lengths = np.minimum(words.lengths, ngram_size)
        counts = np.where(lengths > 0, words.lengths - lengths + 1, 0)
        ends = concat_ranges(lengths_to_offsets(words.lengths)[:-1] + lengths, counts)
        return cls(
            items["item_id"].combine_chunks(),
            words,
            owners(counts),
            ends,
            np.repeat(lengths, counts),
        )


def _add_block_matches(
    df: DataFrame, ngrams_bc: Broadcast, shard_bytes: int
) -> DataFrame:
    """Merge one benchmark block's matches into the existing ``spans`` and ``item_ids`` columns."""

    @F.arrow_udf(f"n_words long, spans {_SPANS_SCHEMA}, item_ids array<string>")
    def search(texts: pa.Array, spans: pa.Array) -> pa.Array:
        shards = text_chunk_slices(texts, shard_bytes)
        return pa.concat_arrays(
            [
                _search_shard(texts[shard], spans[shard], ngrams_bc.value)
                for shard in shards
            ]
        )

    matches = search("text", "spans")
    item_ids = F.sort_array(
        F.array_compact(F.array_union("item_ids", matches.item_ids))
    )
    return df.withColumns(
        {"n_words": matches.n_words, "spans": matches.spans, "item_ids": item_ids}
    )


def _search_shard(
    texts: pa.Array, prev_spans: pa.ListArray, ngrams: _Windows
) -> pa.StructArray:
    scan = WordScan(texts, _SEPARATORS)
    words = scan.words()
    offsets = lengths_to_offsets(words.lengths)
    index = FmIndex(np.insert(words.codes + _FIRST_WORD, offsets[1:], _BETWEEN_TEXTS))
    symbols = (
        pc.index_in(ngrams.words.vocabulary, words.vocabulary)
        .fill_null(-_FIRST_WORD)
        .to_numpy()
        + _FIRST_WORD
    )
    first_row, counts = index.search(
        symbols[ngrams.words.codes], ngrams.ends, ngrams.lengths
    )

    # Deduplicate n-grams shared by several items so that each is located only once.
    has_match = counts > 0
    distinct, inverse = np.unique(
        np.stack([first_row, counts, ngrams.lengths])[:, has_match],
        axis=1,
        return_inverse=True,
    )
    first_row, counts, lengths = distinct
    positions = index.locate(concat_ranges(first_row, counts))
    doc_idx = np.searchsorted(offsets + np.arange(len(offsets)), positions, "right") - 1
    first_word = positions - doc_idx

    flat_spans = prev_spans.flatten()
    base = np.repeat(offsets[:-1], prev_spans.value_lengths().to_numpy())
    starts = np.concatenate(
        [first_word, base + flat_spans.field("first_word").to_numpy()]
    )
    ends = np.concatenate(
        [
            first_word + np.repeat(lengths, counts),
            base + flat_spans.field("end_word").to_numpy(),
        ]
    )

    hits = _distinct(pa.table({"text": doc_idx, "phrase": owners(counts)}))
    item_hits = hits.join(
        pa.table({"phrase": inverse.ravel(), "item": ngrams.item[has_match]}),
        "phrase",
        use_threads=False,
    )
    item_hits = _distinct(item_hits.drop_columns("phrase")).sort_by("text")
    item_ids = ngrams.item_ids.take(item_hits["item"].to_numpy())
    return to_struct_array(
        n_words=words.lengths,
        spans=_merge_spans(scan, offsets, starts, ends),
        item_ids=to_list_array(
            item_ids, np.bincount(item_hits["text"].to_numpy(), minlength=len(texts))
        ),
    )


def _distinct(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _merge_spans(
    scan: WordScan, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge the shard's overlapping or adjacent word ranges into a list of spans per document."""
    starts, ends = np.sort(starts), np.sort(ends)
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx = doc_idx[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    start, end = scan.code_points(doc_idx, starts, ends - 1)
    spans = to_struct_array(
        start=start,
        end=end,
        first_word=starts - offsets[doc_idx],
        end_word=ends - offsets[doc_idx],
    )
    return to_list_array(spans, np.bincount(doc_idx, minlength=len(offsets) - 1))
