"""Join word attributes to documents without shuffling one row per word occurrence.

Documents are grouped into blocks, each with its own vocabulary and its texts encoded as compressed indices
into it. Blocks are bucketed and are not shuffled again. Only their vocabularies go through joins and
aggregations, where even the most frequent word has just one row per block.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.arrays import to_list_array, lengths_to_offsets, factorize_rows
from eventmart.llm.sharing import broadcast
from eventmart.llm.texts import Words, text_chunk_slices

# Broadcast limits for word attributes: the maximum number of words and the maximum bytes per word.
COMMON_WORDS, COMMON_WORD_BYTES = 1 << 21, 16

_CHUNK_BYTES = 2 << 20


def pack(*columns: np.ndarray) -> bytes:
    """Compress equal-length columns of non-negative integers, one byte plane at a time."""
    width = (
        max(int(column.max(initial=1)) for column in columns).bit_length() + 7
    ) // 8
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [bytes([len(columns), width])]
    for column in columns:
        for byte in range(width):
            parts.append(
                stream.compress((column >> 8 * byte).astype(np.uint8).tobytes())
            )
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack(packed: pa.Scalar) -> np.ndarray:
    """Decompress the output of :func:`pack` into a matrix with one row per original column."""
    data = packed.as_py()
    decompressed = zstandard.ZstdDecompressor().decompressobj().decompress(data[2:])
    planes = np.frombuffer(decompressed, np.uint8).reshape(data[0], data[1], -1)
    columns = planes[:, -1].astype(np.int64)
    for byte in reversed(range(data[1] - 1)):
        columns <<= 8
        columns |= planes[:, byte]
    return columns


def build_word_blocks(
    documents: DataFrame,
    tokenize: Callable[[pa.Array], Words],
    payload: Column,
    count_filter: Column,
    block_bytes: int,
) -> DataFrame:
    """Group whole texts into blocks of about ``block_bytes``. Blocks are nondeterministic until materialized.

    A ``block`` has the ``payload`` of each of its ``rows``, their packed word ``lengths`` and ``codes``, its
    distinct ``words``, and the ``counts`` of those words in the rows where ``count_filter`` is true.
    """
    rows = documents.select(
        payload.alias("rows"), count_filter.eqNullSafe(True).alias("counted"), "text"
    )

    def generate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for row_slice in text_chunk_slices(
                batch["text"], min(block_bytes, _CHUNK_BYTES)
            ):
                chunk = batch[row_slice]
                # Copy the rows, because a slice would keep the whole batch of texts in memory.
                buffer.append(
                    (
                        pa.concat_batches([chunk.drop_columns("text")]),
                        tokenize(chunk["text"]),
                    )
                )
                buffered_bytes += chunk.nbytes
                if buffered_bytes >= block_bytes:
                    yield _build_block(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield _build_block(buffer)

    payload_type = rows.schema["rows"].dataType.simpleString()
    schema = f"rows array<{payload_type}>, lengths binary, codes binary, words array<binary>, counts array<long>"
    return rows.mapInArrow(generate_blocks, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def explode_block_words(blocks: DataFrame) -> DataFrame:
    """Return one row per ``block`` and ``word``, with the word's index in the block vocabulary as ``slot``."""
    return blocks.select("block", F.posexplode("words").alias("slot", "word"))


def map_with_word_attributes(
    blocks: DataFrame,
    attributes: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each single-row block and its word ``attributes``, in vocabulary order and null if missing.

    ``attributes`` must be materialized and have one row per ``word``, with its frequency in ``count``. Words above
    a frequency threshold, which bounds their number, are broadcast. The long tail is joined.
    """
    total = attributes.agg(F.sum("count")).first()[0] or 0
    is_common = (F.col("count") > max(1, total // COMMON_WORDS)) & (
        F.length("word") <= COMMON_WORD_BYTES
    )
    common = broadcast(
        blocks.sparkSession, attributes.filter(is_common).toArrow().combine_chunks()
    )
    rare = explode_block_words(blocks).join(
        F.broadcast(attributes.filter(is_common).select("word")), "word", "anti"
    )

    def merge_and_apply(block: pa.Table, rare_attributes: pa.Table) -> pa.Table:
        # Build the hash table on the block vocabulary, which is the smaller side.
        slots = pc.index_in(common.value["word"], block["words"][0].values)
        indices = np.full(len(block["words"][0]), -1)
        indices[slots.drop_null().to_numpy()] = np.flatnonzero(
            slots.is_valid().to_numpy()
        )
        indices[rare_attributes["slot"].to_numpy()] = common.value.num_rows + np.arange(
            rare_attributes.num_rows
        )
        lookup = common.value.drop_columns("word")
        lookup = pa.concat_tables(
            [lookup, rare_attributes.select(lookup.column_names).cast(lookup.schema)]
        )
        return func(
            block.drop_columns("words"),
            lookup.take(pa.array(indices, mask=indices < 0)),
        )

    return map_blocks(
        blocks,
        rare.join(attributes.filter(~is_common), "word").drop("word"),
        merge_and_apply,
        schema,
    )


def map_blocks(
    blocks: DataFrame,
    attributes: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by ``block`` and apply ``func`` to each single-row block and its ``attributes``, sorted by ``slot``."""

    def sort_and_apply(block: pa.Table, block_attributes: pa.Table) -> pa.Table:
        return func(block, block_attributes.sort_by("slot"))

    # Both sides share lineage, so rename one key to avoid an ambiguous column reference.
    attributes = attributes.withColumnRenamed("block", "asker")
    return (
        blocks.groupBy("block")
        .cogroup(attributes.groupBy("asker"))
        .applyInArrow(sort_and_apply, schema)
    )


def _build_block(chunks: list[tuple[pa.RecordBatch, Words]]) -> pa.RecordBatch:
    rows = pa.concat_batches([batch for batch, _ in chunks])
    chunk_words = [words for _, words in chunks]
    merged = pa.concat_arrays(
        [words.vocabulary for words in chunk_words]
    ).dictionary_encode()
    offsets = lengths_to_offsets([len(words.vocabulary) for words in chunk_words])[:-1]
    indices = merged.indices.to_numpy()
    codes = np.concatenate(
        [
            indices[offset:][words.codes]
            for offset, words in zip(offsets, chunk_words, strict=True)
        ]
    )
    lengths = np.concatenate([words.lengths for words in chunk_words])
    is_counted = np.repeat(rows["counted"].to_numpy(zero_copy_only=False), lengths)

    # Assign the smallest codes to the most frequent words to improve compression.
    frequencies = np.bincount(codes)
    by_frequency, new_codes = factorize_rows(
        [frequencies.max(initial=0) - frequencies, np.arange(len(frequencies))]
    )
    recoded = new_codes.astype(np.int32)[codes]
    counts = np.bincount(recoded[is_counted], minlength=len(by_frequency))
    return pa.record_batch(
        {
            "rows": to_list_array(rows["rows"], [len(rows)]),
            "lengths": [pack(lengths)],
            "codes": [pack(recoded)],
            "words": to_list_array(
                merged.dictionary.take(by_frequency).cast(pa.binary()), [len(counts)]
            ),
            "counts": to_list_array(counts, [len(counts)]),
        }
    )
