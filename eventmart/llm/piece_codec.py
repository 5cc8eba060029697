"""SentencePiece encoding using a DataFrame-based lattice, and decoding.

Texts are split into words at boundaries that no piece spans. Each distinct word in the corpus is segmented once:
its substrings are joined to the piece table, grouped and reduced to the best path. The ids are then joined back to
the document blocks that contain the word.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.arrays import to_list_array, lengths_to_offsets
from eventmart.llm.columns import null_to_empty
from eventmart.llm.lattice import find_best_paths, explode_substrings
from eventmart.llm.piece_model import PieceModel
from eventmart.llm.piece_words import WordSplitter
from eventmart.llm.texts import from_bytes, chunk_slices, to_bytes
from eventmart.llm.word_blocks import (
    explode_block_words,
    map_with_word_attributes,
    unpack,
    build_word_blocks,
)
from eventmart.operators.joins import join_lookup
from eventmart.session import shuffle_partitions
from eventmart.sources.scratch import materialize

BLOCK_BYTES = 16 << 20

_IDS_PER_CHUNK = 1 << 18
_WORDS_PER_TASK = 100_000


def encode(
    documents: DataFrame, model: PieceModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, the token ``ids`` and ``round_trip`` (whether they decode to the text) for each input row.

    All valid UTF-8 round-trips. The ids match the SentencePiece library for texts and unbroken runs of any length,
    except that a literal U+2581 is encoded with byte fallback rather than treated as a space.
    Null and empty texts produce no tokens, and control piece strings are treated as ordinary text. Rows with a null
    ``doc_id`` and duplicate rows are encoded normally, other columns are ignored, and empty input returns no rows.
    """
    row = F.struct("doc_id", F.sha1(null_to_empty()).alias("digest"))
    blocks = build_word_blocks(
        documents, WordSplitter(model).split, row, F.lit(False), block_bytes
    ).drop("counts")
    blocks = materialize(blocks, bucket_by="block")
    encoded_words = encode_words(
        explode_block_words(blocks).withColumn("word", F.col("word").cast("string")),
        model,
    )
    encoded_words = materialize(
        encoded_words.withColumn("word", F.col("word").cast("binary"))
    )
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids array<int>, round_trip boolean"
    return map_with_word_attributes(
        blocks,
        encoded_words,
        partial(_encode_and_decode_block, surfaces=model.surfaces),
        schema,
    )


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return the token ``ids`` and row ``count`` for each distinct non-empty ``word``."""
    spark = words.sparkSession
    # The lattice is far larger than its input, so split the words into small partitions first and keep edges local.
    # Sorting the words leaves their edges in the order that grouping requires.
    partitions = max(shuffle_partitions(spark), words.count() // _WORDS_PER_TASK)
    counts = (
        words.select("word")
        .repartition(partitions, "word")
        .groupBy("word")
        .count()
        .sortWithinPartitions("word")
    )
    pieces = explode_substrings(counts, max(map(len, model.pieces)))
    edges = join_lookup(
        pieces, spark.createDataFrame(model.table), "piece", model.table.num_rows
    )
    start = F.col("start")
    cost = F.coalesce("cost", F.lit(model.fallback_cost))
    edges = edges.filter(F.isnotnull("id") | (F.col("end") == start + 1))
    # Label an out-of-vocabulary character with its negated position; byte fallback is applied once the path is known.
    edges = edges.withColumns({"cost": cost, "label": F.coalesce("id", -start - 1)})

    def label_to_ids(label: Column) -> Column:
        hex_bytes = F.regexp_extract_all(
            F.hex(F.substr("word", -label, F.lit(1))), F.lit(".."), 0
        )
        byte_ids = F.transform(
            hex_bytes,
            lambda byte: F.conv(byte, 16, 10).cast("int") + model.first_byte_id,
        )
        return F.when(label >= 0, F.array(label)).otherwise(byte_ids)

    paths = find_best_paths(edges, model.path_cost, counts.columns)
    return paths.select(
        "word", "count", F.flatten(F.transform("labels", label_to_ids)).alias("ids")
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text.

    A null array decodes to an empty string. Control, null and out-of-vocabulary ids are skipped, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    surfaces = model.surfaces

    @F.arrow_udf("string")
    def decoded(batch: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
        texts = (
            text
            for chunk in chunk_slices(lengths, _IDS_PER_CHUNK)
            for text in _decode_ids(batch[chunk], surfaces)
        )
        return pa.array(texts, pa.string())

    return decoded(ids)


def _decode_ids(id_lists: pa.ListArray, surfaces: pa.Array) -> list[str]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    data, offsets = to_bytes(
        surfaces.take(pa.array(ids, mask=(ids < 0) | (ids >= len(surfaces))))
    )
    raw_texts = from_bytes(data, offsets[lengths_to_offsets(lengths)]).to_pylist()
    return [text.removeprefix(b" ").decode(errors="replace") for text in raw_texts]


def _encode_and_decode_block(
    block: pa.Table, words: pa.Table, surfaces: pa.Array
) -> pa.Table:
    """Map the words in a block's documents to token ids, and check the round trip while they are in memory."""
    rows = block["rows"][0].values
    ids_by_word = words["ids"].combine_chunks()
    (lengths,), (codes,) = unpack(block["lengths"][0]), unpack(block["codes"][0])
    offsets, batches = lengths_to_offsets(lengths), []
    for chunk in chunk_slices(lengths, _IDS_PER_CHUNK):
        encoded = ids_by_word.take(codes[offsets[chunk.start] : offsets[chunk.stop]])
        ids = to_list_array(
            encoded.values,
            np.diff(encoded.offsets.to_numpy()[lengths_to_offsets(lengths[chunk])]),
        )
        digests = pa.array(
            [
                hashlib.sha1(text.encode()).hexdigest()
                for text in _decode_ids(ids, surfaces)
            ]
        )
        round_trip = pc.equal(digests, rows[chunk].field("digest"))
        batches.append(
            pa.record_batch(
                {
                    "doc_id": rows[chunk].field("doc_id"),
                    "ids": ids,
                    "round_trip": round_trip,
                }
            )
        )
    return pa.Table.from_batches(batches)
