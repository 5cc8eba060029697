"""An unpruned n-gram language model with interpolated absolute discounting.

The model grows with the corpus, so it is sharded into Elias-Fano tries in the shared folder. During training, each
block of documents sends every shard one compressed message with its distinct n-grams (trie paths). During scoring,
it sends the same kind of message and receives the quantized probabilities.

Texts are split on ASCII whitespace, with A-Z lowercased and one end-of-text token per text. Null texts are treated
as empty. Null ids and duplicate rows are counted and scored like any other, other columns are ignored, and empty
input gives empty output. Without training rows, every token is unknown and every score is 0.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from eventmart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    count_distinct_rows,
    factorize_rows,
    owners,
    concat_ranges,
    run_start_mask,
)
from eventmart.llm.ngram_trie import (
    PROBABILITIES,
    Crown,
    TrieShard,
    default_lookup_results,
    write_trie,
)
from eventmart.llm.sharing import broadcast
from eventmart.llm.texts import Words, WordScan, text_chunk_slices
from eventmart.llm.word_blocks import (
    map_blocks,
    map_with_word_attributes,
    pack,
    unpack,
    build_word_blocks,
)
from eventmart.session import shuffle_partitions
from eventmart.sources.scratch import (
    Workspace,
    materialize,
    materialized,
    create_scratch_folder,
)

BLOCK_BYTES = 6 << 20
SHARD_TOKENS = 1 << 20

# Approximate cap on the contexts of each length in the crown (the trie of hot contexts), since it is broadcast.
MAX_HOT_CONTEXTS = 1 << 20

_UNKNOWN_TOKEN_ID = 0
_TOKEN_ID_BUCKETS = 256
_BYTES_PER_LOOKUP = 2 << 20
_SAMPLES_PER_HOT_CONTEXT = 32


@dataclass(frozen=True)
class Vocabulary:
    """The ``token`` id and ``count`` of each training ``word``, with the vocabulary size and total token count."""

    words: DataFrame
    size: int
    tokens: int


@dataclass(frozen=True)
class Corpus:
    """Materialized blocks of tokenized documents and the vocabulary used to encode them."""

    blocks: DataFrame
    vocabulary: Vocabulary


@dataclass(frozen=True)
class NgramModel:
    order: int
    shards: int
    folder: str
    crown: Broadcast

    def trie_uri(self, shard: int) -> str:
        return f"{self.folder}/{shard}.trie"


def tokenize(
    documents: DataFrame,
    is_training: Column,
    vocabulary: Vocabulary | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> Corpus:
    """Encode all documents as token ids using ``vocabulary``, which is learned from the training rows if omitted."""
    row = F.struct("doc_id", is_training.eqNullSafe(True).alias("is_training"))

    def add_lexicon(block: pa.Table, words: pa.Table) -> pa.Table:
        lexicon = pack(
            words["token"].fill_null(_UNKNOWN_TOKEN_ID).to_numpy(),
            words["count"].fill_null(0).to_numpy(),
        )
        return block.append_column("lexicon", [[lexicon]])

    with Workspace() as workspace:
        blocks = workspace.keep(
            build_word_blocks(documents, _split_words, row, is_training, block_bytes),
            bucket_by="block",
        )
        vocabulary = vocabulary or _learn_vocabulary(blocks)
        schema = f"{blocks.drop('words', 'counts').schema.toDDL()}, lexicon binary"
        tokenized = map_with_word_attributes(
            blocks.drop("counts"), vocabulary.words, add_lexicon, schema
        )
        return Corpus(materialize(tokenized, bucket_by="block"), vocabulary)


def train(
    corpus: Corpus,
    order: int = 3,
    discount: float = 0.9,
    shard_tokens: int = SHARD_TOKENS,
) -> NgramModel:
    """Train on all n-grams of the training rows. ``shard_tokens`` bounds task memory and does not affect scores."""
    if order < 1 or not 0 < discount < 1:
        raise ValueError(
            "The order must be at least 1, and the discount lie between 0 and 1."
        )
    spark = corpus.blocks.sparkSession
    num_tokens = corpus.vocabulary.tokens
    crown = _find_hot_contexts(
        corpus,
        order,
        max(
            shard_tokens // 8, num_tokens // MAX_HOT_CONTEXTS, _SAMPLES_PER_HOT_CONTEXT
        ),
    )
    model = NgramModel(
        order,
        num_tokens // shard_tokens + 1,
        create_scratch_folder(spark).uri,
        broadcast(spark, crown),
    )

    def count_paths(block: "_Block") -> pa.RecordBatch:
        paths, counts = count_distinct_rows(block.paths(order, block.is_training))
        return _ShardRoutes(block, paths, model).messages(counts)

    def build_shard(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
        parts = map(unpack, messages["paths"].drop_null())
        *paths, counts = np.concatenate(
            [np.zeros((order + 1, 0), np.int64), *parts], axis=1
        )
        successor_counts = write_trie(
            model.trie_uri(key[0].as_py()), paths, counts, model.crown.value, discount
        )
        return pa.table(_to_sparse_node_batch(successor_counts))

    # Write a file for every shard, even if no paths are routed to it.
    all_shards = spark.range(model.shards).select(
        F.col("id").cast("int").alias("shard")
    )
    messages = _map_corpus_blocks(corpus, count_paths, _ShardRoutes.SCHEMA).unionByName(
        all_shards, allowMissingColumns=True
    )
    shard_results = _group_by_shard(messages, model).applyInArrow(
        build_shard, "node long, amount long"
    )
    with materialized(shard_results) as successor_counts:
        return replace(
            model,
            crown=broadcast(
                spark, crown.smoothed(_sum_by_node(successor_counts, crown), discount)
            ),
        )


def score(corpus: Corpus, model: NgramModel, pseudo_count: float = 0.1) -> DataFrame:
    """Score every document in a corpus tokenized with the model's vocabulary.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the text's log10 probability)
    and ``base_score`` (its log10 probability under a unigram model with additive smoothing of ``pseudo_count``).
    """
    vocab_size = corpus.vocabulary.size + 1
    num_tokens = corpus.vocabulary.tokens

    def build_requests(block: "_Block") -> pa.RecordBatch:
        paths, _ = count_distinct_rows(block.paths(model.order))
        return _ShardRoutes(block, paths, model).messages()

    def query_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        trie = TrieShard(model.trie_uri(key[0].as_py()))
        for batch in batches:
            codes = []
            for chunk in text_chunk_slices(batch["paths"], _BYTES_PER_LOOKUP):
                requested_paths = [unpack(paths) for paths in batch["paths"][chunk]]
                results = np.concatenate(
                    trie.look_up(np.concatenate(requested_paths, axis=1))
                )
                ends = np.cumsum([paths.shape[1] for paths in requested_paths])
                codes += [
                    pack(*block_results)
                    for block_results in np.split(results, ends[:-1], axis=1)
                ]
            yield pa.record_batch(
                {
                    "block": batch["block"],
                    "slot": batch["shard"],
                    "codes": pa.array(codes),
                }
            )

    def score_block(row: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(row)
        results = _gather_lookup_results(block, responses["codes"], model)
        unigram_scores = np.log10(
            (block.counts + pseudo_count) / (num_tokens + pseudo_count * vocab_size)
        )
        return pa.table(
            {
                "doc_id": block.rows.field("doc_id"),
                "n_tokens": block.lengths,
                "n_known": block.sums((block.counts > 0).take(block.codes)).astype(
                    np.int64
                ),
                "base_score": block.sums(unigram_scores.take(block.codes)),
                "score": block.sums(
                    np.log10(
                        _interpolate_probabilities(
                            results, block.lengths, 1 / vocab_size
                        )
                    )
                ),
            }
        )

    requests = _map_corpus_blocks(corpus, build_requests, _ShardRoutes.SCHEMA)
    responses = _group_by_shard(requests, model).applyInArrow(
        query_shard, "block long, slot int, codes binary"
    )
    id_type = (
        corpus.blocks.schema["rows"]
        .dataType.elementType["doc_id"]
        .dataType.simpleString()
    )
    schema = f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double"
    return map_blocks(corpus.blocks, responses, score_block, schema)


def _split_words(texts: pa.Array) -> Words:
    """Split each text into words and prepend a boundary token (the empty word) that marks both its start and end."""
    words = WordScan(texts).words()
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([b""], words.vocabulary.type)]
    )
    codes = np.insert(
        words.codes, lengths_to_offsets(words.lengths)[:-1], len(words.vocabulary)
    )
    return Words(vocabulary, codes, words.lengths + 1)


def _learn_vocabulary(blocks: DataFrame) -> Vocabulary:
    """Rank words by count within interleaved hash buckets, giving frequent words small ids without a global sort."""
    seen = blocks.select(
        F.inline(F.arrays_zip("words", "counts")).alias("word", "count")
    ).filter(F.col("count") > 0)
    bucket = F.pmod(F.xxhash64("word"), _TOKEN_ID_BUCKETS)
    rank = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(F.desc("count"), "word"))
        .cast("long")
    )
    counts = seen.groupBy("word").agg(F.sum("count").alias("count"))
    words = materialize(counts.withColumn("token", rank * _TOKEN_ID_BUCKETS + bucket))
    return Vocabulary(
        words, *words.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    )


class _Block:
    """A deserialized block. Texts are dictionary-encoded as ``codes``; ``counts`` holds each word's training count.

    Paths hold indices into the sorted distinct ``tokens``, which preserve token order but need fewer bits.
    """

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.number = row["block"][0].as_py()
        self.rows = row["rows"][0].values
        (self.lengths,), (self.codes,) = unpack(row["lengths"][0]), unpack(
            row["codes"][0]
        )
        tokens, self.counts = unpack(row["lexicon"][0])
        unique_idx, inverse_idx = factorize_rows([tokens])
        self.tokens, self._places = tokens[unique_idx], inverse_idx.astype(
            np.int32
        ).take(self.codes)
        self.is_training = np.repeat(
            self.rows.field("is_training").to_numpy(zero_copy_only=False), self.lengths
        )

    def paths(self, order: int, mask: np.ndarray | None = None) -> np.ndarray:
        """Return the n-gram starting at each token selected by ``mask``.

        Positions past the end of a text are padded with the boundary token, which is always first in the block.
        """
        paths = np.empty((order, len(self._places)), np.int32)
        last_positions = np.cumsum(self.lengths) - 1
        paths[0] = self._places
        for prev_column, column in pairwise(paths):
            column[:-1], column[last_positions] = prev_column[1:], self._places[0]
        return paths if mask is None else np.stack([column[mask] for column in paths])

    def sums(self, token_values: np.ndarray) -> np.ndarray:
        return np.bincount(owners(self.lengths), token_values)


class _ShardRoutes:
    """Routes a block's sorted distinct paths to shards.

    ``paths`` holds their token ids, and ``sent`` holds the indices of the paths to send, ordered by shard.
    """

    SCHEMA = "block long, shard int, paths binary"

    def __init__(self, block: _Block, paths: np.ndarray, model: NgramModel):
        self._sender = block.number
        self.paths = block.tokens[paths]
        num_unknown = np.searchsorted(self.paths[0], _UNKNOWN_TOKEN_ID, "right")
        self._shard = model.crown.value.shard(self.paths, model.shards)
        self.sent = np.argsort(self._shard[num_unknown:], kind="stable") + num_unknown

    def messages(self, *extra_columns: np.ndarray) -> pa.RecordBatch:
        path_shards = self._shard.take(self.sent)
        starts = np.flatnonzero(run_start_mask(path_shards))
        parts = np.split(self.sent, starts)[1:]
        packed = [
            pack(*(column.take(part) for column in (*self.paths, *extra_columns)))
            for part in parts
        ]
        block_ids = np.full(len(starts), self._sender)
        shard_ids = path_shards[starts].astype(np.int32)
        return pa.record_batch(
            {
                "block": block_ids,
                "shard": shard_ids,
                "paths": pa.array(packed, pa.binary()),
            }
        )


def _gather_lookup_results(
    block: _Block, responses: pa.ChunkedArray, model: NgramModel
) -> np.ndarray:
    """Merge shard and hot-context lookup results for the path at each token. ``responses`` must be in shard order."""
    paths = block.paths(model.order)
    unique_idx, inverse_idx = factorize_rows(paths)
    routes = _ShardRoutes(block, paths.take(unique_idx, axis=1), model)
    results = default_lookup_results(model.order, len(unique_idx))
    if len(responses):
        codes = np.concatenate(
            [unpack(response).astype(np.uint8) for response in responses], axis=1
        )
        for column, shard_codes in zip(
            results.reshape(len(codes), -1), codes, strict=True
        ):
            column[routes.sent] = shard_codes
    model.crown.value.complete(routes.paths, results)
    return results.take(inverse_idx, axis=2)


def _map_corpus_blocks(
    corpus: Corpus, func: Callable[[_Block], pa.RecordBatch], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(_Block(batch.slice(row, 1)))
            for batch in batches
            for row in range(batch.num_rows)
        )

    return corpus.blocks.mapInArrow(map_batches, schema)


def _group_by_shard(messages: DataFrame, model: NgramModel) -> GroupedData:
    """Partition shards evenly and group by shard. Messages are small but expensive to process, so use many tasks."""
    num_partitions = min(model.shards, 8 * shuffle_partitions(messages.sparkSession))
    return messages.repartitionById(num_partitions, "shard").groupBy("shard")


def _find_hot_contexts(corpus: Corpus, order: int, min_count: int) -> Crown:
    """Find the contexts with roughly ``min_count`` or more occurrences and count them exactly.

    Contexts are selected by sampling random positions. This affects only where n-grams are stored, not their counts.
    """

    def sample_paths(block: _Block) -> pa.RecordBatch:
        random_values = np.random.default_rng(block.number).random(len(block.codes))
        paths = block.paths(
            order,
            block.is_training & (random_values * min_count < _SAMPLES_PER_HOT_CONTEXT),
        )
        return pa.record_batch(
            {
                "path": to_list_array(
                    block.tokens[paths.T.ravel()], np.full(paths.shape[1], order)
                )
            }
        )

    prefixes = F.array(*(F.slice("path", 1, length) for length in range(order)))
    samples = _map_corpus_blocks(corpus, sample_paths, "path array<long>").select(
        F.explode(prefixes).alias("context")
    )
    hot_contexts = (
        samples.groupBy("context")
        .count()
        .filter(F.col("count") >= _SAMPLES_PER_HOT_CONTEXT)
    )
    crown = Crown.of([tuple(row.context) for row in hot_contexts.collect()])

    def count_contexts(block: _Block) -> pa.RecordBatch:
        paths = block.paths(order, block.is_training)
        counts = np.zeros(len(crown.keys), np.int64)
        counts[0] = paths.shape[1]
        first_nodes = crown.child(np.zeros_like(block.tokens), block.tokens)
        active = np.flatnonzero((first_nodes >= 0)[paths[0]])
        nodes = first_nodes[paths[0][active]]
        for token_idx in paths[1:-1]:
            counts += np.bincount(nodes, minlength=len(counts))
            nodes = crown.child(nodes, block.tokens[token_idx[active]])
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
        counts += np.bincount(nodes, minlength=len(counts))
        return _to_sparse_node_batch(counts)

    return replace(
        crown,
        counts=_sum_by_node(
            _map_corpus_blocks(corpus, count_contexts, "node long, amount long"), crown
        ),
    )


def _to_sparse_node_batch(counts: np.ndarray) -> pa.RecordBatch:
    nodes = np.flatnonzero(counts)
    return pa.record_batch({"node": nodes, "amount": counts[nodes]})


def _sum_by_node(counts: DataFrame, crown: Crown) -> np.ndarray:
    sums = counts.groupBy("node").agg(F.sum("amount").alias("amount")).toArrow()
    dense = np.zeros(len(crown.keys), np.int64)
    dense[sums["node"].to_numpy()] = sums["amount"].to_numpy()
    return dense


def _interpolate_probabilities(
    lookup_results: np.ndarray, lengths: np.ndarray, uniform_prob: float
) -> np.ndarray:
    """Compute the next-token probability at each position.

    Each order scales the lower-order probability by its backoff weight and adds its own discounted probability.
    """
    starts = lengths_to_offsets(lengths)[:-1]
    probability = np.full(lengths.sum(), uniform_prob)
    for depth in range(lookup_results.shape[1]):
        # Align each token with the path reaching it at this depth. The end-of-text unigram uses the start boundary.
        codes = np.roll(lookup_results[:, depth], depth - 1, axis=1)
        if depth == 0:
            codes[:, starts + lengths - 1] = lookup_results[:, 0, starts]
        else:
            codes[:, concat_ranges(starts, np.minimum(lengths, depth - 1))] = (
                default_lookup_results(1, 1)[:, 0]
            )
        backoff_codes, discounted_codes = codes
        probability *= PROBABILITIES[backoff_codes]
        probability += PROBABILITIES[discounted_codes]
    return probability
