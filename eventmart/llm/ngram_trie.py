"""Building blocks of a sharded n-gram trie (based on Pibiri and Venturini, "Handling Massive N-Gram Datasets", 2019).

A *path* is a sequence of ``order`` consecutive tokens in a text; paths are stored as the columns of a matrix.
Each path prefix is a node, which is both an n-gram and the context of the next longer one. Most subtrees are stored
entirely in one shard. The few contexts that are too frequent for that form the *crown*, the top of the trie, which is
replicated to every task and whose successors are distributed across all shards.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs

from eventmart.llm.arrays import (
    lengths_to_offsets,
    factorize_rows,
    splitmix64,
    concat_ranges,
    run_start_mask,
)
from eventmart.llm.elias_fano import EliasFano

# Codebook for 8-bit quantised probabilities. Resolution is finest near 1, and the last code represents 0.
PROBABILITIES = np.append(10 ** (-15 * np.linspace(0, 1, 255) ** 2), 0)
CERTAIN, IMPOSSIBLE = 0, 255

_TOKEN_BITS = 40
_SMALL_COUNT_LIMIT = 128


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map each probability to its nearest code in ``PROBABILITIES``."""
    neg_log10 = -np.log10(np.clip(probabilities, PROBABILITIES[-2], 1))
    return np.where(
        probabilities > 0, np.rint(254 * np.sqrt(neg_log10 / 15)), IMPOSSIBLE
    ).astype(np.uint8)


def _discounted_probability(
    counts: np.ndarray, totals: np.ndarray, discount: float
) -> np.ndarray:
    return _apply_with_lookup_table(
        lambda count, total: quantise((count - discount) / np.maximum(total, 1)),
        counts,
        totals,
    )


def _backoff_weight(
    fanout: np.ndarray, totals: np.ndarray, discount: float
) -> np.ndarray:
    """Return the quantised probability mass that discounting reserves for the next shorter context."""

    def encode_weight(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return quantise(np.where(total > 0, discount * count / np.maximum(total, 1), 1))

    return _apply_with_lookup_table(encode_weight, fanout, totals)


def _apply_with_lookup_table(
    encode: Callable, counts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Compute ``encode(counts, totals)``, using a lookup table for the common case where both values are small."""
    table = encode(*np.divmod(np.arange(_SMALL_COUNT_LIMIT**2), _SMALL_COUNT_LIMIT))
    codes = table.take(counts * _SMALL_COUNT_LIMIT + totals, mode="clip")
    large = np.flatnonzero(
        (counts >= _SMALL_COUNT_LIMIT) | (totals >= _SMALL_COUNT_LIMIT)
    )
    codes[large] = encode(counts[large], totals[large])
    return codes


def default_lookup_results(order: int, num_paths: int) -> np.ndarray:
    """Return the lookup results for unseen paths, indexed by [backoff or discounted probability, depth, path]."""
    return np.stack(
        [np.full((order, num_paths), code, np.uint8) for code in (CERTAIN, IMPOSSIBLE)]
    )


@dataclass(frozen=True)
class Crown:
    """Trie of frequent contexts. Node 0 is the empty context; other nodes are keyed by parent and last token."""

    keys: np.ndarray
    counts: np.ndarray | None = None
    own_share: np.ndarray | None = None
    backoff: np.ndarray | None = None

    @classmethod
    def of(cls, contexts: list[tuple[int, ...]]) -> "Crown":
        """Build the trie from ``contexts``, which must include every prefix of each context."""
        nodes = {
            context: node
            for node, context in enumerate(
                sorted({(), *contexts}, key=lambda c: (len(c), c))
            )
        }
        return cls(
            np.array([nodes[c[:-1]] << _TOKEN_BITS | c[-1] if c else -1 for c in nodes])
        )

    def smoothed(self, shard_fanout: np.ndarray, discount: float) -> "Crown":
        parents = np.maximum(self.keys >> _TOKEN_BITS, 0)
        fanout = shard_fanout + np.bincount(parents[1:], minlength=len(parents))
        probs = _discounted_probability(self.counts, self.counts[parents], discount)
        return replace(
            self,
            own_share=probs,
            backoff=_backoff_weight(fanout, self.counts, discount),
        )

    def child(self, nodes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return each node's child for the given token; -1 represents any node outside the crown."""
        keys = nodes << _TOKEN_BITS | tokens
        indices = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[indices] == keys, indices, -1)

    def shard(self, paths: np.ndarray, num_shards: int) -> np.ndarray:
        """Assign each path to a shard by hashing its shortest prefix outside the crown."""
        shard_ids = np.empty(paths.shape[1], np.min_scalar_type(num_shards))
        hashes = np.zeros(1, np.uint64)
        for active, lengths, parent, tokens, _ in self._descend(paths):
            hashes = splitmix64(hashes[parent] + tokens.view(np.uint64))
            shard_ids[active] = np.repeat(
                (hashes % num_shards).astype(shard_ids.dtype), lengths
            )
        return shard_ids

    def complete(self, paths: np.ndarray, results: np.ndarray) -> None:
        """Update the ``results`` for ``paths`` in place with the crown's global values, which no single shard has."""
        contexts = np.zeros(1, np.int64)
        for (active, lengths, parent, _, nodes), backoff, probs in zip(
            self._descend(paths), *results, strict=True
        ):
            backoff[active] = np.repeat(self.backoff[contexts[parent]], lengths)
            crown_probs = np.repeat(self.own_share[nodes], lengths)
            probs[active] = np.where(
                np.repeat(nodes >= 0, lengths), crown_probs, probs[active]
            )
            contexts = nodes

    def _descend(self, paths: np.ndarray) -> Iterator[tuple]:
        """Traverse the crown once per run of paths with a common prefix, so sorted input is fastest.

        For each depth, yield the indices of the paths whose context is in the crown, followed by each run's length,
        parent run at the previous depth, token and node.
        """
        active = slice(None)
        parent_starts = np.arange(min(1, paths.shape[1]))
        nodes = np.zeros(1, np.int64)
        active_runs = np.zeros(1, np.int64)
        for depth, level_tokens in enumerate(paths):
            tokens = level_tokens[active]
            is_first = np.zeros(len(tokens), bool)
            is_first[parent_starts] = True
            starts = np.flatnonzero(is_first | run_start_mask(tokens))
            lengths = np.diff(starts, append=len(tokens))
            parent = active_runs[np.cumsum(is_first[starts]) - 1]
            nodes = self.child(nodes[parent], tokens[starts])
            yield active, lengths, parent, tokens[starts], nodes
            active_runs = np.flatnonzero(nodes >= 0)
            indices = concat_ranges(starts[active_runs], lengths[active_runs])
            active = active[indices] if depth else indices
            parent_starts = lengths_to_offsets(lengths[active_runs])[:-1]


def write_trie(
    uri: str, paths: np.ndarray, counts: np.ndarray, crown: Crown, discount: float
) -> np.ndarray:
    """Write one shard's paths, and return each crown node's number of distinct non-crown successors in the shard.

    Each level stores a successor pointer and a backoff code per context, and a token and a discounted probability per
    successor. Tokens are offset by the previous context's last value, so each level is one increasing sequence.
    """
    levels = []
    crown_fanout = np.zeros(len(crown.keys), np.int64)
    node = np.zeros(len(counts), np.int64)
    totals = crown.counts[:1]
    local_ids = crown_ids = np.zeros(1, np.int64)
    for tokens in paths:
        parents, (unique_idx, node) = node, factorize_rows([node, tokens])
        context = parents[unique_idx]
        token = tokens[unique_idx]
        ngram_counts = np.bincount(node, counts).astype(np.int64)
        fanout = np.bincount(context, minlength=len(totals))
        pointers = lengths_to_offsets(fanout)
        bases = lengths_to_offsets(
            np.where(fanout > 0, np.append(0, token + 1)[pointers[1:]], 0)
        )
        levels.append(
            {
                "pointers": EliasFano.encode(pointers).tobytes(),
                "backoff": _backoff_weight(fanout, totals, discount).tobytes(),
                "tokens": EliasFano.encode(
                    np.append(0, bases[context] + token + 1)
                ).tobytes(),
                "own_share": _discounted_probability(
                    ngram_counts, totals[context], discount
                ).tobytes(),
            }
        )
        # Only the successors of crown nodes can be in the crown themselves.
        successors = concat_ranges(pointers[local_ids], fanout[local_ids])
        parent = np.repeat(crown_ids, fanout[local_ids])
        child = crown.child(parent, token[successors])
        crown_fanout += np.bincount(parent[child < 0], minlength=len(crown.keys))
        local_ids = successors[child >= 0]
        crown_ids = child[child >= 0]
        totals = ngram_counts
        totals[local_ids] = crown.counts[crown_ids]

    # Task retries write identical bytes, and renaming a temporary file keeps readers from seeing a partial write.
    table, (filesystem, path) = pa.Table.from_pylist(levels), _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table)
    filesystem.move(temp_path, path)
    return crown_fanout


class TrieShard:
    """Reader for a stored shard. Files on a local mount are memory-mapped; remote files are read into memory."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        source = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        with source:
            table = pa.ipc.open_file(source).read_all()
        self._levels = []
        for level in zip(*table.columns, strict=True):
            pointers, backoff, tokens, probs = (
                np.frombuffer(field.as_buffer(), np.uint8) for field in level
            )
            self._levels.append(
                (EliasFano(pointers), backoff, EliasFano(tokens), probs)
            )

    def look_up(self, paths: np.ndarray) -> np.ndarray:
        """Return the quantised context backoff weight and discounted n-gram probability for each path and depth."""
        results = default_lookup_results(*paths.shape)
        # Deduplicate shared prefixes so that each is looked up once, in the level's storage order.
        prefix = np.zeros(paths.shape[1], np.int64)
        nodes = np.zeros(1, np.int64)
        for depth, (pointers, backoff, tokens, probs) in enumerate(self._levels):
            parent_prefix, (unique_idx, prefix) = prefix, factorize_rows(
                [prefix, paths[depth]]
            )
            contexts = nodes.take(parent_prefix.take(unique_idx))
            active = np.flatnonzero(contexts >= 0)
            contexts = contexts.take(active)
            query_tokens = paths[depth].take(unique_idx.take(active))
            positions, is_equal = tokens.successor(
                tokens[pointers[contexts]] + query_tokens + 1
            )
            matches = np.flatnonzero(is_equal & (positions <= pointers[contexts + 1]))
            found = active.take(matches)
            positions = positions.take(matches) - 1
            nodes = np.full(len(unique_idx), -1)
            codes = default_lookup_results(1, len(unique_idx))[:, 0]
            nodes[found], codes[0][active], codes[1][found] = (
                positions,
                backoff.take(contexts),
                probs.take(positions),
            )
            results[:, depth] = codes.take(prefix, axis=1)
        return results


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
