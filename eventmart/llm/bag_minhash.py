"""BagMinHash signatures (Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets", 2018) of word shingles.

Each shingle seeds a Poisson process over time and weight. A point is accepted for a document if its weight is below
the shingle's count in that document, and each signature slot stores the earliest accepted point assigned to it. The
probability that two documents collide in a slot is then exactly their weighted Jaccard similarity.

The weight axis is hierarchical: it is split into tiers 1, 2, 3-4, 5-8 and so on. Each tier is one process whose
rate equals its width, and random bits assign each point an integer weight within its tier. A count of one million
therefore needs only 21 processes, and each stops as soon as it can no longer lower any slot's minimum.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from eventmart.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    owners,
    concat_ranges,
    run_start_mask,
)
from eventmart.llm.texts import WordScan


@dataclass(frozen=True)
class Bags:
    """Shingle multisets for a batch of documents.

    ``sizes`` is the shingle count per document, ``shingles`` holds the hashes sorted within each document, and
    ``repeat`` is the number of previous occurrences of each shingle in its document.
    """

    sizes: np.ndarray
    shingles: np.ndarray
    repeat: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Bags":
        """Hash all shingles of ``width`` words. Shorter or empty documents are padded to a single shingle."""
        words = WordScan(texts).words()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
        )
        pad_positions = np.repeat(
            np.cumsum(words.lengths), np.maximum(width - words.lengths, 0)
        )
        padded_hashes = np.insert(word_hashes[words.codes], pad_positions, 0)
        lengths = np.maximum(words.lengths, width)

        hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
        for i in range(width):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += padded_hashes[i : i + len(hashes)]
        sizes = lengths - width + 1
        shingles = splitmix64(
            hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], sizes)]
        )
        offsets = lengths_to_offsets(sizes)
        for bag in np.split(shingles, offsets[1:-1]):
            bag.sort()

        is_first = run_start_mask(shingles)
        positions = np.arange(len(shingles))
        is_first[offsets[:-1]] = True
        return cls(
            sizes, shingles, positions - np.maximum.accumulate(positions * is_first)
        )

    def items(self) -> np.ndarray:
        """Return an id for each shingle occurrence, so that multiset intersection reduces to set intersection."""
        return self.shingles + self.repeat.view(np.uint64)

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per document. Equal multisets have equal checksums."""
        hashes = splitmix64(self.items())
        return np.stack(
            [
                np.add.reduceat(h, lengths_to_offsets(self.sizes)[:-1])
                for h in (hashes, splitmix64(hashes))
            ]
        )

    def signatures(self, n_slots: int) -> np.ndarray:
        """Compute the signature matrix, with one row of ``n_slots`` values per document."""
        # A new tier starts at each occurrence whose repeat count is 0, 1, 2, 4, ...
        run_starts = np.flatnonzero(self.repeat == 0)
        counts = np.diff(run_starts, append=len(self.repeat))
        tier_idx = np.flatnonzero(self.repeat & (self.repeat - 1) == 0)
        floor, doc_idx, seed = (
            self.repeat[tier_idx],
            owners(self.sizes)[tier_idx],
            splitmix64(self.items()[tier_idx]),
        )
        rate, weight_limit = (
            np.maximum(floor, 1),
            np.repeat(counts, counts)[tier_idx] - floor,
        )

        min_times = np.full((len(self.sizes), n_slots), np.inf)
        time, n_drawn = np.zeros(len(seed)), 0
        while len(seed):
            counters = np.arange(
                n_drawn, n_drawn := n_drawn + 1 + n_drawn // 2, dtype=np.uint64
            )
            random_bits = splitmix64(seed + counters[:, None])
            times = time + np.cumsum(
                -np.log(((random_bits >> 12).view(np.int64) + 0.5) * 2.0**-52) / rate,
                axis=0,
            )
            time_limit = min_times.max(axis=1)[doc_idx]
            step, process = np.nonzero(times < time_limit)
            marks = (splitmix64(random_bits[step, process]) >> 1).view(np.int64)
            is_accepted = marks & (rate[process] - 1) < weight_limit[process]
            slot = doc_idx[process] * n_slots + ((marks >> 31) * n_slots >> 32)
            np.minimum.at(
                min_times.ravel(),
                slot,
                np.where(is_accepted, times[step, process], np.inf),
            )
            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[doc_idx])
            doc_idx, seed, rate, weight_limit, time = (
                x[active] for x in (doc_idx, seed, rate, weight_limit, times[-1])
            )
        # Drop the lowest bits because the last bit of a logarithm can differ between CPUs.
        return min_times.view(np.uint64) >> 20


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket key per document and signature band."""
    keys = splitmix64(np.arange(n_bands, dtype=np.uint64))
    for rows in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = splitmix64(keys ^ rows)
    return keys
