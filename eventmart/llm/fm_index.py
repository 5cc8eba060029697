"""An FM-index (Ferragina and Manzini, 2000) over the words of one shard, with batched queries."""

import numpy as np

from eventmart.llm.arrays import lengths_to_offsets, run_start_mask


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map ``positions`` with the given ``bits`` through a stable partition that puts zeros before ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class FmIndex:
    """A phrase search index over a sequence of positive integers.

    The Burrows-Wheeler transform is stored as a wavelet tree with one bit vector per level. Levels split on the
    least significant bit first, so the leaves are in symbol order and a traversal directly yields the LF mapping.
    The suffix array is sampled at every ``sample_step``-th text position.
    """

    def __init__(self, symbols: np.ndarray, sample_step: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        is_sampled = suffixes % sample_step == 0
        self._size = len(text)
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._levels = []
        bwt = text[suffixes - 1]
        for level in range(int(text.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and the match count for each phrase ``symbols[end - length : end]``.

        Uses backward search. The symbol 0 represents any symbol that does not occur in the text.
        """
        bounds = np.tile([[0], [self._size]], len(ends))
        active = np.arange(len(ends))
        for num_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > num_matched)
                & (bounds[0, active] < bounds[1, active])
            ]
            symbol = symbols[ends[active] - num_matched - 1]
            next_bounds = bounds[:, active]
            for level, bits in enumerate(self._levels):
                next_bounds = bits.descend(next_bounds, symbol >> level & 1)
            bounds[:, active] = np.where(symbol > 0, next_bounds, 0)
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of ``rows`` by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            steps = steps + 1
            for bits in self._levels:
                rows = bits.descend(rows, bits[rows])
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. ``text`` must end with a unique 0 sentinel."""
    size = len(text)
    width = max(1, int(text.max()).bit_length())
    prefix_length = min(63 // width, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= width
        keys[: size - offset] |= text[offset:]
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(rows * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array
