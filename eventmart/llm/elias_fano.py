"""Elias-Fano encoding of non-decreasing integers, with vectorized lookups directly on the encoded data."""

import numpy as np

from eventmart.llm.arrays import lengths_to_offsets

# Lookups per batch, sized so that the working arrays fit in the CPU cache when the input is sorted ascending.
_BATCH_SIZE = 1 << 14


class EliasFano:
    """A compressed sequence that uses about 2 + log2(max_value / length) bits per value.

    The low bits of each value are bit-packed. The high bits (the bucket) are unary-coded: the number of zeros
    before the i-th set bit of the upper bit vector is the bucket of the i-th value.

    Reads and searches are batched. Each batch decodes the range from its smallest to its largest value, so
    they are fastest on input sorted in ascending order.
    """

    def __init__(self, encoded: np.ndarray):
        self._length, self._width, num_words = map(int, encoded[:24].view("<i8"))
        self._low = encoded[24 : 24 + 8 * num_words].view("<u8")
        self._upper = encoded[24 + 8 * num_words :]
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._upper))
        self._zeros_before = 8 * np.arange(len(self._ones_before)) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode ``values`` as the byte array that the constructor accepts."""
        length = len(values)
        max_value = int(values.max(initial=0))
        width = max(0, (max_value // max(1, length)).bit_length() - 1)
        upper = np.zeros(length + (max_value >> width) + 1, bool)
        low = np.zeros(length * width // 64 + 2, "<u8")
        for batch in _batch_slices(length):
            positions = np.arange(*batch.indices(length))
            upper[(values[batch] >> width) + positions] = True
            if width:
                word_idx, shift = _word_and_bit_offsets(positions, width)
                low_bits = (values[batch] & ((1 << width) - 1)).astype(np.uint64)
                np.add.at(low, word_idx, low_bits << shift)
                np.add.at(low, word_idx + 1, low_bits >> 1 >> (63 - shift))
        header = np.array([length, width, len(low)], "<i8")
        return np.concatenate(
            [
                header.view(np.uint8),
                low.view(np.uint8),
                np.packbits(upper, bitorder="little"),
            ]
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        values = np.empty(len(positions), np.int64)
        for batch in _batch_slices(len(positions)):
            first = positions[batch].min()
            last = positions[batch].max()
            values[batch] = self._scan(first, last + 1).take(positions[batch] - first)
        return values

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target, and whether it is an exact match."""
        positions = np.empty(len(targets), np.int64)
        is_equal = np.zeros(len(targets), bool)
        for batch in _batch_slices(len(targets)):
            batch_targets = targets[batch]
            first = self._before_bucket(int(batch_targets.min()) >> self._width)
            values = self._scan(
                first,
                self._before_bucket((int(batch_targets.max()) >> self._width) + 1),
            )
            offsets = np.searchsorted(values, batch_targets)
            positions[batch] = first + offsets
            if len(values):
                is_equal[batch] = values.take(offsets, mode="clip") == batch_targets
        return positions, is_equal

    def _before_bucket(self, bucket: int) -> int:
        """Count the values in buckets below ``bucket``."""
        prev_bucket = min(bucket, int(self._zeros_before[-1])) - 1
        return self._select(prev_bucket, 0) - prev_bucket if bucket > 0 else 0

    def _select(self, rank: int, bit: int) -> int:
        """Return the position of the ``rank``-th (zero-based) occurrence of ``bit`` in the upper bit vector."""
        prefix_counts = self._ones_before if bit else self._zeros_before
        byte_idx = prefix_counts.searchsorted(rank, "right") - 1
        bits = np.unpackbits(self._upper[byte_idx], bitorder="little")
        return int(
            8 * byte_idx + np.flatnonzero(bits == bit)[rank - prefix_counts[byte_idx]]
        )

    def _scan(self, start: int, end: int) -> np.ndarray:
        """Decode the values at positions ``[start, end)``."""
        positions = np.arange(start, end)
        if start == end:
            return positions
        first_bit = self._select(start, 1)
        last_bit = self._select(end - 1, 1)
        bits = np.unpackbits(
            self._upper[first_bit // 8 : last_bit // 8 + 1], bitorder="little"
        )
        values = (
            np.flatnonzero(bits[first_bit % 8 :].view(bool))[: end - start]
            + first_bit
            - positions
        )
        if self._width:
            word_idx, shift = _word_and_bit_offsets(positions, self._width)
            # Copy to get aligned memory, since the stored words may be unaligned.
            low = self._low[word_idx[0] : word_idx[-1] + 2].copy()
            word_idx = word_idx - word_idx[0]
            low_bits = low.take(word_idx) >> shift | (low[1:] << 1).take(word_idx) << (
                63 - shift
            )
            values <<= self._width
            values |= low_bits.view(np.int64) & ((1 << self._width) - 1)
        return values


def _batch_slices(length: int) -> list[slice]:
    return [
        slice(start, start + _BATCH_SIZE) for start in range(0, length, _BATCH_SIZE)
    ]


def _word_and_bit_offsets(
    positions: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    bit_offsets = positions * width
    return bit_offsets >> 6, (bit_offsets & 63).view(np.uint64)
