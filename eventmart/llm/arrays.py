"""NumPy helpers for the flattened arrays that tasks use to process batches of documents."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def factorize_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Factorize rows of non-negative integers, returning one index per sorted distinct row and the inverse indices.

    ``sort`` is many times faster than ``argsort``, so this uses an LSD radix sort. Each pass packs the row position
    into the low bits of an integer and as many key bits as fit above it, then sorts those integers.
    """
    n_rows = len(columns[0])
    index_bits = n_rows.bit_length()
    *low_digits, high_digit = _repack_bits(columns, 63 - index_bits)
    order = None
    for digit in (*low_digits, high_digit):
        keys = (digit if order is None else digit.take(order)) << index_bits
        keys |= np.arange(n_rows)
        keys.sort()
        permutation = keys & ((1 << index_bits) - 1)
        order = permutation if order is None else order.take(permutation)

    keys >>= index_bits
    is_first = run_start_mask(keys)
    for digit in low_digits:
        is_first |= run_start_mask(digit.take(order))
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first, out=keys)
    inverse -= 1
    return order.compress(is_first), inverse


def count_distinct_rows(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows, as columns, and their counts. Rows that fit in 63 bits need only one sort."""
    widths = _bit_widths(columns)
    if sum(widths) > 63:
        distinct_idx, inverse = factorize_rows(columns)
        return columns.take(distinct_idx, axis=1), np.bincount(inverse)
    (keys,) = _repack_bits(columns, 63)
    keys.sort()
    starts = np.flatnonzero(run_start_mask(keys))
    keys = keys.take(starts)
    distinct = np.empty((len(columns), len(starts)), columns.dtype)
    for column, width in zip(distinct[::-1], widths[::-1], strict=True):
        np.bitwise_and(keys, (1 << width) - 1, out=column)
        keys >>= width
    return distinct, np.diff(starts, append=columns.shape[1])


def _bit_widths(columns: Sequence[np.ndarray]) -> list[int]:
    return [int(column.max(initial=1)).bit_length() for column in columns]


def _repack_bits(columns: Sequence[np.ndarray], digit_bits: int) -> list[np.ndarray]:
    """Concatenate each row's bits and split them into digits of ``digit_bits`` bits, least significant first."""
    digits, dst_offset = [], digit_bits
    for column, width in zip(columns[::-1], _bit_widths(columns)[::-1], strict=True):
        src_offset = 0
        while src_offset < width:
            dst_offset %= digit_bits
            n_bits = min(width - src_offset, digit_bits - dst_offset)
            chunk = (
                column
                if n_bits == width
                else (column >> src_offset) & ((1 << n_bits) - 1)
            )
            chunk = np.left_shift(chunk, dst_offset, dtype=np.int64)
            if dst_offset:
                digits[-1] |= chunk
            else:
                digits.append(chunk)
            src_offset = src_offset + n_bits
            dst_offset = dst_offset + n_bits
    return digits


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
