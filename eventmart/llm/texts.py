"""Tokenize Arrow batches of text into words, operating on UTF-8 bytes. Null texts are treated as empty."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventmart.llm.arrays import lengths_to_offsets

WHITE_SPACE = b" \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` index ``vocabulary``, and ``lengths`` holds each text's word count."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def cut(cls, data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> "Words":
        """Split the bytes in ``data`` at ``offsets`` and dictionary-encode the resulting words."""
        encoded = from_bytes(data, offsets).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes + 1)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_chunk_slices(
    texts: pa.Array, limit: int, row_cost: int = 0
) -> Iterator[slice]:
    """Chunk whole texts into slices of up to ``limit`` bytes to bound task memory. ``row_cost`` is per-row overhead."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + row_cost, limit
    )


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class WordScan:
    """Byte-level tokenizer that lowercases A to Z and splits on ASCII ``separators``."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        data, self._bounds = to_bytes(texts)
        lowercased = data.tobytes().lower()
        self._data = np.frombuffer(lowercased, np.uint8)
        self._inside = np.frombuffer(
            lowercased.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self._bounds] = False
        self._starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self._ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1

    def words(self) -> Words:
        lengths = np.diff(np.searchsorted(self._starts, self._bounds))
        return Words.cut(
            self._data[self._inside],
            lengths_to_offsets(self._ends - self._starts),
            lengths,
        )

    def code_points(
        self, text_indices: np.ndarray, first_words: np.ndarray, last_words: np.ndarray
    ) -> np.ndarray:
        """Return the starts of ``first_words`` and ends of ``last_words`` as code point offsets within their texts."""
        offsets = np.stack(
            [
                self._bounds[text_indices],
                self._starts[first_words],
                self._ends[last_words],
            ]
        )
        offsets -= np.searchsorted(
            np.flatnonzero(utf8_continuation_mask(self._data)), offsets
        )
        return offsets[1:] - offsets[0]


def utf8_continuation_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes, which do not start a code point."""
    return data & 0xC0 == 0x80
