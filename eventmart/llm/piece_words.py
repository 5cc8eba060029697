"""Pre-tokenize texts into short words that encode to the same pieces in isolation as they do in context."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventmart.llm.arrays import lengths_to_offsets, run_start_mask
from eventmart.llm.piece_model import PieceModel
from eventmart.llm.texts import Words, utf8_continuation_mask, to_bytes

# Words exceed this byte length by at most one piece. This bounds the lattice size without changing any ids.
WORD_BYTES = 64


class WordSplitter:
    """Splits text between bytes that are never adjacent within a piece, which for prose means at spaces.

    A long run with no such boundary, like a horizontal rule or a gene sequence, would make the lattice too large. Only
    these runs use the SentencePiece processor to find split points; their ids still come from the lattice.
    """

    def __init__(self, model: PieceModel):
        self._joins = _build_byte_adjacency(model.pieces)
        self._widths = pc.binary_length(model.surfaces).to_numpy()
        self._processor = model.processor

    def split(self, texts: pa.Array) -> Words:
        """Split each text into words, after prepending a space to non-empty texts."""
        data, offsets = to_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        for run in np.flatnonzero(np.diff(boundaries) > WORD_BYTES):
            is_boundary[
                boundaries[run]
                + self._seams(data[boundaries[run] : boundaries[run + 1]].tobytes())
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        return Words.cut(
            data, boundaries, np.diff(np.searchsorted(boundaries, offsets))
        )

    def _seams(self, run: bytes) -> np.ndarray:
        """Return the first offset in each ``WORD_BYTES`` window of a run that starts both a piece and a character."""
        # The processor rewrites U+2581 and invalid bytes, so replace them with same-length placeholders. NUL never
        # merges, so prepending one stops the processor's leading space from merging with the run.
        sanitised = (
            run.replace("▁".encode(), bytes(3))
            .decode(errors="surrogateescape")
            .encode(errors="replace")
        )
        offsets = lengths_to_offsets(
            self._widths[self._processor.encode(bytes(1) + sanitised)]
        )
        starts = offsets[:-1] - (offsets[-1] - len(run))
        starts = starts[starts >= 0]
        starts = starts[
            ~utf8_continuation_mask(np.frombuffer(sanitised, np.uint8)[starts])
        ]
        return starts[run_start_mask(starts // WORD_BYTES)]


def _build_byte_adjacency(pieces: list[str]) -> np.ndarray:
    """Build a lookup table of whether each byte pair can be adjacent within a piece or a UTF-8 character."""
    adjacency = np.tile(utf8_continuation_mask(np.arange(256)), (256, 1))
    for piece in map(str.encode, pieces):
        for pair in zip(piece, piece[1:], strict=False):
            adjacency[pair] = True
    return adjacency.ravel()
