"""Load a SentencePiece model as a table of lattice edges.

In a unigram model, an edge's cost is its piece's negative log probability. A BPE model only defines a merge order,
and summing merge ranks would produce different ids from those the model was trained on. However, BPE always applies
the lowest-ranked merge available, so it selects the segmentation whose merge list, sorted by rank and position, is
lexicographically smallest. A BPE edge's cost is therefore the list of merges that build its piece, which lets
both model types use the same Viterbi search.
"""

import os
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventmart.llm.lattice import ADDITIVE_COST, PathCost

# Each merge is packed into one integer: rank * _POSITIONS + position in the word.
_POSITIONS = 1 << 20


def _add_edge_merges(path: Column, edge: Column) -> Column:
    shifted_merges = F.transform(edge.cost, lambda merge: merge + edge.start)
    return F.when(edge.cost.isNull(), path).otherwise(
        F.sort_array(F.concat(path, shifted_merges))
    )


# The trailing sentinel makes a list with an extra merge sort before the same list without it.
_MERGE_ORDER_COST = PathCost(f"array({2**63 - 1}L)", _add_edge_merges)


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class PieceModel:
    """A loaded model: a ``table`` of ``piece``, ``id`` and ``cost``, each id's surface bytes, and the id of byte 0."""

    table: pa.Table
    surfaces: pa.Array
    first_byte_id: int
    is_bpe: bool
    processor: SentencePieceProcessor

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a lossless model. It must use byte fallback, and its normalisation may only add a leading space."""
        model = SentencePieceProcessor(model_file=path)
        first_byte_id = model.piece_to_id("<0x00>")
        if not model.is_byte(first_byte_id) or model.normalize("Aﬁ  \n") != "▁Aﬁ▁▁\n":
            raise ValueError(
                f"{path} normalises text or has no byte pieces, so its encoding could not be reversed."
            )

        surfaces, ids, scores = [b""] * len(model), {}, {}
        for piece_id in range(len(model)):
            if model.is_byte(piece_id):
                surfaces[piece_id] = bytes([piece_id - first_byte_id])
            elif not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                piece = model.id_to_piece(piece_id).replace("▁", " ")
                surfaces[piece_id], ids[piece], scores[piece] = (
                    piece.encode(),
                    piece_id,
                    model.get_score(piece_id),
                )

        # BPE scores are integer ranks, whereas unigram scores are fractional log probabilities.
        is_bpe = all(score.is_integer() for score in scores.values())
        costs = (
            _build_merge_lists(scores)
            if is_bpe
            else {piece: -score for piece, score in scores.items()}
        )
        piece_ids = pa.array([ids[piece] for piece in costs], pa.int32())
        table = pa.table(
            {"piece": list(costs), "id": piece_ids, "cost": list(costs.values())}
        )
        return cls(table, pa.array(surfaces), first_byte_id, is_bpe, model)

    @property
    def pieces(self) -> list[str]:
        return self.table["piece"].to_pylist()

    @property
    def path_cost(self) -> PathCost:
        return _MERGE_ORDER_COST if self.is_bpe else ADDITIVE_COST

    @property
    def fallback_cost(self) -> float | None:
        """The cost of an out-of-vocabulary character: no merges for BPE, or far above any piece's cost for unigram."""
        return None if self.is_bpe else max(self.table["cost"].to_pylist()) + 10


def _build_merge_lists(scores: dict[str, float]) -> dict[str, list[int] | None]:
    """Return the BPE merges that build each piece from its characters. Unreachable pieces are omitted."""
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
    merges_by_piece = {}
    for piece in scores:
        offsets, merges = list(range(len(piece) + 1)), []
        while candidates := [
            (ranks[pair], i)
            for i in range(len(offsets) - 2)
            if (pair := piece[offsets[i] : offsets[i + 2]]) in ranks
        ]:
            rank, i = min(candidates)
            merges.append(rank * _POSITIONS + offsets[i])
            del offsets[i + 1]
        if len(offsets) == 2:
            merges_by_piece[piece] = merges or None
    return merges_by_piece
