"""Load a SentencePiece model file into the lookup tables used for encoding and decoding."""

import os
from itertools import pairwise
from pathlib import Path

from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

PIECE_SCHEMA = "piece string, id int, score double, merged_at int, seams array<int>"

# Sentinel rank for a merge that never happens.
NEVER_MERGED = 2**31 - 1

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"

# In a unigram model, an unknown character scores this much lower than the rarest piece.
_UNKNOWN_PENALTY = 10.0

_PieceType = ModelProto.SentencePiece


class PieceModel:
    """A BPE or unigram model with byte fallback and no input normalization.

    The path defaults to `DEFAULT_MODEL_FILE` in the directory set by the `TOKENIZER_DIR`
    environment variable.
    """

    def __init__(self, path: str | None = None):
        model_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        )
        self._proto = ModelProto.FromString(model_path.read_bytes())
        trainer = self._proto.trainer_spec
        normalizer = self._proto.normalizer_spec
        if (
            trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
            or not trainer.byte_fallback
            or trainer.treat_whitespace_as_suffix
            or normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or any(
                entry.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
                for entry in self._proto.pieces
            )
        ):
            raise ValueError(
                "only plain BPE and unigram models with byte fallback are supported"
            )
        self.is_bpe = trainer.model_type == TrainerSpec.BPE
        self.adds_space = normalizer.add_dummy_prefix

        self.surfaces: list[bytes] = []
        self.byte_ids = [0] * 256
        self._pieces: dict[str, tuple[int, float]] = {}
        for piece_id, entry in enumerate(self._proto.pieces):
            if entry.type == _PieceType.NORMAL:
                text = entry.piece.replace(SPACE_MARK, " ")
                self._pieces[text] = (piece_id, entry.score)
                self.surfaces.append(text.encode())
            elif entry.type == _PieceType.BYTE:
                byte = int(entry.piece.strip("<>"), 16)
                self.byte_ids[byte] = piece_id
                self.surfaces.append(bytes([byte]))
            else:
                self.surfaces.append(
                    trainer.unk_surface.encode() * (entry.type == _PieceType.UNKNOWN)
                )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length in characters."""
        return max(map(len, self._pieces))

    @property
    def unknown_score(self) -> float:
        """The score of an out-of-vocabulary character, which is encoded with byte fallback."""
        min_score = min(score for _, score in self._pieces.values())
        return 0.0 if self.is_bpe else min_score - _UNKNOWN_PENALTY

    def joined_characters(self) -> set[tuple[int, int]]:
        """Return the pairs of code points that are adjacent in at least one piece."""
        return {pair for piece in self._pieces for pair in pairwise(map(ord, piece))}

    def serialized_for_words(self) -> bytes:
        """Serialize the model with the dummy prefix disabled, for encoding text fragments."""
        proto = ModelProto.FromString(self._proto.SerializeToString())
        proto.normalizer_spec.add_dummy_prefix = False
        return proto.SerializeToString()

    def piece_rows(self) -> list[dict]:
        """Return the pieces as `PIECE_SCHEMA` rows, with literal spaces instead of `SPACE_MARK`.

        For a unigram model, `score` is the log probability. BPE scores only define the merge order:
        `merged_at` is the piece's merge rank, and `seams[k]` is the rank of the merge across the
        boundary after its first k characters. Pieces that are unreachable by merging are omitted.
        """
        scores = sorted({score for _, score in self._pieces.values()}, reverse=True)
        rank_by_score = {score: rank for rank, score in enumerate(scores)}
        merge_ranks = {
            piece: rank_by_score[score] for piece, (_, score) in self._pieces.items()
        }
        rows = []
        for piece, (piece_id, score) in self._pieces.items():
            row = {"piece": piece, "id": piece_id}
            if not self.is_bpe:
                rows.append(row | {"score": score})
            elif boundary_ranks := _compute_boundary_merge_ranks(piece, merge_ranks):
                rows.append(
                    row
                    | {
                        "score": 0.0,
                        "merged_at": merge_ranks[piece],
                        "seams": boundary_ranks,
                    }
                )
        return rows


def _compute_boundary_merge_ranks(
    piece: str, merge_ranks: dict[str, int]
) -> list[int] | None:
    """Run BPE on a piece and return each boundary's merge rank, or None if the piece is unreachable."""
    boundary_ranks = [NEVER_MERGED] * (len(piece) + 1)
    boundaries = list(range(len(piece) + 1))
    previous_rank = 0
    while len(boundaries) > 2:
        rank, boundary = min(
            (merge_ranks.get(piece[start:stop], NEVER_MERGED), boundary)
            for start, boundary, stop in zip(
                boundaries, boundaries[1:], boundaries[2:], strict=False
            )
        )
        if rank == NEVER_MERGED:
            return None
        if rank < previous_rank:
            raise ValueError(
                f"the piece {piece!r} is ranked before one of its own parts"
            )
        boundary_ranks[boundary] = previous_rank = rank
        boundaries.remove(boundary)
    return boundary_ranks
