"""Pretrained tokenizer files, loaded once on the driver and sent to the executors."""

import os
from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary, with the word boundary marker replaced by a space.

    ``ids`` and ``scores`` cover the regular pieces. ``byte_ids`` maps each byte value to its fallback
    piece id, and is empty if the model has no byte fallback. ``size`` includes control pieces.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    size: int

    @classmethod
    def read(cls, model_file: str) -> "Vocabulary":
        model = SentencePieceProcessor(model_file=model_file)
        ids, byte_ids = {}, {}
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                byte_ids[int(piece.strip("<>"), 16)] = piece_id
            elif not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                ids[piece.replace("▁", " ")] = piece_id
        scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
        return cls(ids, scores, byte_ids, model.get_piece_size())
