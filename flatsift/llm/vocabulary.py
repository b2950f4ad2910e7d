"""Load pretrained tokenizer vocabularies. The vocabulary is shipped with tasks, so executors do not need the file."""

import os

from sentencepiece import SentencePieceProcessor

# SentencePiece encodes the space before a word as this character.
WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_DEFAULT_MODEL = "piece_bpe_32k.model"


def load_model(path: str = "") -> SentencePieceProcessor:
    """Load the SentencePiece model at `path`, defaulting to the 32,000-piece model in `TOKENIZER_DIR`."""
    return SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
    )


def text_pieces(model: SentencePieceProcessor) -> dict[int, str]:
    """Return the text pieces keyed by ID, excluding control, unknown, unused and byte pieces."""
    exclusion_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    return {
        piece_id: model.id_to_piece(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_excluded(piece_id) for is_excluded in exclusion_checks)
    }
