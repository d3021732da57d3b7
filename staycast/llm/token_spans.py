"""Compute token end offsets in bytes for byte-level and SentencePiece tokenizers.

Both libraries report coarse offsets, aligned to whole characters. When a character is split across tokens, as with
byte-level tokens and byte-fallback pieces, the offsets within it are derived from the tokens' decoded byte lengths.
"""

import os
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from staycast.llm.byte_bpe import bytes_to_unicode

# The character that represents a space in a SentencePiece vocabulary.
_SPACE_MARK = "▁"


class TokenSpans(NamedTuple):
    """A text's token ``ids`` and their end offsets in bytes (``ends``)."""

    ids: np.ndarray
    ends: np.ndarray


def _refine_end_offsets(
    coarse_ends: np.ndarray, is_exact: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Resolve mid-character end offsets by subtracting the intervening tokens' lengths from the next exact offset."""
    is_exact[-1:] = True
    exact_indices = np.flatnonzero(is_exact)
    next_exact = exact_indices[np.cumsum(is_exact) - is_exact]
    cumulative_lengths = np.cumsum(lengths)
    return coarse_ends[next_exact] - (
        cumulative_lengths[next_exact] - cumulative_lengths
    )


class _Vocabulary:
    """The decoded bytes (``spellings``) and byte ``lengths`` of all tokens, indexed by token id."""

    def __init__(self, token_bytes: Sequence[bytes]):
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.lengths = np.array([len(token) for token in token_bytes])


class ByteLevelSpanEncoder(_Vocabulary):
    """Span encoder for a byte-level ``tokenizers`` tokenizer. Special token strings are encoded as plain text."""

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task, but the library would use every core on the machine by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        # Disable the post-processor, which may trim spaces from the offsets.
        tokenizer.post_processor = None
        char_to_byte = {
            char: bytes([byte]) for byte, char in enumerate(bytes_to_unicode())
        }
        tokens = (
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(max(tokenizer.get_vocab().values()) + 1)
        )
        super().__init__(
            [
                b"".join(char_to_byte.get(char) or char.encode() for char in token)
                for token in tokens
            ]
        )

    def spans(self, prefixed_text: bytes) -> TokenSpans:
        """Return the token spans of a text that is already prefixed with a space."""
        encoding = self._tokenizer.encode(
            prefixed_text.decode(), add_special_tokens=False
        )
        ids, (starts, ends) = (
            np.array(encoding.ids, int),
            np.array(encoding.offsets, int).reshape(-1, 2).T,
        )
        char_starts = np.append(
            np.flatnonzero(np.frombuffer(prefixed_text, np.uint8) & 0xC0 != 0x80),
            len(prefixed_text),
        )
        ends_on_char_boundary = ends <= np.roll(starts, -1)
        return TokenSpans(
            ids,
            _refine_end_offsets(
                char_starts[ends], ends_on_char_boundary, self.lengths[ids]
            ),
        )


class SentencePieceSpanEncoder(_Vocabulary):
    """Span encoder for a SentencePiece model that adds its own leading space (dummy prefix) to each text."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        super().__init__(
            [
                self._decoded(token_id)
                for token_id in range(self._model.get_piece_size())
            ]
        )

    def _decoded(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace(_SPACE_MARK, " ").encode()

    def spans(self, prefixed_text: bytes) -> TokenSpans:
        """Return the token spans of a space-prefixed text. The model reports a character's span on its last byte."""
        pieces = self._model.encode(prefixed_text[1:], return_type="proto").pieces
        records = np.fromiter(
            ((piece.id, piece.begin, piece.end) for piece in pieces),
            "i8, i8, i8",
            len(pieces),
        )
        ids, begins, ends = records.view(np.int64).reshape(-1, 3).T
        return TokenSpans(
            ids, _refine_end_offsets(ends + 1, ends > begins, self.lengths[ids])
        )
