"""Byte-level BPE: encode text to token ids and offsets, and decode ids back to text. Neither requires a shuffle."""

import base64
import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from staycast.llm.batches import (
    WorkerSingleton,
    Texts,
    to_list_array,
    to_struct_list_array,
    with_arrow_columns,
)
from staycast.llm.pretokens import CachingEncoder

# GPT-2 pre-tokenization regex.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next unused code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Merge a token's bytes, lowest rank first, until two parts remain or no further merge applies."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(left + right, math.inf), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@lru_cache(maxsize=2)
def _tokenizer_json_from_ranks(rank_file: bytes, pattern: str) -> str:
    lines = filter(None, map(bytes.split, rank_file.splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    byte_to_char = bytes_to_unicode()
    token_strings = {
        token: "".join(byte_to_char[byte] for byte in token) for token in ranks
    }
    splits = (_find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
    merges = [
        (token_strings[parts[0]], token_strings[parts[1]])
        for parts in splits
        if len(parts) == 2
    ]

    vocabulary = {token_strings[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), byte_level]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def tokenizer_from_ranks(path: str | Path, pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """Load a tokenizer from a ``.tiktoken`` rank file. It matches tiktoken's ids and has no special tokens."""
    return Tokenizer.from_str(
        _tokenizer_json_from_ranks(Path(path).read_bytes(), pattern)
    )


class _ByteCodec(CachingEncoder):
    """Encoder that also decodes token ids to bytes by inverting the byte-to-unicode mapping."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        id_to_bytes = {
            token_id: (
                token.encode()
                if token_id in added_tokens
                else bytes(char_to_byte[char] for char in token)
            )
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        self._unknown = max(id_to_bytes) + 1
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        self._bytes = pa.array(
            [id_to_bytes.get(i, replacement) for i in range(self._unknown + 1)],
            pa.large_binary(),
        )

    def spell(self, ids: np.ndarray) -> Texts:
        """Return the bytes for each token id."""
        return Texts.of(
            self._bytes.take(
                np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
            )
        )


def _concat_tokens(tokens: Texts, bounds: np.ndarray) -> pa.Array:
    return Texts(tokens.data, tokens.bounds[bounds]).to_arrow()


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    offsets: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each full text into an ``ids`` column. The tokenizer must be byte-level, with no normalization.

    ``offsets`` adds each token's ``start`` and ``end`` in code points; a character split across tokens is in each span.
    ``round_trip`` adds the same ``decoded`` column as :func:`decode`, without sending the ids to Python again.

    Null or empty text produces no ids. Rows are encoded independently regardless of id or length. Existing columns are
    preserved unless they share a name with an output column. Empty input produces empty output.
    """
    codec = WorkerSingleton(docs.sparkSession, _ByteCodec, tokenizer.to_str())

    def encode_chunk(column: pa.Array) -> list[pa.Array]:
        texts = Texts.of(column)
        ids, bounds = codec.get().encode(texts)
        outputs = [to_list_array(ids.view(np.int32), bounds)]
        tokens = codec.get().spell(ids) if offsets or round_trip else None
        if offsets:
            start, end = texts.character_spans(tokens.bounds[:-1], tokens.bounds[1:])
            outputs.append(to_struct_list_array(bounds, start=start, end=end))
        if round_trip:
            outputs.append(_concat_tokens(tokens, bounds))
        return outputs

    optional_fields = {
        "offsets array<struct<start: int, end: int>>": offsets,
        "decoded binary": round_trip,
    }
    schema = ", ".join(
        ["ids array<int>", *filter(optional_fields.get, optional_fields)]
    )
    return with_arrow_columns(docs, encode_chunk, schema, F.make_valid_utf8("text"))


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids``, adding the columns ``decoded`` (binary) and ``decoded_text`` (string).

    Token bytes are concatenated first, so characters split across tokens decode correctly. Incomplete UTF-8 sequences
    and null or unknown ids become U+FFFD in the text. Null or empty ``ids`` produce an empty string.
    """
    codec = WorkerSingleton(df.sparkSession, _ByteCodec, tokenizer.to_str())

    def decode_chunk(ids: pa.Array) -> list[pa.Array]:
        bounds = np.concatenate(
            [[0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())]
        )
        return [
            _concat_tokens(
                codec.get().spell(ids.flatten().fill_null(-1).to_numpy()), bounds
            )
        ]

    decoded_df = with_arrow_columns(df, decode_chunk, "decoded binary", "ids")
    return decoded_df.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )
