"""Tokenize Arrow batches with the ``tokenizers`` library, encoding each distinct pre-token only once.

A BPE tokenizer splits a text into pre-tokens and encodes each independently. Most split points can be found with a few
vectorized comparisons, and most pre-tokens repeat. Each span between two split points is passed to the tokenizer, which
applies any remaining splits, so the token ids are identical to those from encoding the whole text.
"""

import os
import string
from collections.abc import Iterable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from staycast.llm.batches import Texts
from staycast.llm.id_cache import MAX_CACHED_PRE_TOKENS, TokenIdCache
from staycast.llm.words import lower_ascii

TOKEN_ID_DTYPE = np.dtype("<u4")

# Tokenizer output takes about 1 KB per pre-token, so limit the batch size to bound memory use.
_PRE_TOKENS_PER_CALL = 512
_PLAIN_WORD_PATTERN = r"^ \pL+$"
_PROBE_TEXT = (
    "It's  a probe,\tof CUTS: x1.5 (y)\n\nnaïve café; Σ's 語 end!?\n  next  one "
)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a tokenizer file's path on the submitting machine. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, name)


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens. Text ``i`` is ``distinct.take(sequence[bounds[i] : bounds[i + 1]])``."""

    distinct: pa.Array
    sequence: np.ndarray
    bounds: np.ndarray


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of characters known not to be whitespace, valid at the last byte of each character."""
    visible = data > 0x20
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    visible[1:] &= data[:-1] != 0xC2
    visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return visible


def _is_latin_letter_byte(data: np.ndarray) -> np.ndarray:
    """Flag bytes of ASCII and Latin-1 letters. All characters with lead byte C3 are letters except U+00D7 and U+00F7."""
    lowered = lower_ascii(data)
    is_letter = (lowered >= ord("a")) & (lowered <= ord("z"))
    lead_indices = np.flatnonzero(data[:-1] == 0xC3)
    next_bytes = data[lead_indices + 1]
    lead_indices = lead_indices[
        (next_bytes & 0xC0 == 0x80) & (next_bytes != 0x97) & (next_bytes != 0xB7)
    ]
    is_letter[lead_indices] = is_letter[lead_indices + 1] = True
    return is_letter


def _packed(ids: Iterable[int], offsets: np.ndarray) -> pa.Array:
    return Texts(
        np.fromiter(ids, TOKEN_ID_DTYPE).view(np.uint8),
        offsets * TOKEN_ID_DTYPE.itemsize,
    ).to_arrow()


class CachingEncoder:
    """A tokenizer with a bounded cache of token ids by pre-token. It does not add special tokens or truncate.

    Falls back to encoding whole texts if pre-splitting changes the token ids of a probe text.
    """

    def __init__(self, tokenizer_json: str, max_cached: int = MAX_CACHED_PRE_TOKENS):
        # Spark allocates one core per task, but the library uses every core on the machine by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._cache = TokenIdCache(max_cached)

        special_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        delimiters = set(string.punctuation + "\n").difference("'", *special_tokens)
        self._ends_word = np.isin(
            np.arange(256), [ord(delimiter) for delimiter in delimiters]
        )
        self._may_cut = True
        probe = _PROBE_TEXT + "".join(
            f"a{token} b  {token}  c" for token in special_tokens
        )
        presplit_ids = self.encode(Texts.of(pa.array([probe])))[0].tolist()
        self._may_cut = (
            presplit_ids == self.tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def split(self, texts: Texts) -> PreTokens:
        """Split texts at guaranteed pre-token boundaries.

        These fall before a space that follows a non-whitespace character, between a letter and the punctuation after
        it, and between a single newline and the letter after it.
        """
        data = texts.data
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            visible = is_visible(data)
            is_boundary[1:-1] = visible[:-1] & (data[1:] == 0x20)
            is_letter = _is_latin_letter_byte(data)
            word_ends = (
                np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & ~is_boundary[1:-1]) + 1
            )
            is_boundary[word_ends] = self._ends_word[data[word_ends]]
            line_starts = np.flatnonzero(data[1:-1] == ord("\n")) + 2
            is_boundary[line_starts] = visible[line_starts - 2] & is_letter[line_starts]
        is_boundary[texts.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        encoded = Texts(data, offsets).to_arrow().dictionary_encode()
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(offsets, texts.bounds),
        )

    def packed_ids(self, pre_tokens: pa.Array) -> pa.Array:
        """Return each pre-token's token ids as the raw bytes of a :data:`TOKEN_ID_DTYPE` array."""
        cached = self._cache.find(pre_tokens)
        if not cached.null_count:
            return cached
        cache_misses = pre_tokens.filter(cached.is_null())
        encoded = self._from_library(cache_misses)
        self._cache.add(cache_misses, encoded)
        return pc.replace_with_mask(cached, cached.is_null(), encoded)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        pre_tokens = self.split(texts)
        packed = Texts.of(
            self.packed_ids(pre_tokens.distinct).take(pre_tokens.sequence)
        )
        return (
            packed.data.view(TOKEN_ID_DTYPE),
            packed.bounds[pre_tokens.bounds] // TOKEN_ID_DTYPE.itemsize,
        )

    def _from_library(self, pre_tokens: pa.Array) -> pa.Array:
        is_plain_word = pc.match_substring_regex(
            pre_tokens.view(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        packed = pa.nulls(len(pre_tokens), pa.large_binary())
        for mask, encode in (
            (is_plain_word, self._as_one_text),
            (pc.invert(is_plain_word), self._one_by_one),
        ):
            texts = [
                raw.decode(errors="replace")
                for raw in pre_tokens.filter(mask).to_numpy(zero_copy_only=False)
            ]
            chunks = [
                encode(texts[i : i + _PRE_TOKENS_PER_CALL])
                for i in range(0, len(texts), _PRE_TOKENS_PER_CALL)
            ]
            if chunks:
                packed = pc.replace_with_mask(packed, mask, pa.concat_arrays(chunks))
        return packed

    def _as_one_text(self, words: list[str]) -> pa.Array:
        """Encode plain words as one string to halve the cost, or individually if the tokenizer splits them differently."""
        encoding = self.tokenizer.encode("".join(words), add_special_tokens=False)
        word_ids = encoding.word_ids
        if not self._may_cut or word_ids[-1:] != [len(words) - 1]:
            return self._one_by_one(words)
        return _packed(
            encoding.ids, np.searchsorted(word_ids, np.arange(len(words) + 1))
        )

    def _one_by_one(self, texts: list[str]) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return _packed(
            chain.from_iterable(ids), np.cumsum([0, *map(len, ids)], dtype=np.int64)
        )
