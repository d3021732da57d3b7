"""Compute exact token counts in one pass without a shuffle, using a two-tier lookup of pre-token lengths.

The first tier is a broadcast hash table of frequent pre-tokens. Misses fall back to the worker's caching encoder.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staycast.llm.batches import WorkerSingleton, Texts, row_sums, with_arrow_columns
from staycast.llm.id_cache import MAX_CACHED_BYTES
from staycast.llm.pretokens import TOKEN_ID_DTYPE, CachingEncoder
from staycast.llm.words import hash_ranges

TABLE_SLOTS = 2**19
MAX_TABLE_ENTRIES = 2**17
SAMPLE_DOCUMENTS = 4096
_MAX_SAMPLED_BYTES = 8192


def _slots(pre_tokens: pa.Array) -> np.ndarray:
    data, bounds = Texts.of(pre_tokens)
    return hash_ranges(data, bounds[:-1], bounds[1:]) % TABLE_SLOTS


def _encoded_lengths(encoder: CachingEncoder, pre_tokens: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(encoder.packed_ids(pre_tokens)).to_numpy()
        // TOKEN_ID_DTYPE.itemsize
    )


class TokenLengthTable(NamedTuple):
    """A hash table mapping pre-tokens to their token counts, stored as three flat arrays totalling at most 12 MB.

    Each slot holds an entry index. Unused slots point to entry 0, the empty pre-token.
    """

    slots: np.ndarray
    pre_tokens: pa.Array
    lengths: np.ndarray

    def find(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return each pre-token's token count, or -1 on a miss. Compares the bytes to rule out hash collisions."""
        entries = self.slots[_slots(pre_tokens)]
        is_hit = pc.equal(self.pre_tokens.take(entries), pre_tokens).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_hit, self.lengths[entries].astype(np.int64), -1)


def build_length_table(
    docs: DataFrame, tokenizer: Tokenizer, sample_size: int = SAMPLE_DOCUMENTS
) -> TokenLengthTable:
    """Build a table of the most frequent pre-tokens in at most ``sample_size`` random documents of up to 8 kB.

    The sample affects only the first tier's hit rate, never the token counts.
    """
    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    sample_rows = sample.filter(F.octet_length("text") <= _MAX_SAMPLED_BYTES).take(
        sample_size
    )
    encoder = CachingEncoder(tokenizer.to_str())
    pre_tokens = encoder.split(
        Texts.of(pa.array([row[0] for row in sample_rows], pa.large_string()))
    )

    ranked = pre_tokens.distinct.take(
        np.argsort(-np.bincount(pre_tokens.sequence), kind="stable")[:MAX_TABLE_ENTRIES]
    )
    ranked = ranked.filter(pc.less_equal(pc.binary_length(ranked), MAX_CACHED_BYTES))
    occupied_slots, most_frequent = np.unique(_slots(ranked), return_index=True)
    slots = np.zeros(TABLE_SLOTS, np.int32)
    slots[occupied_slots] = np.arange(1, len(occupied_slots) + 1)
    entries = pa.concat_arrays(
        [pa.array([b""], ranked.type), ranked.take(most_frequent)]
    )
    return TokenLengthTable(
        slots, entries, _encoded_lengths(encoder, entries).astype(np.uint16)
    )


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, table: TokenLengthTable | None = None
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, without added special tokens.

    ``table`` is built from ``docs`` if omitted. If it is provided, ``docs`` may be a streaming DataFrame.

    Null or empty text has 0 tokens. Each row is counted independently, regardless of its id or length. Other columns
    pass through, except that an existing ``n_tokens`` column is replaced. Empty input gives empty output.
    """
    spark = docs.sparkSession
    length_table = WorkerSingleton(
        spark, TokenLengthTable, *(table or build_length_table(docs, tokenizer))
    )
    encoder = WorkerSingleton(spark, CachingEncoder, tokenizer.to_str())

    def compute(texts: pa.Array) -> list[np.ndarray]:
        pre_tokens = encoder.get().split(Texts.of(texts))
        lengths = length_table.get().find(pre_tokens.distinct)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = _encoded_lengths(
            encoder.get(), pre_tokens.distinct.take(misses)
        )
        return [row_sums(lengths[pre_tokens.sequence], pre_tokens.bounds)]

    return with_arrow_columns(docs, compute, "n_tokens long", "text")
