"""Vectorized word splitting and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import xxhash

from staycast.llm.batches import Texts

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_VECTORISED_BYTES = 32


class WordSpans(NamedTuple):
    """Byte ranges in a :class:`Texts` batch. The slice ``bounds[i]:bounds[i + 1]`` selects the ranges of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)


def find_runs(mask: np.ndarray, bounds: np.ndarray) -> WordSpans:
    """Find the maximal runs of true values in ``mask``, splitting them at ``bounds``."""
    padded = np.concatenate([[False], mask, [False]])
    is_boundary = padded[1:] != padded[:-1]
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary & padded[1:])
    return WordSpans(
        starts,
        np.flatnonzero(is_boundary & padded[:-1]),
        np.searchsorted(starts, bounds),
    )


def split_words(texts: Texts) -> WordSpans:
    """Split texts on ASCII whitespace and return the word spans."""
    return find_runs(~is_whitespace(texts.data), texts.bounds)


def find_line_starts(
    texts: Texts, words: WordSpans, min_newlines: int = 1
) -> np.ndarray:
    """Return the indices of words that start a text or follow at least ``min_newlines`` line breaks."""
    next_word_indices = np.searchsorted(
        words.starts, np.flatnonzero(texts.data == ord("\n"))
    )
    is_line_start = (
        np.bincount(next_word_indices, minlength=len(words.starts) + 1) >= min_newlines
    )
    is_line_start[words.bounds] = True
    return np.flatnonzero(is_line_start[:-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Short ranges use a vectorized path, eight bytes at a time."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GAMMA
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _VECTORISED_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    hashes[pending] = np.array(
        [xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]]) for i in pending],
        np.uint64,
    )
    return hashes


def hash_words(texts: Texts, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each word, ignoring ASCII case."""
    return hash_ranges(lower_ascii(texts.data), words.starts, words.ends)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, in O(log(window_size)) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes[:-step] * _GAMMA + hashes[step:])
        current_size += step
    return hashes


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[is_run_start(values)]
