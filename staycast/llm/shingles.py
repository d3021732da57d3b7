"""Build the word shingle sets of a corpus, each ordered by ascending document frequency.

A shingle is a 56-bit hash. Shingles unique to one set sort first and cannot match anything, so they are only counted,
which prunes most of the corpus. The others store their frequency in the byte above the hash, so sorting the integers
puts the rarest first.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.batches import (
    WorkerSingleton,
    Texts,
    iter_keyed_texts,
    to_list_array,
    to_struct_list_array,
    with_arrow_columns,
)
from staycast.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    BucketShuffle,
    choose_bucket_count,
)
from staycast.llm.words import (
    hash_windows,
    hash_words,
    is_run_start,
    sorted_distinct,
    split_words,
)

# Shingles whose ``crowds`` counts sum to at least this are salted. Their number is capped as the list is broadcast.
MIN_HOT_COUNT = 500
MAX_HOT_SHINGLES = 2**20

_HASH_BITS = 56
_MIN_HOT_CANDIDATE_COUNT = 3
_POSTING_FIELDS = (("shingle", "<i8"), ("key", "<i8"), ("size", "<i4"))


def compute_shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingles. A text under ``width`` words has one, or none if it has no words."""
    words = split_words(texts)
    hashes = hash_words(texts, words)
    windows = hash_windows(hashes, width)
    shingles_per_text = (
        (
            windows[start : end - width + 1]
            if end - start >= width
            else hash_windows(hashes[start:end], end - start)
        )
        for start, end in pairwise(words.bounds.tolist())
    )
    return [
        sorted_distinct((shingles >> (64 - _HASH_BITS)).view(np.int64))
        for shingles in shingles_per_text
    ]


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with the ``size`` and 128-bit ``digest`` of its shingle set.

    In the first row of each chunk, ``crowds`` lists the hot-key candidates: shingles shared by several of its texts.
    """

    def compute(column: pa.Array) -> list:
        sets = compute_shingle_sets(Texts.of(column), width)
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        is_hot_candidate = counts >= _MIN_HOT_CANDIDATE_COUNT
        candidate_bounds = np.append(0, np.full(len(sets), is_hot_candidate.sum()))
        return [
            np.array([len(shingle_set) for shingle_set in sets]),
            pa.array([xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets]),
            to_struct_list_array(
                candidate_bounds,
                shingle=shingles[is_hot_candidate],
                n=counts[is_hot_candidate],
            ),
        ]

    schema = "size long, digest binary, crowds array<struct<shingle: long, n: long>>"
    return with_arrow_columns(docs, compute, schema, "text").drop("text")


class _HotShingles:
    """Lookup table of the shingles that are too frequent for one bucket, with their estimated frequencies."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray):
        order = np.argsort(shingles)
        self._shingles = shingles[order]
        self._counts = counts[order]
        self._possible = np.zeros(1 << (16 * len(shingles)).bit_length(), bool)
        self._possible[shingles & (len(self._possible) - 1)] = True

    def counts(self, shingles: np.ndarray) -> np.ndarray:
        """Return the estimated count of each shingle, or 0 if it is not hot."""
        counts = np.zeros(len(shingles), np.int64)
        candidates = np.flatnonzero(
            self._possible[shingles & (len(self._possible) - 1)]
        )
        positions = np.searchsorted(self._shingles, shingles[candidates], "right") - 1
        counts[candidates] = np.where(
            self._shingles[positions] == shingles[candidates],
            self._counts[positions],
            0,
        )
        return counts


def _find_hot_shingles(set_stats: DataFrame) -> WorkerSingleton[_HotShingles]:
    candidates = (
        set_stats.select(F.inline("crowds"))
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    hot = (
        candidates.filter(F.col("n") >= MIN_HOT_COUNT)
        .orderBy(F.desc("n"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    return WorkerSingleton(
        set_stats.sparkSession,
        _HotShingles,
        hot["shingle"].to_numpy(),
        hot["n"].to_numpy(),
    )


def _quantize_frequencies(frequencies: np.ndarray) -> np.ndarray:
    """Quantize frequencies to a 127-step log scale and shift them above the hash bits."""
    return np.minimum(4 * np.log2(frequencies), 127).astype(np.int64) << _HASH_BITS


def build_frequency_ordered_sets(
    texts: DataFrame, set_stats: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``key``, ``size`` and ``shared`` for each text with enough shared shingles to reach the threshold.

    ``shared`` holds the set's non-unique shingles, rarest first. ``set_stats`` is the :func:`describe_sets` output for
    these texts and their duplicates. One shuffle groups by shingle, and a much smaller one regroups by document.
    """
    spark = texts.sparkSession
    hot_shingles = _find_hot_shingles(set_stats)
    shuffle = BucketShuffle(
        _POSTING_FIELDS,
        choose_bucket_count(spark, set_stats.agg(F.sum("size")).first()[0] or 0),
    )

    def iter_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for keys, chunk in iter_keyed_texts(batches):
            sets = compute_shingle_sets(chunk, width)
            sizes = [len(shingle_set) for shingle_set in sets]
            shingle = np.concatenate(sets)
            key = np.repeat(keys, sizes)
            salted = np.where(
                hot_shingles.get().counts(shingle) > 0, shingle ^ key, shingle
            )
            yield shuffle.records(
                salted, shingle=shingle, key=key, size=np.repeat(sizes, sizes)
            )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = np.concatenate(list(shuffle.unpack(batches)))
        shingles, inverse, counts = np.unique(
            postings["shingle"], return_inverse=True, return_counts=True
        )
        hot_counts = hot_shingles.get().counts(shingles)
        frequencies = np.where(hot_counts > 0, hot_counts, counts)[inverse]
        postings = postings[frequencies > 1]
        frequencies = frequencies[frequencies > 1]
        ranked = postings["shingle"] | _quantize_frequencies(frequencies)
        yield from shuffle.pack(
            [
                shuffle.records(
                    postings["key"],
                    shingle=ranked,
                    key=postings["key"],
                    size=postings["size"],
                )
            ]
        )

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = np.concatenate(list(shuffle.unpack(batches)))
        postings = postings.take(np.argsort(postings["key"]))
        set_starts = np.flatnonzero(is_run_start(postings["key"]))
        n_shared = np.diff(set_starts, append=len(postings))
        sizes = postings["size"][set_starts].astype(np.int64)
        meets_threshold = (
            n_shared * threshold.denominator >= sizes * threshold.numerator
        )
        shared = postings["shingle"][np.repeat(meets_threshold, n_shared)]
        bounds = np.append(0, np.cumsum(n_shared[meets_threshold]))
        for start, end in pairwise(bounds):
            shared[start:end].sort()
        keys = postings["key"][set_starts[meets_threshold]]
        yield pa.record_batch(
            {
                "key": keys,
                "size": sizes[meets_threshold],
                "shared": to_list_array(shared, bounds),
            }
        )

    by_shingle = shuffle.deliver(
        texts.mapInArrow(
            lambda batches: shuffle.pack(iter_postings(batches)), PACKED_RECORDS_SCHEMA
        )
    )
    by_set = shuffle.deliver(
        by_shingle.applyInArrow(count_shingles, PACKED_RECORDS_SCHEMA)
    )
    return by_set.applyInArrow(collect_sets, "key long, size long, shared array<long>")
