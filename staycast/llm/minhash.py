"""MinHash near-duplicate detection: fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017), LSH and verification.

Only each document's band hashes are shuffled, so the cost scales with the document count rather than the word count.
Documents that match in a band share a bucket, and get an edge if their full shingle sets meet the similarity threshold.

Buckets are never expanded into all pairs unconditionally. Identical sets are deduplicated first. Each remaining set is
then compared with one pivot from its buckets, which connects a large cluster of near duplicates in linear time. If a
bucket still spans several components, its cross-component pairs are compared. If there are too many of those, as when
boilerplate dominates a band, the bucket's documents go through an exact prefix-filter join instead. Either way, no pair
that shares a bucket is missed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.batches import Texts, to_list_array, with_arrow_columns
from staycast.llm.components import connected_components
from staycast.llm.documents import with_unique_key, join_lookup, select_keyed_texts
from staycast.llm.jaccard import SimilarityConfig, similarity_groups
from staycast.llm.shingles import compute_shingle_sets
from staycast.llm.words import mix64
from staycast.operators.joins import join_skewed
from staycast.sources.scratch import stage_table, stage_with_cleanup

# Buckets with more cross-component pairs than this fall back to the exact join. This does not affect the result.
MAX_PAIRS_PER_BUCKET = 64
_SETS_PER_BATCH = 256
# A sketch coordinate stores a hash in this many low bits, and the round that filled it in the high bits.
_VALUE_BITS = 48


@dataclass(frozen=True)
class LshConfig:
    """LSH banding for a sketch of ``bands * rows`` coordinates. The defaults miss 1 in 8 million pairs at Jaccard 0.8."""

    bands: int = 40
    rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if min(self.bands, self.rows) < 1 or 2 * self.size > 2 ** (64 - _VALUE_BITS):
            raise ValueError(
                "a sketch needs at least one band and one row, and can have at most 32,768 coordinates"
            )

    @property
    def size(self) -> int:
        return self.bands * self.rows

    def miss_chance(self, jaccard: float) -> float:
        """Return the probability that two sets with this similarity share no band, assuming independent coordinates."""
        return (1 - jaccard**self.rows) ** self.bands


def compute_sketches(sets: list[np.ndarray], size: int, seed: int = 0) -> np.ndarray:
    """Sketch each non-empty set as ``size`` coordinates. The fraction of matching coordinates estimates Jaccard similarity.

    In each round, every element hashes to a bin and a value, and a bin keeps the minimum value from its earliest round.
    After ``size`` rounds, each further round sends all elements to one fixed bin, so every bin gets filled. A set is done
    once all its bins are filled, which takes one round for a long text and ``size * log(size)`` hashes for a short one.
    """
    unfilled = np.iinfo(np.uint64).max
    sketches = np.full((len(sets), size), unfilled)
    elements = np.concatenate(sets).view(np.uint64)[:, None]
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    start_round = 0
    salt = mix64(np.array([seed], np.uint64))
    while len(set_ids):
        # Later rounds never overwrite earlier ones, so batching rounds does not change the sketch.
        rounds = np.arange(
            start_round,
            min(start_round + 1 + start_round // 2, 2 * size),
            dtype=np.uint64,
        )
        hashes = mix64(elements ^ mix64(rounds + salt))
        random_bins = (hashes >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
        bins = np.where(rounds < size, random_bins, rounds % np.uint64(size)).view(
            np.int64
        )
        values = rounds << np.uint64(_VALUE_BITS) | mix64(hashes) >> np.uint64(
            64 - _VALUE_BITS
        )
        np.minimum.at(
            sketches.ravel(), (set_ids[:, None] * size + bins).ravel(), values.ravel()
        )
        is_active = (sketches == unfilled).any(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        start_round = start_round + len(rounds)
    return sketches


def _band_hashes(sets: list[np.ndarray], lsh_config: LshConfig) -> np.ndarray:
    """Compute one hash per set and band. The band index is hashed in so that different bands never share a bucket."""
    coordinates = compute_sketches(sets, lsh_config.size, lsh_config.seed).reshape(
        len(sets), lsh_config.bands, lsh_config.rows
    )
    hashes = np.arange(lsh_config.bands, dtype=np.uint64)
    for row in range(lsh_config.rows):
        hashes = mix64(mix64(hashes) + coordinates[:, :, row])
    return hashes.ravel().view(np.int64)


def _sketch_documents(
    corpus: DataFrame, width: int, lsh_config: LshConfig
) -> DataFrame:
    """Return each document's ``key``, ``doc_id``, shingle set ``size`` and ``digest``, and LSH ``buckets``."""

    def sketch_batch(column: pa.Array) -> list:
        sets = compute_shingle_sets(Texts.of(column), width)
        sizes = np.array([len(shingles) for shingles in sets])
        non_empty = [shingles for shingles in sets if len(shingles)]
        chunks = [
            _band_hashes(non_empty[i : i + _SETS_PER_BATCH], lsh_config)
            for i in range(0, len(non_empty), _SETS_PER_BATCH)
        ]
        offsets = np.append(0, np.cumsum(sizes > 0)) * lsh_config.bands
        buckets = to_list_array(
            np.concatenate([np.empty(0, np.int64), *chunks]), offsets
        )
        return [
            sizes,
            pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets]),
            buckets,
        ]

    docs = corpus.select("key", "row.doc_id", "row.text")
    return stage_table(
        with_arrow_columns(
            docs, sketch_batch, "size long, digest binary, buckets array<long>", "text"
        ).drop("text")
    )


def _find_duplicate_sets(sketches: DataFrame) -> DataFrame:
    """Map each ``key`` with a duplicate shingle set to the ``first`` document with that set."""
    non_empty = sketches.filter("size > 0").select("key", "digest")
    duplicates = (
        non_empty.groupBy("digest")
        .agg(F.min("key").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return stage_table(
        join_skewed(non_empty, duplicates, "digest")
        .filter("key != first")
        .select("key", "first")
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per ``key`` and ``bucket``, with the set ``size`` and bucket member count ``n``, where ``n > 1``."""
    entries = sketches.select("key", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = stage_table(
        entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    )
    return stage_table(join_lookup(entries, shared_buckets, "bucket", "inner"))


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batch(column: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [
                    shingles.tobytes()
                    for shingles in compute_shingle_sets(Texts.of(column), width)
                ],
                pa.binary(),
            )
        ]

    return stage_table(
        with_arrow_columns(texts, shingle_batch, "shingles binary", "text").select(
            "key", "shingles"
        )
    )


def _confirmed(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate key pairs (``a``, ``b``) whose full shingle sets meet the similarity threshold."""

    def meets_threshold(*buffers: bytes) -> bool:
        left, right = (np.frombuffer(buffer, np.int64) for buffer in buffers)
        return similarity.suffices(
            len(np.intersect1d(left, right, assume_unique=True)), len(left) + len(right)
        )

    def verify_batch(left_sets: pa.Array, right_sets: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                map(meets_threshold, left_sets.to_pylist(), right_sets.to_pylist()),
                pa.bool_(),
            )
        ]

    pairs = stage_table(pairs)
    pairs_with_left = join_lookup(sets.toDF("a", "left"), pairs, "a", "inner")
    joined = join_skewed(
        pairs_with_left,
        join_lookup(sets.toDF("b", "right"), pairs, "b", "left_semi"),
        "b",
    )
    return stage_table(
        with_arrow_columns(joined, verify_batch, "is_link boolean", "left", "right")
        .filter("is_link")
        .select("a", "b")
    )


def _passes_length_filter(similarity: SimilarityConfig) -> Column:
    return similarity.suffices(
        F.least("size", "other.size"), F.expr("size + other.size")
    )


def _generate_pivot_pairs(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each set with the most frequent pivot across its buckets. A bucket's pivot is its highest-degree member.

    The original of many near duplicates is in the largest bucket of every band, so it has the highest total bucket size.
    """
    degrees = stage_table(
        entries.groupBy("key").agg(F.sum(F.col("n") - 1).alias("reach"))
    )
    pivot_expr = F.max(F.struct("reach", "key", "size")).alias("other")
    pivots = stage_table(
        join_lookup(entries, degrees, "key").groupBy("bucket").agg(pivot_expr)
    )
    candidates = join_lookup(entries, pivots, "bucket").filter(
        (F.col("key") != F.col("other.key")) & _passes_length_filter(similarity)
    )
    pair_counts = candidates.groupBy(F.col("key").alias("a"), "other").count()
    return pair_counts.groupBy("a").agg(
        F.max(F.struct("count", "other"))["other"]["key"].alias("b")
    )


def _find_unresolved_entries(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Return entries of multi-component buckets, with their ``component`` and the cross-component pair count ``n_pairs``."""
    labelled = join_lookup(entries, components.toDF("key", "component"), "key")
    labelled = labelled.withColumn("component", F.coalesce("component", "key"))
    n_cross_pairs = F.expr("(pow(sum(count), 2) - sum(pow(count, 2))) / 2 AS n_pairs")
    bucket_stats = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(n_cross_pairs, F.count("*").alias("n_groups"))
    )
    return stage_table(
        join_lookup(
            labelled,
            stage_table(bucket_stats.filter("n_groups > 1")),
            "bucket",
            "inner",
        )
    )


def _generate_cross_component_pairs(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    other_entries = entries.select(
        "bucket", F.struct("key", "size", "component").alias("other")
    )
    candidates = entries.join(other_entries, "bucket").filter(
        F.expr("key < other.key AND component != other.component")
    )
    return (
        candidates.filter(_passes_length_filter(similarity))
        .selectExpr("key AS a", "other.key AS b")
        .distinct()
    )


def _find_components(
    entries: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the connected components of the similarity graph over sets that share a bucket."""

    def select_texts(subset: DataFrame) -> DataFrame:
        return join_lookup(
            texts, stage_table(subset.select("key").distinct()), "key", "left_semi"
        )

    sets = _build_shingle_sets(select_texts(entries), similarity.width)
    pivot_components = connected_components(
        _confirmed(_generate_pivot_pairs(entries, similarity), sets, similarity)
    )
    unresolved = _find_unresolved_entries(entries, pivot_components)
    is_oversized = F.col("n_pairs") > MAX_PAIRS_PER_BUCKET
    edges = pivot_components.union(
        _confirmed(
            _generate_cross_component_pairs(
                unresolved.filter(~is_oversized), similarity
            ),
            sets,
            similarity,
        )
    )
    if unresolved.filter(is_oversized).count():
        groups = similarity_groups(
            stage_table(select_texts(unresolved.filter(is_oversized))).toDF(
                "doc_id", "text"
            ),
            similarity,
        )
        edges = edges.union(
            groups.filter("doc_id != component_id").select("doc_id", "component_id")
        )
    return connected_components(edges)


def _find_duplicate_keys(
    corpus: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``key`` of every document that is not the ``first`` in its component."""
    exact_duplicates = _find_duplicate_sets(sketches)
    entries = _find_shared_buckets(
        join_lookup(sketches, exact_duplicates, "key", "left_anti")
    )
    components = _find_components(entries, select_keyed_texts(corpus), similarity)
    labelled_duplicates = join_lookup(
        exact_duplicates, components.toDF("first", "component"), "first"
    )
    return components.toDF("key", "first").union(
        labelled_duplicates.select("key", F.coalesce("component", "first"))
    )


def find_minhash_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    lsh_config: LshConfig = LshConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each document.

    Every edge is verified on the full shingle sets of the untruncated texts, so there are no false positives. The false
    negative rate is about :meth:`LshConfig.miss_chance`. Each component keeps exactly one row, the one with the minimum id.

    A null or wordless text has no shingles and no edges. Rows with null or duplicate ids are treated like any other, so
    one copy of a duplicate row is kept. ``component_id`` is null only if all ids in the component are null. Other columns
    are dropped regardless of name. Empty input returns an empty DataFrame.
    """

    def build_result() -> DataFrame:
        corpus = with_unique_key(docs.select("doc_id", "text"))
        sketches = _sketch_documents(corpus, similarity.width, lsh_config)
        id_lookup = sketches.selectExpr("key AS first", "doc_id AS first_id")
        duplicates = stage_table(
            join_skewed(
                _find_duplicate_keys(corpus, sketches, similarity), id_lookup, "first"
            )
        )
        return join_lookup(sketches, duplicates, "key").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(first_id, doc_id) AS component_id",
            "first IS NULL AS kept",
        )

    return stage_with_cleanup(docs.sparkSession, build_result)


def drop_minhash_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    lsh_config: LshConfig = LshConfig(),
) -> DataFrame:
    """Return the rows kept by :func:`find_minhash_duplicates`, preserving all input columns regardless of name."""
    corpus = with_unique_key(docs)

    def find_keys_to_drop() -> DataFrame:
        return _find_duplicate_keys(
            corpus, _sketch_documents(corpus, similarity.width, lsh_config), similarity
        ).select("key")

    return join_lookup(
        corpus,
        stage_with_cleanup(docs.sparkSession, find_keys_to_drop),
        "key",
        "left_anti",
    ).select("row.*")
