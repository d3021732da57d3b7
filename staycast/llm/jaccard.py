"""An exact similarity join on word shingles, using the PPJoin+ filters (Xiao et al., 2008).

Documents with identical shingle sets form an equivalence class, and only its first member is compared. With shingles
sorted rarest first, two sets that meet the threshold must share a shingle within a short prefix, so the join runs on
prefixes. The length and positional filters are join conditions. The suffix filter and exact overlap run once per pair.

Clustering can skip most pairs: the sets sharing a prefix shingle are first paired with a single pivot, which connects
a large group of near-duplicates in linear time. The full join then covers only sets still in different components.

Per-document link counts are computed without materialising pairs as rows. The sets closest to their component's
consensus (the core) are provably all linked and are counted in bulk. For the remaining pairs, each component is split
into blocks, the same join and filters find each set's candidate blocks, and a matrix product compares each block (the
build side) with the sets that may match it (the probe side).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.batches import with_arrow_columns
from staycast.llm.components import connected_components
from staycast.llm.documents import with_unique_key, join_lookup, select_keyed_texts
from staycast.llm.shingles import describe_sets, build_frequency_ordered_sets
from staycast.llm.words import sorted_distinct
from staycast.operators.joins import join_skewed
from staycast.session import shuffles_released
from staycast.sources.scratch import stage_table, stage_with_cleanup

# Resample pivots while the full join would produce more than this many pairs per prefix entry. Below this limit,
# evaluating the filters on all pairs is cheaper than shuffling the prefixes again.
MAX_PAIRS_PER_ENTRY = 128
_SUFFIX_PARTS = 16

# Below this many sets, comparing a component directly is cheaper than computing its consensus. Counts are unaffected.
MIN_SETS_FOR_CORE = 64
# Target block size. Each component is split into enough blocks to stay roughly within these limits.
SETS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 2**19
MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if their sets of ``width``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Words are split on ASCII whitespace, and ASCII case is ignored. A text shorter than ``width`` words is one shingle.
    """

    width: int = 5
    threshold: float = 0.75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that all comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def suffices(
        self, overlap: Column | int, total_size: Column | int
    ) -> Column | bool:
        """Return whether ``overlap`` meets the threshold for two sets whose sizes sum to ``total_size``."""
        return (
            overlap * (self.ratio.numerator + self.ratio.denominator)
            >= total_size * self.ratio.numerator
        )


def suffix_overlap_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Upper-bound the overlap of two sorted sets by splitting both at the same pivots and summing the smaller sizes."""
    split_indices = np.arange(1, _SUFFIX_PARTS) * len(left) // _SUFFIX_PARTS
    left_sizes = np.diff(split_indices, prepend=0, append=len(left))
    right_sizes = np.diff(
        np.searchsorted(right, left[split_indices]), prepend=0, append=len(right)
    )
    return int(np.minimum(left_sizes, right_sizes).sum())


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Score distinct key pairs (``a``, ``b``), adding a ``jaccard`` column that is null below the threshold."""

    def jaccard(left: np.ndarray, right: np.ndarray, total_size: int) -> float | None:
        if not similarity.suffices(suffix_overlap_bound(left, right), total_size):
            return None
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return (
            overlap / (total_size - overlap)
            if similarity.suffices(overlap, total_size)
            else None
        )

    def score_batch(
        left_sets: pa.Array, right_sets: pa.Array, total_sizes: pa.Array
    ) -> list[pa.Array]:
        rows = zip(left_sets, right_sets, total_sizes.to_pylist(), strict=True)
        return [
            pa.array(
                [
                    jaccard(a.values.to_numpy(), b.values.to_numpy(), n)
                    for a, b, n in rows
                ],
                pa.float64(),
            )
        ]

    pairs = stage_table(pairs)
    left_sets = join_lookup(sets.toDF("a", "size_a", "shared_a"), pairs, "a", "inner")
    right_sets = join_lookup(
        sets.toDF("b", "size_b", "shared_b"), pairs, "b", "left_semi"
    )
    joined = join_skewed(left_sets, right_sets, "b")
    scored = with_arrow_columns(
        joined,
        score_batch,
        "jaccard double",
        "shared_a",
        "shared_b",
        F.expr("size_a + size_b"),
    )
    return stage_table(scored.select("a", "b", "jaccard"))


def _build_prefix_index(
    sets: DataFrame, components: DataFrame | None, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per set and prefix ``shingle``, with its ``component`` and ``rest``, the length from there onward.

    The smaller set of a linked pair needs an even shorter indexing prefix; ``indexed`` flags the entries within it.
    """
    if components is None:
        sets = sets.withColumn("component", F.col("key"))
    else:
        sets = join_lookup(sets, components.toDF("key", "component"), "key")
    num = similarity.ratio.numerator
    denom = similarity.ratio.denominator
    prefix = F.expr(
        f"slice(shared, 1, int(size(shared) - (size * {num} + {denom - 1}) div {denom} + 1))"
    )
    entries = sets.withColumn("n_shared", F.size("shared").cast("long")).select(
        "key",
        "size",
        "n_shared",
        "component",
        F.posexplode(prefix).alias("position", "shingle"),
    )
    n_remaining = F.expr("n_shared - position")
    return entries.select(
        "shingle",
        "key",
        "size",
        F.coalesce("component", "key").alias("component"),
        F.expr("size - n_shared").alias("n_unique"),
        n_remaining.alias("rest"),
        similarity.suffices(n_remaining, 2 * F.col("size")).alias("indexed"),
    )


def _passes_filters(similarity: SimilarityConfig) -> Column:
    """Build the length and positional filter predicate for an entry and the ``other`` entry sharing its shingle."""
    total_size = F.expr("size + other.size")
    return similarity.suffices(
        F.least("size", "other.size"), total_size
    ) & similarity.suffices(F.least("rest", "other.rest"), total_size)


def _generate_pivot_pairs(
    entries: DataFrame, order_by: Sequence[Column], similarity: SimilarityConfig
) -> DataFrame:
    """Pair the sets sharing each prefix shingle with a pivot, the indexed set that sorts first by ``order_by``."""
    pivot = F.min(F.struct(F.struct(*order_by), "key", "size", "rest", "component"))
    pivots = entries.filter("indexed").groupBy("shingle").agg(pivot.alias("other"))
    candidates = join_skewed(entries, pivots, "shingle").filter(
        "component != other.component"
    )
    return _deduplicate_pairs(candidates.filter(_passes_filters(similarity)))


def _generate_candidate_pairs(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all cross-component pairs that pass the filters.

    Entries are first joined to best-case bounds per shingle and component. This prunes an entry's own component, and
    any component that cannot pass the filters, before joining to individual members.
    """
    index = entries.filter("indexed").select(
        "shingle",
        F.col("component").alias("target"),
        F.struct("key", "size", "rest").alias("other"),
    )
    component_bounds = index.groupBy("shingle", "target").agg(
        F.min("other.size").alias("least_size"), F.max("other.rest").alias("most_rest")
    )
    probes = (
        join_skewed(entries, component_bounds, "shingle")
        .filter("component != target AND least_size <= size")
        .filter(
            similarity.suffices(
                F.least("rest", "most_rest"), F.expr("size + least_size")
            )
        )
    )
    candidates = join_skewed(probes, index, ["shingle", "target"]).filter(
        "(other.size, other.key) < (size, key)"
    )
    return _deduplicate_pairs(candidates.filter(_passes_filters(similarity)))


def _deduplicate_pairs(candidates: DataFrame) -> DataFrame:
    """Deduplicate unordered pairs. The ``other`` set, which may be a hot pivot key, goes in ``b`` where possible."""
    pairs = candidates.select(F.col("key").alias("a"), F.col("other.key").alias("b"))
    return pairs.groupBy(_unordered_pair_key()).agg(
        F.min("a").alias("a"), F.min_by("b", "a").alias("b")
    )


def _unordered_pair_key() -> Column:
    return F.struct(
        F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    ).alias("pair")


def _avg_pairs_per_entry(entries: DataFrame) -> float:
    """Return the average number of cross-component pairs per entry that the full join would produce."""
    component_counts = entries.groupBy("shingle", "component").agg(
        F.count("*").alias("n"), F.count_if("indexed").alias("m")
    )
    n_cross_pairs = F.expr("sum(double(n)) * sum(m) - sum(double(n) * m)")
    shingle_counts = component_counts.groupBy("shingle").agg(
        n_cross_pairs.alias("pairs"), F.sum("n").alias("n")
    )
    return (
        shingle_counts.agg(F.try_divide(F.sum("pairs"), F.sum("n"))).first()[0] or 0.0
    )


def _find_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find the connected components of the similarity graph over the sets."""

    def update_components(
        scored: DataFrame, components: DataFrame, pairs: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        newly_scored = _verified(
            pairs.join(scored.select(_unordered_pair_key()), "pair", "left_anti").drop(
                "pair"
            ),
            sets,
            similarity,
        )
        if _select_verified_edges(newly_scored).count():
            components = connected_components(
                components.union(_select_verified_edges(newly_scored))
            )
        return scored.union(newly_scored), components

    # The set with the fewest unshared shingles is the most likely original in a group of near-duplicates.
    pivot_order = [F.col("n_unique"), F.col("size")]
    initial_pairs = _generate_pivot_pairs(
        _build_prefix_index(sets, None, similarity), pivot_order, similarity
    )
    scored = _verified(initial_pairs.drop("pair"), sets, similarity)
    components = connected_components(_select_verified_edges(scored))
    for attempt in count():
        entries = _build_prefix_index(sets, components, similarity)
        prev_components = components
        if _avg_pairs_per_entry(entries) > MAX_PAIRS_PER_ENTRY:
            random_order = [F.xxhash64("key", F.lit(attempt))]
            scored, components = update_components(
                scored,
                components,
                _generate_pivot_pairs(entries, random_order, similarity),
            )
        if components is prev_components:
            return update_components(
                scored, components, _generate_candidate_pairs(entries, similarity)
            )[1]


def _select_verified_edges(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("jaccard").isNotNull()).select("a", "b")


def _group_identical_sets(
    corpus: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return members (``key``, ``doc_id``, ``size``), duplicates with their class's ``first`` key, and distinct sets."""
    summaries = stage_table(
        describe_sets(corpus.select("key", "row.doc_id", "row.text"), similarity.width)
    )
    non_empty = summaries.filter("size > 0").select("key", "digest")
    classes = (
        non_empty.groupBy("digest")
        .agg(F.min("key").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = stage_table(
        join_skewed(non_empty, classes, "digest")
        .filter("key != first")
        .select("key", "first")
    )
    canonical_texts = join_lookup(
        select_keyed_texts(corpus), duplicates, "key", "left_anti"
    )
    with shuffles_released(corpus.sparkSession):
        sets = stage_table(
            build_frequency_ordered_sets(
                canonical_texts, summaries, similarity.width, similarity.ratio
            )
        )
    return summaries.select("key", "doc_id", "size"), duplicates, sets


def _incidence_matrix(sets: pa.Array, shingles: np.ndarray) -> np.ndarray:
    """Build a binary membership matrix with one row per set and one column per shingle. ``shingles`` must be sorted."""
    values = sets.flatten().to_numpy()
    row_idx = pc.list_parent_indices(sets).to_numpy()
    col_idx = np.searchsorted(shingles, values, "right") - 1
    is_match = shingles[col_idx] == values
    matrix = np.zeros((len(sets), len(shingles)), np.float32)
    matrix[row_idx[is_match], col_idx[is_match]] = 1
    return matrix


def _count_overlaps(left_sets: pa.Array, right_sets: pa.Array) -> np.ndarray:
    """Count the shingles shared by each left and right set. Chunks are small enough for exact float32 products."""
    common = np.intersect1d(
        *(
            sorted_distinct(side.flatten().to_numpy())
            for side in (left_sets, right_sets)
        ),
        assume_unique=True,
    )
    overlaps = np.zeros((len(left_sets), len(right_sets)), np.int64)
    chunk_size = MATRIX_CELLS // max(overlaps.shape)
    for start in range(0, len(common), chunk_size):
        left, right = (
            _incidence_matrix(side, common[start : start + chunk_size])
            for side in (left_sets, right_sets)
        )
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps


def _describe_linked_sets(
    sets: DataFrame,
    components: DataFrame,
    duplicate_counts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return each linked set's ``key``, ``size``, ``component``, ``n_members`` and ``in_core`` flag.

    A component's consensus is the shingles found in a majority of its sets, so it is at most twice the mean set size.
    Two sets containing ``a`` and ``b`` of its ``c`` shingles share at least ``a + b - c``. A set is in the core if this
    bound meets the threshold when it is paired with itself. The condition is linear, so any two core sets are linked.
    """
    non_roots = components.toDF("key", "component")
    component_sizes = stage_table(
        non_roots.groupBy("component").agg((F.count("*") + 1).alias("n_sets"))
    )
    linked = join_lookup(
        non_roots.union(component_sizes.select("component", "component")),
        component_sizes,
        "component",
    )
    members = join_lookup(
        sets, stage_table(join_lookup(linked, duplicate_counts, "key")), "key", "inner"
    )

    member_shingles = members.filter(F.col("n_sets") >= MIN_SETS_FOR_CORE).withColumn(
        "shingle", F.explode("shared")
    )
    majority = (
        member_shingles.groupBy("component", "n_sets", "shingle")
        .count()
        .filter("2 * count > n_sets")
    )
    consensus = stage_table(
        majority.groupBy("component").agg(F.collect_list("shingle").alias("consensus"))
    )
    min_overlap = F.expr(
        "2L * array_size(array_intersect(shared, consensus)) - array_size(consensus)"
    )
    in_core = F.coalesce(
        similarity.suffices(min_overlap, 2 * F.col("size")), F.lit(False)
    )
    flagged = join_lookup(members, consensus, "component").withColumn(
        "in_core", in_core
    )
    return stage_table(
        flagged.selectExpr(
            "key",
            "size",
            "component",
            "1 + zeroifnull(n_copies) AS n_members",
            "in_core",
        )
    )


def _n_blocks() -> Column:
    return F.ceil(
        F.greatest(F.count("*") / SETS_PER_BLOCK, F.sum("size") / SHINGLES_PER_BLOCK)
    ).alias("n_blocks")


def _assign_blocks(linked: DataFrame) -> DataFrame:
    """Hash each set to a ``block`` within its component. Core blocks have odd ids and non-core blocks have even ids."""
    group_cols = ["component", "in_core"]
    block = F.expr("2 * pmod(xxhash64(key), n_blocks) + int(in_core)").alias("block")
    return stage_table(
        join_skewed(
            linked, linked.groupBy(*group_cols).agg(_n_blocks()), group_cols
        ).select(*linked.columns, block)
    )


def _find_candidate_blocks(
    sets: DataFrame, placed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per set and ``block`` that may contain a smaller matching set, skipping core-to-core pairs."""
    block_assignments = placed.select("key", "component", "in_core", "block")
    entries = join_lookup(
        _build_prefix_index(sets, None, similarity).drop("component"),
        block_assignments,
        "key",
        "inner",
    )
    block_bounds = (
        entries.filter("indexed")
        .groupBy("shingle", "component", "in_core", "block")
        .agg(
            F.min(F.struct("size", "key")).alias("smallest"),
            F.max("rest").alias("most_rest"),
        )
    )
    eligible_blocks = block_bounds.withColumn(
        "in_core", F.expr("explode(IF(in_core, array(false), array(false, true)))")
    )
    candidates = (
        join_skewed(
            entries.drop("block"), eligible_blocks, ["shingle", "component", "in_core"]
        )
        .filter(F.col("smallest") < F.struct("size", "key"))
        .filter(
            similarity.suffices(
                F.least("rest", "most_rest"), F.expr("size + smallest.size")
            )
        )
    )
    return stage_table(
        candidates.select("key", "size", "component", "block").distinct()
    )


def _meetings(placed: DataFrame, visits: DataFrame) -> DataFrame:
    """Hash each block's probe sets into block-sized buckets (``party``) and replicate its own sets to every bucket."""
    block_cols = ["component", "block"]
    bucket_counts = stage_table(visits.groupBy(*block_cols).agg(_n_blocks()))
    probe_side = join_skewed(visits, bucket_counts, block_cols).selectExpr(
        "key", *block_cols, "pmod(xxhash64(key), n_blocks) AS party"
    )
    build_side = join_skewed(placed, bucket_counts, block_cols).selectExpr(
        "key", *block_cols, "explode(sequence(0, n_blocks - 1)) AS party"
    )
    return stage_table(
        probe_side.withColumn("is_host", F.lit(False)).union(
            build_side.withColumn("is_host", F.lit(True))
        )
    )


def _count_links(
    duplicates: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``key`` and ``n_links`` per linked document, counting other documents in its class and linked classes."""

    def count_bucket_links(bucket: pa.Table) -> pa.Table:
        sides = bucket.filter(pc.invert(bucket["is_host"])), bucket.filter(
            bucket["is_host"]
        )
        keys, sizes, n_members = (
            [side[name].to_numpy() for side in sides]
            for name in ("key", "size", "n_members")
        )
        overlaps = _count_overlaps(*(side["shared"].combine_chunks() for side in sides))
        # Avoid double counting: count a pair only when the probe set is the greater one by (size, key).
        probe_is_greater = np.where(
            np.equal.outer(*sizes), np.greater.outer(*keys), np.greater.outer(*sizes)
        )
        linked = similarity.suffices(overlaps, np.add.outer(*sizes)) & probe_is_greater
        return pa.table(
            {
                "key": np.concatenate(keys),
                "n": np.concatenate([linked @ n_members[1], n_members[0] @ linked]),
            }
        )

    duplicate_counts = stage_table(
        duplicates.groupBy("first").count().toDF("key", "n_copies")
    )
    block_assignments = _assign_blocks(
        _describe_linked_sets(sets, components, duplicate_counts, similarity)
    )
    core = block_assignments.filter("in_core")
    core_sizes = core.groupBy("component").agg(F.sum("n_members").alias("core_size"))
    core_link_counts = join_skewed(core, core_sizes, "component").selectExpr(
        "key", "core_size - n_members"
    )

    weighted_sets = join_lookup(
        sets, block_assignments.select("key", "n_members"), "key", "inner"
    )
    bucketed_sets = join_lookup(
        weighted_sets,
        _meetings(
            block_assignments,
            _find_candidate_blocks(sets, block_assignments, similarity),
        ),
        "key",
        "inner",
    )
    bucket_link_counts = bucketed_sets.groupBy(
        "component", "block", "party"
    ).applyInArrow(count_bucket_links, "key long, n long")
    class_link_counts = stage_table(
        bucket_link_counts.union(core_link_counts)
        .union(duplicate_counts)
        .groupBy("key")
        .agg(F.sum("n").alias("n_links"))
    )
    duplicate_link_counts = join_lookup(
        duplicates, class_link_counts.toDF("first", "n_links"), "first"
    )
    return stage_table(
        class_link_counts.union(duplicate_link_counts.select("key", "n_links"))
    )


def _find_duplicate_keys(duplicates: DataFrame, components: DataFrame) -> DataFrame:
    """Map the ``key`` of each non-canonical document to ``first``, the canonical key of its group."""
    duplicate_components = join_lookup(
        duplicates, components.toDF("first", "component"), "first"
    )
    return components.toDF("key", "first").union(
        duplicate_components.select("key", F.coalesce("component", "first"))
    )


def _with_canonical_id(
    members: DataFrame, duplicates: DataFrame, output_col: str, *extra_cols: Column
) -> DataFrame:
    """Return each member's ``doc_id``, ``n_shingles`` and, as ``output_col``, the id of its group's first document."""
    canonical_ids = join_skewed(
        duplicates,
        members.select(F.col("key").alias("first"), F.col("doc_id").alias(output_col)),
        "first",
    )
    return join_lookup(members, stage_table(canonical_ids), "key").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce(output_col, "doc_id").alias(output_col),
        *extra_cols,
    )


def similarity_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    ``count_links`` adds ``n_links``, the exact number of other documents that meet the threshold with this one. The
    cost is linear for a chain of texts or a tight group of near-duplicates. The matrix products grow quadratically only
    when many distinct sets all have pairwise similarities close to the threshold.

    Full texts are compared. Null texts and texts without words have no shingles and no links. Rows with null or
    duplicate ids are processed normally; a group's id is null only if all its ids are null. Other columns are dropped,
    and empty input produces empty output.
    """

    def compute() -> DataFrame:
        members, duplicates, sets = _group_identical_sets(
            with_unique_key(docs), similarity
        )
        components = _find_components(sets, similarity)
        extra_cols = []
        if count_links:
            members = join_lookup(
                members, _count_links(duplicates, sets, components, similarity), "key"
            )
            extra_cols.append(F.zeroifnull("n_links").alias("n_links"))
        return _with_canonical_id(
            members,
            _find_duplicate_keys(duplicates, components),
            "component_id",
            *extra_cols,
        )

    return stage_with_cleanup(docs.sparkSession, compute)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`similarity_groups` group, the one with the smallest id, with all its columns."""
    corpus = with_unique_key(docs)

    def compute() -> DataFrame:
        _, duplicates, sets = _group_identical_sets(corpus, similarity)
        return _find_duplicate_keys(
            duplicates, _find_components(sets, similarity)
        ).select("key")

    return join_lookup(
        corpus, stage_with_cleanup(docs.sparkSession, compute), "key", "left_anti"
    ).select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Run the full similarity join, returning all links between classes of identical sets and the class members.

    Links have ``class_a``, ``class_b`` (the greater id) and ``jaccard``. Members have ``doc_id``, ``n_shingles`` and
    ``class_id``, the smallest id with the same set. Edge cases are handled as in :func:`similarity_groups`. Prefer that
    function if you only need the groups, since a group of distinct near-duplicates has quadratically many links.
    """
    members, duplicates, sets = _group_identical_sets(with_unique_key(docs), similarity)
    pairs = _generate_candidate_pairs(
        _build_prefix_index(sets, None, similarity), similarity
    ).drop("pair")
    links = _verified(pairs, sets, similarity).filter(F.col("jaccard").isNotNull())
    for side in "ab":
        links = join_skewed(
            links,
            members.select(
                F.col("key").alias(side), F.col("doc_id").alias(f"id_{side}")
            ),
            side,
        )
    ordered_ids = F.when(F.col("a") < F.col("b"), F.array("id_a", "id_b")).otherwise(
        F.array("id_b", "id_a")
    )
    links = links.select(
        ordered_ids[0].alias("class_a"), ordered_ids[1].alias("class_b"), "jaccard"
    )
    return links, _with_canonical_id(members, duplicates, "class_id")
