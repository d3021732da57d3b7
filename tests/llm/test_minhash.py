"""Test MinHash sketches against a reference implementation and duplicate groups against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from staycast.llm import minhash, queries
from staycast.llm.jaccard import SimilarityConfig
from staycast.llm.words import mix64
from staycast.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    add_colliding_columns,
)
from tests.llm.test_jaccard import (
    all_links,
    generate_near_duplicates,
    find_connected_components,
    extract_shingles,
)
from tests.support import collect_sorted_tuples

SIMILARITY = SimilarityConfig(width=4, threshold=0.8)


def cluster_by_brute_force(texts: dict[int, str | None]) -> list[tuple]:
    sets = {
        doc_id: extract_shingles(text, SIMILARITY.width)
        for doc_id, text in texts.items()
    }
    component_ids = find_connected_components(sets, all_links(sets, SIMILARITY.ratio))
    return [
        (
            doc_id,
            len(sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(sets)
    ]


def compute_reference_sketch(elements: np.ndarray, size: int) -> list[int]:
    def hash64(value: int) -> int:
        return int(mix64(np.array([value], np.uint64))[0])

    sketch = {}
    for round_idx in range(2 * size):
        for hashed in (
            hash64(int(element) ^ hash64(round_idx)) for element in elements
        ):
            bin_idx, value = (
                (hashed >> 32) * size >> 32 if round_idx < size else round_idx - size
            ), round_idx << 48 | hash64(hashed) >> 16
            sketch[bin_idx] = min(value, sketch.get(bin_idx, value))
        if len(sketch) == size:
            return [sketch[bin_idx] for bin_idx in range(size)]


def test_sketches_match_sequential_reference():
    sets = [
        np.random.default_rng(n).integers(2**56, size=n) for n in (1, 1, 2, 5, 40, 400)
    ]
    assert minhash.compute_sketches(sets, 24).tolist() == [
        compute_reference_sketch(elements, 24) for elements in sets
    ]


@pytest.mark.parametrize("union", [5, 100, 5000])
def test_sketches_estimate_similarity_at_least_as_accurately_as_independent_hashes(
    union,
):
    elements = np.random.default_rng(0).integers(2**56, size=(400, union))
    full_sketches, subset_sketches = (
        minhash.compute_sketches(list(sets), 200)
        for sets in (elements, elements[:, union // 5 :])
    )
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(
        0.8, abs=0.005
    ) and estimates.std() < 1.1 * np.sqrt(0.8 * 0.2 / 200)
    assert (
        (full_sketches == subset_sketches)
        .reshape(400, 40, 5)
        .all(axis=2)
        .any(axis=1)
        .all()
    )
    assert minhash.LshConfig().miss_chance(0.8) < 2e-7


@pytest.mark.parametrize(
    "max_pairs, max_broadcast_bytes", [(2, joins.MAX_BROADCAST_BYTES), (10**6, -1)]
)
def test_groups_match_brute_force_on_both_code_paths(
    spark, monkeypatch, max_pairs, max_broadcast_bytes
):
    monkeypatch.setattr(minhash, "MAX_PAIRS_PER_BUCKET", max_pairs)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    texts = generate_near_duplicates()
    assert collect_sorted_tuples(
        minhash.find_minhash_duplicates(documents(spark, texts.items()), SIMILARITY)
    ) == cluster_by_brute_force(texts)


def test_large_group_needs_one_comparison_per_near_duplicate(spark, monkeypatch):
    def spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_fn(pairs, *args)

    pair_counts = []
    original_fn = minhash._confirmed
    base_text = generate_text(0, 200)
    monkeypatch.setattr(minhash, "_confirmed", spy)
    monkeypatch.setattr(minhash, "similarity_groups", None)
    docs = documents(
        spark,
        [
            (1000, base_text),
            *[(n, replace_random_words(base_text, n, 5)) for n in range(600)],
        ],
    )
    assert set(
        collect_sorted_tuples(
            minhash.find_minhash_duplicates(docs, SIMILARITY), "component_id"
        )
    ) == {(0,)}
    assert sum(pair_counts) == 600


def test_groups_and_deduplicates_edge_case_rows(spark):
    text = generate_text(1, 60)
    long_text = EDGE_CASE_TEXTS[-1]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "ONE"),
        (21, replace_random_words(long_text, 0, 50)),
        (22, None),
        (None, None),
    ]
    docs = add_colliding_columns(
        documents(spark, [*rows, (None, text), (30, text), (30, text)]),
        "kept",
        "bucket",
    )
    result = collect_sorted_tuples(minhash.find_minhash_duplicates(docs, SIMILARITY))
    assert [row for row in result if row[0] in range(len(EDGE_CASE_TEXTS))] == [
        (doc_id, len(extract_shingles(doc_text, 4)), doc_id, True)
        for doc_id, doc_text in enumerate(EDGE_CASE_TEXTS)
    ]
    other_rows = [
        (doc_id, component_id, kept)
        for doc_id, _, component_id, kept in result
        if doc_id not in range(len(EDGE_CASE_TEXTS))
    ]
    assert other_rows[:2] == [(None, None, True), (None, 30, False)]
    assert other_rows[2:] == [
        (20, 3, False),
        (21, 9, False),
        (22, 22, True),
        (30, 30, False),
        (30, 30, True),
    ]

    deduplicated = minhash.drop_minhash_duplicates(docs, SIMILARITY)
    assert deduplicated.columns == docs.columns and collect_sorted_tuples(
        deduplicated, "doc_id"
    ) == [row[:1] for row in result if row[3]]
    assert_colliding_columns_preserved(deduplicated)
    assert minhash.find_minhash_duplicates(docs.limit(0)).collect() == []


def test_minhash_duplicates_query_matches_brute_force(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = cluster_by_brute_force(dict(zip(docs["doc_id"], docs["text"])))
    assert collect_sorted_tuples(
        queries.minhash_duplicates(spark, small_dir)
    ) == expected and not all(row[3] for row in expected)
