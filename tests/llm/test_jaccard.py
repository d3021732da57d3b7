"""Test that the filtered similarity join matches a brute-force comparison of all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm import components, jaccard, parcels, queries, queries_sql, shingles
from staycast.llm.jaccard import SimilarityConfig
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    add_colliding_columns,
)
from tests.support import assert_same_table, run_sql, table, collect_sorted_tuples


def extract_shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def all_links(
    sets: dict[int, frozenset], threshold: Fraction
) -> dict[tuple[int, int], float]:
    pairs = ((a, b) for a, b in combinations(sorted(sets), 2) if sets[a] & sets[b])
    scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {pair: float(score) for pair, score in scores.items() if score >= threshold}


def find_connected_components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while unmerged := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def generate_near_duplicates() -> dict[int, str]:
    """Generate texts with similarities near the threshold: edits, overlapping excerpts, a shared passage and a tiny vocabulary."""
    rng, texts = random.Random(0), []
    for seed in range(8):
        base = generate_text(seed, rng.randint(30, 120))
        texts += [
            replace_random_words(base, rng.randrange(10**6), rng.randint(0, 4))
            for _ in range(14)
        ]
        texts += [
            " ".join(base.split()[start : start + 24])
            for start in range(0, 30, rng.randint(2, 3))
        ]
    texts += [f"{generate_text(50, 60)} {generate_text(100 + n, n)}" for n in range(30)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(80)]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(width=2, threshold=0.9)]
)
def test_groups_and_links_match_brute_force(spark, monkeypatch, similarity):
    # Lower the limits so this small corpus exercises the large-corpus code paths.
    monkeypatch.setattr(shingles, "MIN_HOT_COUNT", 10)
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 3)
    texts = generate_near_duplicates()
    docs = documents(spark, texts.items())
    sets = {
        doc_id: extract_shingles(text, similarity.width)
        for doc_id, text in texts.items()
    }
    links = all_links(sets, similarity.ratio)
    component_ids = find_connected_components(sets, links)
    assert collect_sorted_tuples(jaccard.similarity_groups(docs, similarity)) == [
        (doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sorted(sets)
    ]

    pairs, members = jaccard.find_similar_pairs(docs, similarity)
    class_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(sets.items(), reverse=True)
    }
    assert collect_sorted_tuples(members, "doc_id", "class_id") == [
        (doc_id, class_ids[sets[doc_id]]) for doc_id in sorted(sets)
    ]
    assert collect_sorted_tuples(pairs) == [
        (*pair, score)
        for pair, score in links.items()
        if set(pair) <= set(class_ids.values())
    ]


def test_links_are_counted_across_blocks_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", 2)
    monkeypatch.setattr(jaccard, "MIN_SETS_FOR_CORE", 5)
    # Disable broadcasting to simulate a large corpus.
    monkeypatch.setattr("staycast.llm.documents.fits_broadcast", lambda _: False)
    rows = [
        *generate_near_duplicates().items(),
        (600, None),
        (601, ""),
        *[(None, generate_text(50, 60))] * 2,
        *[(602, "twice")] * 2,
    ]
    sets = {i: extract_shingles(text) for i, (_, text) in enumerate(rows)}
    n_links = Counter(
        node for link in all_links(sets, SimilarityConfig().ratio) for node in link
    )
    result = jaccard.similarity_groups(documents(spark, rows), count_links=True)
    assert Counter(collect_sorted_tuples(result, "doc_id", "n_links")) == Counter(
        (doc_id, n_links[i]) for i, (doc_id, _) in enumerate(rows)
    )


def test_link_counting_scales_linearly_on_long_chain_and_dense_group(
    spark, monkeypatch
):
    shuffled_rows = Counter()
    original_fn = jaccard._meetings

    def spy(*args):
        result = original_fn(*args)
        shuffled_rows.update(
            dict(collect_sorted_tuples(result.groupBy("component").count()))
        )
        return result

    monkeypatch.setattr(jaccard, "_meetings", spy)
    monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", 8)
    words = generate_text(2, 2440).split()
    chain = {i: " ".join(words[3 * i : 3 * i + 40]) for i in range(800)}
    dense = {
        1000
        + i: f"{replace_random_words(generate_text(4, 100), i, 1 if i > 4 else 2)} own{i}"
        for i in range(480)
    }
    texts = chain | dense
    links = all_links(
        {
            doc_id: frozenset(map(hash, extract_shingles(text)))
            for doc_id, text in texts.items()
        },
        SimilarityConfig().ratio,
    )
    n_links = Counter(node for link in links for node in link)
    result = jaccard.similarity_groups(
        documents(spark, texts.items()), count_links=True
    )
    assert collect_sorted_tuples(result, "doc_id", "n_links") == [
        (doc_id, n_links[doc_id]) for doc_id in texts
    ]
    # At any chain length, a text overlaps 11 earlier ones, giving at most 11 probe-side and 12 build-side rows per text.
    # Comparing all block pairs would shuffle each set 100 times for the chain and 60 times for the dense group.
    assert 0 < shuffled_rows[0] <= 23 * len(chain) and 0 < shuffled_rows[
        1000
    ] < 3 * len(dense)


def test_overlap_counts_accumulate_across_matrix_chunks(monkeypatch):
    monkeypatch.setattr(jaccard, "MATRIX_CELLS", 20)
    sets = [random.Random(n).sample(range(40), 3 * n) for n in range(9)]
    overlaps = jaccard._count_overlaps(pa.array(sets[:4]), pa.array(sets[4:]))
    assert overlaps.tolist() == [
        [len({*left} & {*right}) for right in sets[4:]] for left in sets[:4]
    ]


def test_near_duplicate_groups_query_matches_sql(spark, medium_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, medium_dir)
    assert_same_table(
        queries.near_duplicate_groups(spark, medium_dir).toArrow(), expected
    )


def test_large_near_duplicate_group_verifies_few_pairs_once_each(spark, monkeypatch):
    verified_pairs = []
    original_fn = jaccard._verified

    def spy(*args):
        result = original_fn(*args)
        verified_pairs.extend(
            frozenset(pair) for pair in collect_sorted_tuples(result, "a", "b")
        )
        return result

    monkeypatch.setattr(jaccard, "_verified", spy)
    docs = documents(
        spark,
        [
            (n, f"{replace_random_words(generate_text(0, 300), n, 2)} own{n}")
            for n in range(1500)
        ],
    )
    assert collect_sorted_tuples(
        jaccard.similarity_groups(docs).select("component_id").distinct()
    ) == [(0,)]
    assert len(set(verified_pairs)) == len(verified_pairs) < 10 * 1500


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    seven_words = "a b c d e f g"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two  words"),
        (5, "two\twords"),
        (6, "two words more"),
        (7, seven_words),
        (8, f"{seven_words} h"),
        (9, long_text),
        (10, replace_random_words(long_text, 0, 500)),
        (11, "twice"),
        (11, "twice"),
        (None, "twice"),
        (None, "nameless"),
    ]
    docs = add_colliding_columns(documents(spark, rows), "component_id", "first")
    result = collect_sorted_tuples(jaccard.similarity_groups(docs))
    assert [(doc_id, component_id) for doc_id, _, component_id in result] == [
        (None, None),
        (None, 11),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
        (6, 6),
        (7, 7),
        (8, 7),
        (9, 9),
        (10, 9),
        (11, 11),
        (11, 11),
    ]
    assert sorted(size for _, size, _ in result) == sorted(
        len(extract_shingles(text)) for _, text in rows
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert [doc_id for (doc_id,) in collect_sorted_tuples(deduplicated, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        6,
        7,
        9,
        11,
    ]
    assert_colliding_columns_preserved(deduplicated)


def test_empty_table_has_no_links(spark):
    assert (
        jaccard.similarity_groups(documents(spark, []), count_links=True).collect()
        == []
    )


def test_empty_table_has_no_groups(spark):
    assert jaccard.similarity_groups(documents(spark, [])).collect() == []


@settings(deadline=None, database=None, derandomize=True)
@given(st.sets(st.integers(0, 99), min_size=1), st.sets(st.integers(0, 99), min_size=1))
def test_suffix_filter_never_underestimates_overlap(left, right):
    bound = jaccard.suffix_overlap_bound(
        np.array(sorted(left)), np.array(sorted(right))
    )
    assert len(left & right) <= bound <= min(len(left), len(right))


def test_connected_components_handles_long_paths_and_hubs_spanning_tasks(
    spark, monkeypatch, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    for module in (components, parcels):
        monkeypatch.setattr(module, "RECORDS_PER_LOAD", 100)
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *[(1000, n) for n in range(900, 1100)],
        (5000, 5001),
        (5001, 5000),
    ]
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = components.connected_components(table(spark, "a long, b long", edges))
    assert collect_sorted_tuples(result) == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )
