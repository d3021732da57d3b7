import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from staycast.llm import exact_dedup, queries, queries_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import (
    assert_same_table,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)

LONG_TEXT = generate_text(1, 100_000)
ROWS = [
    (1, "Same Text"),
    (2, "same text"),
    (3, "same  text"),
    (4, None),
    (5, ""),
    (6, "Ärger X"),
    (7, "ärger x"),
    (8, "Ärger x"),
    (9, "twice"),
    (9, "twice"),
    (None, "TWICE"),
    (None, "nameless"),
    (10, LONG_TEXT),
    (11, LONG_TEXT),
    (12, LONG_TEXT + "."),
]


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_exact_duplicates_query_matches_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_table(
        queries.exact_duplicates(spark, data_dir).toArrow(),
        run_sql(queries_sql.EXACT_DUPLICATES, data_dir),
    )


def test_groups_and_digests_match_reference(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aAäÄİ ", k=rng.randrange(6))) for _ in range(2000)),
    ]
    rows = list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[sha256((text or "").encode().lower()).hexdigest()].append(doc_id)
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids), digest)
        for digest, ids in groups.items()
        for doc_id in ids
    ]
    assert collect_sorted_tuples(
        queries.exact_duplicates(spark, str(tmp_path))
    ) == sorted(expected)
    deduplicated = exact_dedup.drop_exact_duplicates(documents(spark, rows))
    assert collect_sorted_tuples(deduplicated, "doc_id") == sorted(
        (max(ids),) for ids in groups.values()
    )


def test_find_duplicates_handles_edge_case_rows(spark):
    result = exact_dedup.find_exact_duplicates(
        add_colliding_columns(documents(spark, ROWS), "kept")
    )
    assert collect_sorted_tuples(result, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 9, 3, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 8, 2, False),
        (7, 7, 1, True),
        (8, 8, 2, True),
        (9, 9, 3, False),
        (9, 9, 3, True),
        (10, 11, 2, False),
        (11, 11, 2, True),
        (12, 12, 1, True),
    ]


def test_drop_duplicates_keeps_one_full_row_per_group_without_python_udfs(spark):
    deduplicated = exact_dedup.drop_exact_duplicates(
        add_colliding_columns(documents(spark, ROWS), "block", "bitmap")
    )
    assert [doc_id for (doc_id,) in collect_sorted_tuples(deduplicated, "doc_id")] == [
        None,
        2,
        3,
        5,
        7,
        8,
        9,
        11,
        12,
    ]
    assert_colliding_columns_preserved(deduplicated)
    assert "Python" not in get_physical_plan(deduplicated)


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(spark):
    digests = spark.range(21_000).select(F.expr("string(id % 20000)").alias("digest"))
    unique, candidates = exact_dedup.DuplicateBloomFilter(digests).split(digests)
    assert unique.filter("int(digest) < 1000").count() == 0
    assert 2_000 <= candidates.count() < 2_200
    assert unique.count() + candidates.count() == 21_000
    assert "Exchange hashpartitioning" not in get_physical_plan(unique)


def test_saturated_bloom_filter_gives_correct_groups(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "string(least(id, 40000)) AS text"
    )
    result = exact_dedup.find_exact_duplicates(docs, max_filter_bytes=1)
    assert collect_sorted_tuples(result.groupBy("group_size", "kept").count()) == [
        (1, True, 40_000),
        (20_000, False, 19_999),
        (20_000, True, 1),
    ]


def test_empty_table_has_no_duplicates(spark):
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).collect() == []
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).collect() == []
