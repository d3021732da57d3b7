"""Test the CRF and boosted trees against brute-force references, and evaluate both classifiers on held-out labels."""

import random
import tracemalloc
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.llm import crf, quality, queries, toxicity, training
from staycast.llm.trees import BoostingParams, Forest, fit_forest
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import pairwise_auroc, table, collect_sorted_tuples

# Synthetic insults for tests.
INSULTS = ["grumpkin", "Snörtle", "blatherx"]
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    return f"{generate_text(seed, 10)} {rng.choice(INSULTS)}, {generate_text(-seed, 10)} {rng.choice(INSULTS)}!"


@pytest.fixture(scope="module")
def examples(spark):
    """Build training data: every fourth text is toxic, every fifth low quality. Some labels are null, duplicated or orphaned."""
    texts = [
        generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 20)
        for n in range(200)
    ]
    rows = [
        (n, text.replace(" ", "$$ ") if n % 5 == 0 else text)
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 5 > 0), int(n % 4 == 0)) for n in range(200)]
    edge_case_labels = [
        labels[0],
        (200, 0, 0),
        (201, None, None),
        (None, 1, 1),
        (999, 1, 1),
    ]
    docs = documents(spark, [*rows, rows[1], (200, None), (201, "x"), (None, "y")])
    return add_colliding_columns(docs), add_colliding_columns(
        table(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 1.0, 8.0])
def test_crf_marginals_match_brute_force(coupling):
    scores = np.random.default_rng(0).normal(-coupling, 2, 16)
    bounds = np.array([0, 0, 1, 10, 10, 16])
    marginals, pairs = crf.compute_marginals(
        crf.Sequences(np.arange(16)[None], np.arange(16), bounds), scores, coupling
    )
    expected, expected_pairs = [], 0.0
    for start, end in pairwise(bounds):
        taggings = np.array(list(product([0, 1], repeat=end - start)))
        adjacent = (taggings[:, 1:] * taggings[:, :-1]).sum(axis=1)
        potentials = np.exp(taggings @ scores[start:end] + coupling * adjacent)
        expected += list(potentials @ taggings / potentials.sum())
        expected_pairs += potentials @ adjacent / potentials.sum()
    assert marginals == pytest.approx(expected, abs=1e-5)
    assert pairs == pytest.approx(expected_pairs, abs=1e-5)


def test_crf_learns_positive_coupling_from_consecutive_tags():
    tags = np.repeat(np.random.default_rng(0).random(400) < 0.2, 5)
    identical_tokens = crf.Sequences(
        np.zeros((1, 1), int), np.zeros(len(tags), int), np.array([0, len(tags)])
    )
    assert crf.fit(identical_tokens, tags, 1)[1] > 2


def test_learns_toxic_spans_from_document_labels(spark, examples, tmp_path):
    training.save_model(
        spark, toxicity.fit_toxicity_model(*examples), str(tmp_path / "model.json")
    )
    model = training.load_model(
        spark, toxicity.ToxicityModel, str(tmp_path / "model.json")
    )
    short_toxic_text = "漢字 😀 “SNÖRTLE” bade blatherx grumpkin"
    long_toxic_text = f"{generate_text(7, 50_000)} grumpkin, you blatherx"
    docs = add_colliding_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, (50, short_toxic_text), (51, long_toxic_text)]
        ),
        "toxicity",
    )
    scored = toxicity.score_toxicity(docs, model).collect()
    spans = {
        row.doc_id: [row.text[span.start : span.end] for span in row.toxic_spans]
        for row in scored
    }
    assert {doc_id: doc_spans for doc_id, doc_spans in spans.items() if doc_spans} == {
        50: ["SNÖRTLE", "blatherx grumpkin"],
        51: ["grumpkin", "blatherx"],
    }
    assert [row.doc_id for row in scored if not 0 <= row.toxicity < 0.5] == [50, 51]

    non_toxic_docs = toxicity.drop_toxic(docs, model)
    assert (non_toxic_docs.count(), non_toxic_docs.columns) == (
        len(EDGE_CASE_ROWS),
        docs.columns,
    )
    assert_colliding_columns_preserved(non_toxic_docs)


def test_document_features_match_brute_force_sliding_window():
    marginals = np.random.default_rng(0).random(700) ** 9
    bounds = np.array([0, 0, 3, 120, 120, 700])
    for actual, (start, end) in zip(
        toxicity._document_features(marginals, bounds), pairwise(bounds), strict=True
    ):
        doc_marginals = list(marginals[start:end])
        max_window_sums = [
            max(
                sum(doc_marginals[i : i + length])
                for i in range(len(doc_marginals) + 1)
            )
            for length in (50, 200)
        ]
        assert actual == pytest.approx([1, *np.log1p(max_window_sums)])


def test_non_toxic_padding_does_not_change_predictions(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, queries.read_training_labels(spark, medium_dir)
    )
    held_out = docs.filter(training.is_held_out()).select("doc_id", "text")
    padded = held_out.withColumn(
        "text", F.concat_ws(" ", "text", F.lit(generate_text(3, 5000)))
    )
    unpadded_ids, padded_ids = (
        collect_sorted_tuples(toxicity.drop_toxic(df, model), "doc_id")
        for df in (held_out, padded)
    )
    assert (
        unpadded_ids == padded_ids
        and 0.7 * held_out.count() < len(unpadded_ids) < held_out.count() - 5
    )


def test_annotated_spans_provide_token_labels(spark):
    rows = [(n, f"zé {INSULTS[n % 2]} {generate_text(n, 20)}") for n in range(100)]
    labels = [
        (n, 1 - n % 2, None if n % 2 else [{"start": 3, "end": 11}]) for n in range(100)
    ]
    labels = table(
        spark,
        "doc_id long, toxic int, marked array<struct<start: int, end: int>>",
        labels,
    )
    model = toxicity.fit_toxicity_model(documents(spark, rows), labels, spans="marked")
    (row,) = toxicity.score_toxicity(
        documents(spark, [(1, "snörtle grumpkin")]), model
    ).collect()
    assert [(span.start, span.end) for span in row.toxic_spans] == [(8, 16)]


def test_forest_predictions_match_recursive_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) != (rows[:, 1] > -0.2)).astype(int)
    forest = fit_forest(
        rows[:2000], labels[:2000], np.ones(2000), BoostingParams(n_trees=30, depth=3)
    )

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return forest.leaves[tree, node - 7]
        return traverse(
            row,
            tree,
            2 * node
            + 1
            + (row[forest.columns[tree, node]] > forest.thresholds[tree, node]),
        )

    logits = np.array(
        [
            forest.base + sum(traverse(row, tree) for tree in range(30))
            for row in rows[2000:]
        ]
    )
    assert forest.probabilities(rows[2000:]) == pytest.approx(1 / (1 + np.exp(-logits)))
    assert np.mean((logits > 0) == labels[2000:]) > 0.97


def test_quality_model_scores_junk_low_and_handles_edge_cases(
    spark, examples, tmp_path
):
    training.save_model(
        spark, quality.fit_quality_model(*examples), str(tmp_path / "model.json")
    )
    forest = training.load_model(spark, Forest, str(tmp_path / "model.json"))
    rows = [
        *EDGE_CASE_ROWS,
        (50, generate_text(500, 20)),
        (51, generate_text(500, 20).replace(" ", "$$ ")),
    ]
    scored = quality.score_quality(
        add_colliding_columns(documents(spark, rows), "quality_score"), forest
    )
    scores = dict(scored.select("doc_id", "quality_score").collect())
    assert scored.count() == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] and scores[50] > 0.9 and scores[51] < 0.1
    assert_colliding_columns_preserved(scored)


def test_empty_training_data_produces_constant_models(spark):
    empty_docs = documents(spark, [])
    empty_labels = table(spark, LABELS_SCHEMA, [])
    single_doc = documents(spark, [(1, "grumpkin")])
    toxicity_model = toxicity.fit_toxicity_model(empty_docs, empty_labels)
    forest = quality.fit_quality_model(empty_docs, empty_labels)
    assert collect_sorted_tuples(
        toxicity.score_toxicity(
            quality.score_quality(single_doc, forest), toxicity_model
        )
    ) == [(1, "grumpkin", 0.5, 0.0, [])]
    assert (
        toxicity.score_toxicity(
            quality.score_quality(empty_docs, forest), toxicity_model
        ).collect()
        == []
    )


def test_sample_respects_size_limit_and_favours_minority_class(spark):
    rows = spark.range(20_000).selectExpr(
        "id AS doc_id", "'x' AS text", "int(id % 100 = 0) AS label"
    )
    sample = training.sample_labelled_documents(rows, rows.drop("text"), 300)
    (_, n_majority, majority_weight), (_, n_minority, minority_weight) = (
        collect_sorted_tuples(
            sample.groupBy("label").agg(F.count("*"), F.sum("weight"))
        )
    )
    assert n_majority + n_minority <= 300 and n_minority > 100
    assert (majority_weight, minority_weight) == pytest.approx((19_800, 200), rel=0.25)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, label
):
    scored = query(spark, medium_dir)
    labels = queries.read_table(spark, medium_dir, "labels")
    held_out = scored.filter("held_out").join(labels, "doc_id")
    true_labels, scores, predicted = zip(
        *collect_sorted_tuples(held_out, label, "score", "predicted")
    )
    assert pairwise_auroc(true_labels, scores) > 0.97
    assert np.mean(np.equal(true_labels, predicted)) > 0.95

    flipped_labels = labels.withColumn(
        label, F.when(training.is_held_out(), 1 - F.col(label)).otherwise(F.col(label))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    texts = queries.read_table(spark, medium_dir, "documents").select("doc_id", "text")
    texts.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rerun_scores = collect_sorted_tuples(query(spark, str(tmp_path)), "doc_id", "score")
    assert np.array(rerun_scores) == pytest.approx(
        np.array(collect_sorted_tuples(scored, "doc_id", "score"))
    )


def test_fit_peak_memory_is_bounded_by_multiple_of_sample_size(spark):
    texts = [
        f"{generate_toxic_text(n) if n % 2 else ''} {generate_text(n, 2000)}"
        for n in range(400)
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    tracemalloc.start()
    try:
        model = toxicity.fit_toxicity_model(docs, labels)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < model.weights.nbytes + 10 * sum(map(len, texts))
    assert {
        row.doc_id
        for row in toxicity.drop_toxic(docs, model).select("doc_id").collect()
    } == set(range(0, 400, 2))
