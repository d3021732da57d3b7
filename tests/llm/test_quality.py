"""Test document statistics and tree split selection against naive reference implementations."""

import math
import random
import string
from collections import Counter
from itertools import pairwise
from statistics import pvariance

import numpy as np
import pyarrow as pa
import pytest

from staycast.llm.batches import Texts
from staycast.llm.quality import compute_document_statistics
from staycast.llm.trees import BoostingParams, fit_forest
from tests.llm.corpus import EDGE_CASE_TEXTS

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "punctuation": b".,;:'\"()-",
    "emphasis": b"!?",
    "symbol": b"#$%&*+=@^_~",
    "markup": b"/<>[\\]`{|}",
    "non_ascii": range(0x80, 0x100),
}


def mean(values: list) -> float:
    return sum(values) / max(len(values), 1)


def compute_ngram_repetition(items: list, width: int) -> tuple[float, float]:
    counts = Counter(tuple(items[i : i + width]) for i in range(len(items) - width + 1))
    return (
        (1 - len(counts) / counts.total(), max(counts.values()) / counts.total())
        if counts
        else (0, 0)
    )


def compute_reference_statistics(text: str | None) -> dict[str, float]:
    data = (text or "").encode()
    byte_freqs = {byte: n / len(data) for byte, n in Counter(data).items()}
    words = data.lower().split()
    lines = [line.strip() for line in data.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        **{
            f"{name}_share": sum(byte_freqs.get(byte, 0) for byte in byte_class)
            for name, byte_class in BYTE_CLASSES.items()
        },
        "byte_entropy": -sum(freq * math.log2(freq) for freq in byte_freqs.values()),
        "mean_word_length": mean([len(word) for word in words]),
        "word_length_variance": pvariance([len(word) for word in words] or [0]),
        "short_word_share": mean([len(word) <= 3 for word in words]),
        "long_word_share": mean([len(word) > 20 for word in words]),
        "sentence_end_share": mean([word[-1] in b".!?" for word in words]),
        "echoed_word_share": mean(
            [prev_word == word for prev_word, word in pairwise([None, *words])]
        ),
        **dict(
            zip(
                ["repeated_word_share", "commonest_word_share"],
                compute_ngram_repetition(words, 1),
            )
        ),
        **dict(
            zip(
                ["repeated_pair_share", "commonest_pair_share"],
                compute_ngram_repetition(words, 2),
            )
        ),
        "repeated_phrase_share": compute_ngram_repetition(words, 5)[0],
        "words_per_line": mean([len(line.split()) for line in lines]),
        "short_line_share": mean([len(line.split()) < 4 for line in lines]),
        "finished_line_share": mean([line[-1] in b".!?" for line in lines]),
        "repeated_line_share": compute_ngram_repetition(lines, 1)[0],
    }


def test_batch_statistics_match_per_document_reference():
    rng = random.Random(0)
    fragments = ["a ", "A ", "bé.", " ", "\n", "a \n", "w" * 40, "<7>", "?"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)),
    ]
    result = compute_document_statistics(Texts.of(pa.array(texts)))
    for i, text in enumerate(texts):
        assert {name: values[i] for name, values in result.items()} == pytest.approx(
            compute_reference_statistics(text), abs=1e-9
        )


def test_split_gains_match_exhaustive_search():
    rng = np.random.default_rng(0)
    params = BoostingParams(n_trees=1, depth=3)
    features = rng.integers(0, 9, (400, 4)).astype(float)
    weights = rng.uniform(0.5, 2, 400)
    labels = (
        rng.random(400)
        < np.where((features[:, 0] > 3) & (features[:, 2] < 6), 0.8, 0.2)
    ).astype(int)
    forest = fit_forest(features, labels, weights, params)
    prior = 1 / (1 + math.exp(-forest.base))

    def score_node(mask: np.ndarray) -> float:
        hessian = weights[mask].sum() * prior * (1 - prior)
        return (weights * (labels - prior))[mask].sum() ** 2 / (
            hessian + params.l2_penalty
        )

    def split_node(mask: np.ndarray, column: int, threshold: float) -> list[np.ndarray]:
        return [
            mask & (features[:, column] <= threshold),
            mask & (features[:, column] > threshold),
        ]

    node_masks = [np.ones(len(features), bool)]
    for node, split in enumerate(zip(forest.columns[0], forest.thresholds[0])):
        candidates = [
            split_node(node_masks[node], column, value)
            for column in range(4)
            for value in range(9)
        ]
        scores = [
            sum(map(score_node, children))
            for children in candidates
            if min(map(sum, children)) >= params.min_leaf_rows
        ]
        node_masks += split_node(node_masks[node], *split)
        assert sum(map(score_node, node_masks[-2:])) == pytest.approx(
            max([score_node(node_masks[node]), *scores])
        )
