"""Document quality classifier: boosted trees over character, word, line and repetition features."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.batches import Texts, to_list_array, row_sums, with_arrow_columns
from staycast.llm.training import sample_labelled_documents
from staycast.llm.trees import BoostingParams, Forest, fit_forest
from staycast.llm.words import (
    hash_ranges,
    hash_windows,
    hash_words,
    find_line_starts,
    is_run_start,
    split_words,
)

MAX_TRAINING_DOCUMENTS = 40_000

_SENTENCE_ENDS = list(b".!?")
_BYTE_CLASSES = {
    "lower_case": list(string.ascii_lowercase.encode()),
    "upper_case": list(string.ascii_uppercase.encode()),
    "digit": list(string.digits.encode()),
    "white_space": list(string.whitespace.encode()),
    "punctuation": list(b".,;:'\"()-"),
    "emphasis": list(b"!?"),
    "symbol": list(b"#$%&*+=@^_~"),
    "markup": list(b"/<>[\\]`{|}"),
    "non_ascii": list(range(0x80, 0x100)),
}


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray, width: int = 1
) -> np.ndarray:
    """Return each text's duplicate n-gram fraction and top n-gram fraction, for n-grams of ``width`` hashes."""
    ngrams = hash_windows(hashes, width)
    ratios = np.zeros((len(offsets) - 1, 2))
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        if (n := end - start - width + 1) > 0:
            run_offsets = np.append(
                np.flatnonzero(is_run_start(np.sort(ngrams[start : start + n]))), n
            )
            ratios[row] = (n + 1 - len(run_offsets)) / n, (
                run_offsets[1:] - run_offsets[:-1]
            ).max() / n
    return ratios.T


def compute_document_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute vocabulary-independent features of each full text, keyed by name. All are zero for an empty text."""
    data, n_bytes = texts.data, np.diff(texts.bounds)
    histograms = [
        np.bincount(data[start:end], minlength=256)
        for start, end in pairwise(texts.bounds)
    ]
    byte_ratios = _share(np.reshape(histograms, (-1, 256)), n_bytes[:, None])

    words = split_words(texts)
    hashes = hash_words(texts, words)
    lengths = words.ends - words.starts
    n_words = np.diff(words.bounds)
    repeats_previous = ~is_run_start(hashes)
    repeats_previous[words.bounds[words.bounds < len(hashes)]] = False
    ends_sentence = np.isin(data[words.ends - 1], _SENTENCE_ENDS)

    first_words = find_line_starts(texts, words)
    line_word_counts = np.diff(first_words, append=len(hashes))
    last_words = first_words + line_word_counts - 1
    line_offsets = np.searchsorted(first_words, words.bounds)
    line_hashes = hash_ranges(data, words.starts[first_words], words.ends[last_words])
    n_lines = np.diff(line_offsets)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return _share(row_sums(values, words.bounds), n_words)

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return _share(row_sums(values, line_offsets), n_lines)

    duplicate_word_ratio, top_word_ratio = _repetition_ratios(hashes, words.bounds)
    duplicate_bigram_ratio, top_bigram_ratio = _repetition_ratios(
        hashes, words.bounds, 2
    )
    return {
        "n_words": n_words,
        **{
            f"{name}_share": byte_ratios[:, byte_values].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
        "byte_entropy": -(
            byte_ratios * np.log2(np.where(byte_ratios > 0, byte_ratios, 1))
        ).sum(axis=1),
        "mean_word_length": mean_per_word(lengths),
        "word_length_variance": mean_per_word(lengths**2) - mean_per_word(lengths) ** 2,
        "short_word_share": mean_per_word(lengths <= 3),
        "long_word_share": mean_per_word(lengths > 20),
        "sentence_end_share": mean_per_word(ends_sentence),
        "echoed_word_share": mean_per_word(repeats_previous),
        "repeated_word_share": duplicate_word_ratio,
        "commonest_word_share": top_word_ratio,
        "repeated_pair_share": duplicate_bigram_ratio,
        "commonest_pair_share": top_bigram_ratio,
        "repeated_phrase_share": _repetition_ratios(hashes, words.bounds, 5)[0],
        "words_per_line": _share(n_words, n_lines),
        "short_line_share": mean_per_line(line_word_counts < 4),
        "finished_line_share": mean_per_line(ends_sentence[last_words]),
        "repeated_line_share": _repetition_ratios(line_hashes, line_offsets)[0],
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(Texts.of(texts)).values()))


def _with_statistics(docs: DataFrame) -> DataFrame:
    def extract_features(texts: pa.Array) -> list[pa.Array]:
        matrix = _build_feature_matrix(texts)
        return [
            to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
        ]

    return with_arrow_columns(
        docs, extract_features, "statistics array<double>", "text"
    ).drop("text")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train the classifier on at most ``max_documents`` documents with a ``quality`` of 0 or 1 in ``labels``.

    Texts stay on the executors. Null ids and labels are ignored. With no labels, the model scores every text 0.5.
    """
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("label"))
    sample = (
        sample_labelled_documents(docs, labels, max_documents, _with_statistics)
        .toArrow()
        .sort_by("doc_id")
    )
    n_features = _build_feature_matrix(pa.array([""])).shape[1]
    features = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    weights = sample["weight"].to_numpy()
    return fit_forest(
        features,
        sample["label"].to_numpy(),
        weights * len(weights) / max(weights.sum(), 1),
        params,
    )


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add ``quality_score``, the predicted probability of label 1 for each full text, without a shuffle.

    Null text is treated as empty. Rows are scored independently, regardless of id or length. Other columns are preserved
    and an existing ``quality_score`` column is overwritten. Empty input returns an empty DataFrame.
    """
    return with_arrow_columns(
        docs,
        lambda texts: [forest.probabilities(_build_feature_matrix(texts))],
        "quality_score double",
        "text",
    )
