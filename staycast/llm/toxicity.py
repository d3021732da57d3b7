"""Toxic span detection with a conditional random field (CRF), and document-level toxicity scoring.

The CRF is trained on labelled tokens from a bounded sample, then tags every token of every document without a shuffle.
Its marginals are summed to get the expected number of toxic tokens in a document's most toxic passages, which a
logistic regression converts to a score.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.hashing import seeded_hash
from staycast.llm import crf
from staycast.llm.batches import (
    WorkerSingleton,
    Texts,
    iter_chunks,
    row_indices,
    release_unused_memory,
    to_struct_list_array,
    with_arrow_columns,
)
from staycast.llm.documents import nest_columns
from staycast.llm.shingles import compute_shingle_sets
from staycast.llm.training import sample_labelled_documents, sigmoid
from staycast.llm.words import WordSpans, hash_ranges, mix64, find_runs, sorted_distinct
from staycast.sources.scratch import stage_table, temporary_results

MAX_TRAINING_DOCUMENTS = 8000
MAX_TRAINING_BYTES = 8 * 2**20
THRESHOLD = 0.5

_N_FEATURES = 2**20
_PREFIX_BYTES = (4, 5, 6, 7)
_SUFFIX_BYTES = 3
_IS_TOKEN_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

# Used to derive token labels: the fraction of a toxic word's occurrences that are in toxic documents, and the minimum
# log-likelihood ratio for a word or prefix to count as toxic.
_TOXIC_SHARE = 0.95
_MIN_EVIDENCE = 9.0

# Sliding window sizes for document scoring: roughly a few sentences and a few paragraphs.
_PASSAGE_TOKENS = (50, 200)

_PREDICTION_SCHEMA = "toxicity double, toxic_spans array<struct<start: long, end: long, probability: double>>"


class ToxicityModel(NamedTuple):
    """The CRF's hashed feature weights and coupling, and the logistic regression coefficients for document scores."""

    weights: np.ndarray
    coupling: float
    coefficients: np.ndarray


def _tokenize(texts: Texts) -> tuple[WordSpans, pa.DictionaryArray]:
    """Split texts into alphanumeric tokens and return their spans and lowercased words."""
    in_token = _IS_TOKEN_BYTE[texts.data]
    # Characters with these UTF-8 lead bytes are punctuation and symbols.
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        in_token[
            np.flatnonzero(texts.data == lead_byte)[:, None] + np.arange(n_bytes)
        ] = False
    tokens = find_runs(in_token, texts.bounds)
    with_gaps = Texts(
        texts.data,
        np.append(np.column_stack([tokens.starts, tokens.ends]), len(texts.data)),
    ).to_arrow()
    encoded = with_gaps.take(np.arange(0, len(with_gaps), 2)).dictionary_encode()
    lowercased = pc.utf8_lower(
        encoded.dictionary.cast(pa.large_string())
    ).dictionary_encode()
    return tokens, lowercased.take(encoded.indices)


def _featurize_tokens(words: pa.DictionaryArray, bounds: np.ndarray) -> crf.Sequences:
    """Build hashed token features: the word, its prefixes, its suffix and a bias term."""
    data, offsets = Texts.of(words.dictionary)
    starts, ends = offsets[:-1], offsets[1:]
    prefixes = [(starts, np.minimum(starts + n, ends)) for n in _PREFIX_BYTES]
    parts = [
        (starts, ends),
        *prefixes,
        (np.maximum(ends - _SUFFIX_BYTES, starts), ends),
        (starts, starts),
    ]
    hashes = (
        mix64(hash_ranges(data, *part) + np.uint64(template))
        for template, part in enumerate(parts)
    )
    features = np.stack(
        [(part_hashes % _N_FEATURES).astype(np.int32) for part_hashes in hashes]
    )
    return crf.Sequences(features, words.indices.to_numpy(), bounds)


def _featurize_texts(texts: pa.Array) -> crf.Sequences:
    """Tokenize texts in chunks and featurize them, storing only a vocabulary index for each token."""
    words, token_counts = [], [[0]]
    for chunk in iter_chunks(texts):
        tokens, chunk_words = _tokenize(Texts.of(texts[chunk]))
        words.append(chunk_words)
        token_counts.append(np.diff(tokens.bounds))
    return _featurize_tokens(
        pa.chunked_array(words).unify_dictionaries().combine_chunks(),
        np.concatenate(token_counts).cumsum(),
    )


def _tags_from_documents(sequences: crf.Sequences, is_toxic: np.ndarray) -> np.ndarray:
    """Label the tokens in toxic documents whose word, or one of its prefixes, rarely occurs in clean documents."""
    vocab_size = sequences.features.shape[1]
    clean_freq, toxic_freq = doc_freq = np.zeros((2, vocab_size), int)
    for documents, tokens, bounds in sequences.pieces():
        doc_idx, word_idx = np.divmod(
            sorted_distinct(row_indices(bounds) * vocab_size + sequences.kinds[tokens]),
            max(vocab_size, 1),
        )
        np.add.at(
            doc_freq.ravel(), is_toxic[documents][doc_idx] * vocab_size + word_idx, 1
        )
    base_rate = min((toxic_freq.sum() + 1) / (doc_freq.sum() + 2), 0.9)
    word_llr = toxic_freq * np.log(_TOXIC_SHARE / base_rate) + clean_freq * np.log(
        (1 - _TOXIC_SHARE) / (1 - base_rate)
    )
    prefixes = sequences.features[1 : 1 + len(_PREFIX_BYTES)]
    prefix_llr = np.max(
        [np.bincount(prefix, word_llr)[prefix] for prefix in prefixes], axis=0
    )
    is_toxic_word = (word_llr >= _MIN_EVIDENCE) | (
        (prefix_llr >= _MIN_EVIDENCE) & (word_llr > 0)
    )
    return is_toxic_word[sequences.kinds] & is_toxic.repeat(np.diff(sequences.bounds))


def _tags_from_spans(texts: Texts, spans: list[list[dict] | None]) -> np.ndarray:
    """Label the tokens that overlap an annotated span."""
    tokens, _ = _tokenize(texts)
    starts, ends = texts.character_spans(tokens.starts, tokens.ends)
    tags = np.zeros(len(starts), bool)
    for (first, end), doc_spans in zip(pairwise(tokens.bounds), spans, strict=True):
        for span in doc_spans or ():
            tags[first:end] |= (starts[first:end] < span["end"]) & (
                ends[first:end] > span["start"]
            )
    return tags


def _non_duplicate_mask(texts: pa.Array) -> np.ndarray:
    """Flag texts that are not near-duplicates of an earlier one. Duplicates would inflate the evidence for a word."""
    seen: set[int] = set()
    is_unique = []
    for chunk in iter_chunks(texts):
        for shingles in compute_shingle_sets(Texts.of(texts[chunk]), 5):
            sketch = set(shingles[:16].tolist())
            is_unique.append(2 * len(sketch & seen) <= len(sketch))
            seen |= sketch
    return np.array(is_unique, bool)


def _document_features(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build document features: an intercept and, per window size, log1p of the maximum expected toxic token count.

    Clean text elsewhere in the document would dilute a mean or inflate a sum, but does not affect these features.
    """
    cumulative = np.append(0, np.cumsum(marginals))
    non_empty = np.flatnonzero(np.diff(bounds))
    text_ends = bounds[row_indices(bounds) + 1]
    max_sums = np.zeros((len(_PASSAGE_TOKENS), len(bounds) - 1))
    for window_max, window_size in zip(max_sums, _PASSAGE_TOKENS):
        window_sums = (
            cumulative[np.minimum(np.arange(len(marginals)) + window_size, text_ends)]
            - cumulative[:-1]
        )
        window_max[non_empty] = np.maximum.reduceat(window_sums, bounds[non_empty])
    return np.column_stack([np.ones(len(bounds) - 1), *np.log1p(max_sums)])


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float = 0.5,
) -> np.ndarray:
    coefficients = np.zeros(features.shape[1])
    for _ in range(30):
        probs = sigmoid(features @ coefficients)
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(coefficients))
        coefficients += np.linalg.solve(
            hessian,
            features.T @ (weights * (labels - probs)) - l2_penalty * coefficients,
        )
    return coefficients


def _collect_training_rows(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Collect a labelled sample of untruncated texts, picked in random order up to half of ``max_bytes`` per class."""
    with temporary_results(docs.sparkSession):
        sample = sample_labelled_documents(docs, labels, max_documents)
        sample = stage_table(
            sample.withColumn("text", F.make_valid_utf8(F.coalesce("text", F.lit(""))))
        )
        remaining_bytes = [max_bytes // 2] * 2
        selected_ids = []
        population = np.zeros(2)
        metadata = sample.select(
            seeded_hash(1, "doc_id"),
            "doc_id",
            "label",
            "weight",
            F.octet_length("text"),
        )
        for _, doc_id, label, weight, size in sorted(metadata.collect()):
            population[label] += weight
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected_ids.append(str(doc_id))
        table = sample.filter(
            f"doc_id IN ({', '.join(selected_ids) or 'NULL'})"
        ).toArrow()
    table = table.sort_by([("label", "descending"), ("doc_id", "ascending")])
    texts_by_class = (
        table.filter(pc.equal(table["label"], label))["text"].combine_chunks()
        for label in (1, 0)
    )
    table = table.filter(
        np.concatenate([_non_duplicate_mask(texts) for texts in texts_by_class])
    )
    label = table["label"].to_numpy()
    weight = (
        population[label]
        / np.bincount(label)[label]
        * len(label)
        / max(population.sum(), 1)
    )
    return table.drop_columns("weight").append_column("weight", pa.array(weight))


def _fit_sample(sample: pa.Table) -> ToxicityModel:
    """Fit on a table of ``text``, ``label``, ``weight`` and optional ``spans``, working in chunks to limit memory."""
    is_toxic = sample["label"].to_numpy() == 1
    if not is_toxic.any():
        return ToxicityModel(
            np.full(_N_FEATURES, -10.0), 0.0, np.array([-100.0, 0.0, 0.0])
        )

    texts = sample["text"].combine_chunks()
    sequences = _featurize_texts(texts)
    if "spans" in sample.column_names:
        spans = sample["spans"].to_pylist()
        tags = np.concatenate(
            [
                _tags_from_spans(Texts.of(texts[chunk]), spans[chunk])
                for chunk in iter_chunks(texts)
            ]
        )
    else:
        tags = _tags_from_documents(sequences, is_toxic)
    release_unused_memory()
    weights, coupling = crf.fit(sequences, tags, _N_FEATURES)
    marginals, _ = crf.compute_marginals(sequences, weights, coupling)
    features = np.concatenate(
        [
            _document_features(marginals[tokens], bounds)
            for _, tokens, bounds in sequences.pieces()
        ]
    )
    return ToxicityModel(
        weights,
        coupling,
        _fit_logistic(features, is_toxic, sample["weight"].to_numpy()),
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    spans: str | None = None,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Fit on documents with a ``toxic`` value of 0 or 1 in ``labels``, capped at ``max_documents`` and ``max_bytes``.

    ``spans`` optionally names a column of ``labels`` with the ``start`` and ``end`` of each toxic span in code points.
    If omitted, token labels are derived from document labels. Null ids and labels are ignored. If there are no toxic
    examples, the model scores every text as 0.
    """
    annotations = [F.col(spans).alias("spans")] if spans else []
    labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label"), *annotations
    )
    model = _fit_sample(_collect_training_rows(docs, labels, max_documents, max_bytes))
    release_unused_memory()
    return model


def _predict_batch(texts: Texts, model: ToxicityModel) -> list:
    tokens, words = _tokenize(texts)
    marginals, _ = crf.compute_marginals(
        _featurize_tokens(words, tokens.bounds), model.weights, model.coupling
    )
    runs = find_runs(marginals >= THRESHOLD, tokens.bounds)
    start, end = texts.character_spans(
        tokens.starts[runs.starts], tokens.ends[runs.ends - 1]
    )
    max_probs = np.maximum.reduceat(marginals, runs.starts)
    scores = sigmoid(_document_features(marginals, tokens.bounds) @ model.coefficients)
    return [
        scores,
        to_struct_list_array(runs.bounds, start=start, end=end, probability=max_probs),
    ]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` (``start`` and ``end`` in code points, and ``probability``).

    Only the text is used, without truncation. The score depends on the most toxic passages, so clean text cannot mask a
    toxic passage, and a very long clean text scores like a short one. Null or empty texts get no spans and the lowest
    score. Rows are scored independently, regardless of id. Existing columns are preserved unless they share a name with
    an output column, in which case they are replaced. Empty input returns an empty DataFrame.
    """
    shared_model = WorkerSingleton(docs.sparkSession, ToxicityModel, *model)
    text = F.make_valid_utf8("text")
    return with_arrow_columns(
        docs,
        lambda texts: _predict_batch(Texts.of(texts), shared_model.get()),
        _PREDICTION_SCHEMA,
        text,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below the threshold, with only their original columns."""
    scored = score_toxicity(
        nest_columns(docs).withColumn("text", F.col("row.text")), model
    )
    return scored.filter(F.col("toxicity") < threshold).select("row.*")
