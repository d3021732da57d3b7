"""Bounded sampling of labelled documents for classifier training, and model persistence."""

from collections.abc import Callable
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.errors import StaycastError
from staycast.functions.hashing import seeded_hash
from staycast.sources import files

Model = TypeVar("Model", bound=NamedTuple)

N_FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used for evaluation. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0,
        F.lit(False),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int,
    featurize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return a stratified sample of up to ``max_documents`` labelled documents, about half per class if available.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null id or a label other than 0 or 1 are ignored. Rows
    are deduplicated by id, keeping the highest label. ``weight`` is the number of labelled rows a document represents.
    ``featurize`` converts ``text`` to the model's input.
    """

    def deduplicate_by_id(df: DataFrame) -> DataFrame:
        other_cols = [name for name in df.columns if name not in ("doc_id", "label")]
        return (
            df.groupBy("doc_id")
            .agg(F.max(F.struct("label", *other_cols)).alias("own"))
            .select("doc_id", "own.*")
        )

    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    class_counts = valid_labels.agg(
        F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
    ).first()
    weight = F.array([F.lit(max(1.0, 2 * n / max_documents)) for n in class_counts])[
        F.col("label")
    ]
    sample_key = (
        F.shiftrightunsigned(seeded_hash(0, "doc_id"), 11) / 2**53 * F.col("weight")
    )
    sampled = (
        deduplicate_by_id(
            valid_labels.withColumn("weight", weight).filter(sample_key < 1)
        )
        .orderBy(sample_key, "doc_id")
        .limit(max_documents)
    )
    return deduplicate_by_id(
        featurize(docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id"))
    )


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a fitted classifier or whitening model as a single JSON file."""
    files.write_json(
        spark,
        path,
        {name: np.asarray(values).tolist() for name, values in model._asdict().items()},
    )


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model saved by :func:`save_model`."""
    saved = files.read_json(spark, path)
    if saved is None or set(saved) != set(model_class._fields):
        raise StaycastError(f"there is no {model_class.__name__} at {path}")
    return model_class(**{name: np.array(values) for name, values in saved.items()})
