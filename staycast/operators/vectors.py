"""Convert feature counts to sparse vectors, using a fixed vocabulary so every task and site has the same columns."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from staycast.errors import TooLargeError
from staycast.operators import kernels
from staycast.sources.scratch import collect_bounded, create_small_table

# Cohort columns appended after the counts in every vector.
EXTRA_COLUMNS = ("age_at_admission",)

# Capped because the vocabulary is held in memory as part of the model.
MAX_VOCABULARY_SIZE = 1_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Feature names in column order (None marks an unused column), and the cohort columns appended after them."""

    features: tuple[str | None, ...]
    extras: tuple[str, ...] = EXTRA_COLUMNS

    def __post_init__(self):
        feature_names = [feature for feature in self.features if feature is not None]
        if len(set(feature_names)) < len(feature_names):
            raise ValueError("a vocabulary cannot list a feature twice")

    @classmethod
    def observed(cls, df: DataFrame) -> "Vocabulary":
        """Build a vocabulary from the distinct ``feature`` values, sorted by code point."""
        feature_rows = collect_bounded(
            df.select("feature").distinct(), MAX_VOCABULARY_SIZE, "features"
        )
        return cls(tuple(sorted(row.feature for row in feature_rows)))

    @classmethod
    def of_catalog(cls, catalog: DataFrame) -> "Vocabulary":
        """Build a vocabulary from a catalog, placing each feature at its ``feature_index``."""
        catalog_rows = collect_bounded(
            catalog.select("feature_index", "feature"),
            MAX_VOCABULARY_SIZE,
            "catalog features",
        )
        by_index = dict(catalog_rows)
        if len(by_index) < len(catalog_rows) or min(by_index, default=0) < 0:
            raise ValueError(
                "the catalog's feature indexes must be unique and not negative"
            )
        if max(by_index, default=0) >= MAX_VOCABULARY_SIZE:
            raise TooLargeError(f"more than {MAX_VOCABULARY_SIZE:,} catalog columns")
        return cls(
            tuple(by_index.get(index) for index in range(max(by_index, default=-1) + 1))
        )

    @property
    def width(self) -> int:
        """The length of a feature vector."""
        return len(self.features) + len(self.extras)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``feature`` with its ``feature_index``."""
        rows = [
            {"feature": name, "feature_index": index}
            for index, name in enumerate(self.features)
            if name is not None
        ]
        return create_small_table(spark, rows, "feature string, feature_index int")


def assemble_vectors(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``counts`` and the vocabulary's extra columns with ``features``, an MLlib sparse vector.

    The counts come first, then the extras with nulls filled as 0. Out-of-vocabulary features are dropped.
    """
    passthrough = df.drop("counts", *vocabulary.extras)
    extras = F.array(
        *[
            F.expr(f"coalesce(nanvl(double(`{name}`), 0D), 0D)")
            for name in vocabulary.extras
        ]
    )
    vectorize = partial(
        kernels.vectorize,
        features=vocabulary.features,
        n_extras=len(vocabulary.extras),
        layout=to_arrow_type(VectorUDT.sqlType()),
    )
    return df.select(
        *passthrough.columns, "counts", extras.cast("array<double>").alias("extras")
    ).mapInArrow(
        vectorize,
        StructType([*passthrough.schema, StructField("features", VectorUDT())]),
    )


def describe_vectors(vectors: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``features`` with human-readable columns: ``width``, ``cells`` (``index:count`` text) and ``extras``."""
    n_counts_sql = f"size(vector.indices) - {len(vocabulary.extras)}"
    pairs_sql = (
        "zip_with(vector.indices, vector.values, (at, n) -> concat(at, ':', bigint(n)))"
    )
    return (
        vectors.withColumn("vector", F.unwrap_udt("features"))
        .withColumns(
            {
                "width": F.col("vector.size"),
                "cells": F.expr(
                    f"array_join(slice({pairs_sql}, 1, {n_counts_sql}), ',')"
                ),
                "extras": F.expr(
                    f"slice(vector.values, {n_counts_sql} + 1, {len(vocabulary.extras)})"
                ),
            }
        )
        .drop("features", "vector")
    )
