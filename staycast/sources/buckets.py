"""Hash-bucketed tables that let a small batch read only the buckets it needs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.sources.scratch import stage_table

BUCKET_COLUMN = "key_bucket"

ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 16_384


def compute_bucket_id(keys: Sequence[str], n_buckets: int) -> Column:
    """Hash the key columns to a bucket ID."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).alias(BUCKET_COLUMN)


def collect_bucket_ids(
    rows: DataFrame, keys: Sequence[str], n_buckets: int
) -> list[int]:
    """Collect the distinct bucket IDs of the keys in ``rows``."""
    return [
        bucket
        for (bucket,) in rows.select(compute_bucket_id(keys, n_buckets))
        .distinct()
        .collect()
    ]


class BucketedLookup:
    """A static lookup table read in every micro-batch. It is partitioned by key hash once, unless it fits in one bucket."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = keys
        self._n_buckets = min(math.ceil(rows.count() / ROWS_PER_BUCKET), MAX_BUCKETS)
        if self._n_buckets > 1:
            rows = stage_table(
                rows.select("*", compute_bucket_id(keys, self._n_buckets)).hint(
                    "rebalance", BUCKET_COLUMN
                ),
                [BUCKET_COLUMN],
            )
        self._rows = rows

    def around(self, batch: DataFrame) -> DataFrame:
        """Prune the table to the buckets of the batch's keys, returning a superset of the rows with those keys."""
        if self._n_buckets <= 1:
            return self._rows
        return self._rows.filter(
            F.col(BUCKET_COLUMN).isin(
                collect_bucket_ids(batch, self._keys, self._n_buckets)
            )
        ).drop(BUCKET_COLUMN)
