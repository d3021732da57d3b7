"""Running totals, ranks and exact quantiles over groups that are too large for one task.

A standard window processes each group in a single task. These operators split the sort order into buckets, apply the
window within each bucket, and account for preceding buckets with a second, small window over per-bucket aggregates.
Group keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.hashing import seeded_hash
from staycast.sources.scratch import checkpoint_table

_BUCKET, _HASH = "_bucket", "_bucket_hash"
_SHUFFLE_BUCKET_BITS = 12
_VALUE_BUCKETS_PER_LOG_UNIT = 1024


def _assign_buckets(
    df: DataFrame, by: Sequence[str], bucket: Column
) -> tuple[DataFrame, list[str]]:
    """Return the bucketed rows and partition keys. The hash is first, as Spark sorts by a prefix of the first key."""
    return df.withColumn(_BUCKET, bucket).withColumn(_HASH, F.xxhash64(*by, _BUCKET)), [
        _HASH,
        *by,
        _BUCKET,
    ]


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total ``cum_<col>`` and the group total ``total_<col>`` for each of ``sum_cols``.

    ``order_by`` must be unique within a group, and ``bucket`` must be non-decreasing in that order.
    """
    df, keys = _assign_buckets(df, by, bucket)
    group_window = Window.partitionBy(*by).orderBy(_BUCKET)
    running_window = group_window.rowsBetween(Window.unboundedPreceding, 0)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        df.groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            *keys,
            *[
                (F.sum(name).over(running_window) - F.col(name)).alias(
                    f"_before_{name}"
                )
                for name in sum_cols
            ],
            *[
                F.sum(name).over(total_window).alias(f"total_{name}")
                for name in sum_cols
            ],
        )
    )
    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumns(
            {f"cum_{name}": F.sum(name).over(bucket_window) for name in sum_cols}
        )
        .join(offsets, keys)
        .withColumns(
            {f"cum_{name}": F.expr(f"cum_{name} + _before_{name}") for name in sum_cols}
        )
        .drop(_HASH, _BUCKET, *[f"_before_{name}" for name in sum_cols])
    )


def with_preceding_max(
    df: DataFrame, by: Sequence[str], order_by: str, bucket: Column, value_col: str
) -> DataFrame:
    """Add ``earlier_<value_col>``, the maximum over all preceding rows in the group (null for the first row)."""
    df, keys = _assign_buckets(df, by, bucket)
    group_window = (
        Window.partitionBy(*by)
        .orderBy(_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = (
        df.groupBy(*keys)
        .agg(F.max(value_col).alias(value_col))
        .select(*keys, F.max(value_col).over(group_window).alias("_in"))
    )
    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_inside", F.max(value_col).over(bucket_window))
        .join(preceding_max, keys)
        .withColumn(f"earlier_{value_col}", F.greatest("_inside", "_in"))
        .drop(_HASH, _BUCKET, "_inside", "_in")
    )


def _with_rank(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], bucket: Column
) -> DataFrame:
    ranked = running_totals(
        df.withColumn("_one", F.lit(1)), by, order_by, bucket, ["_one"]
    )
    return ranked.withColumnsRenamed(
        {"cum__one": "rank", "total__one": "group_size"}
    ).drop("_one")


def sorted_ranks(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``rank`` and ``group_size``. ``order_by`` must be unique within a group.

    Buckets come from Spark's range partitioning, so they are balanced regardless of the value distribution. Range
    boundaries are sampled and vary between evaluations, so the partitioned data is checkpointed.
    """
    if not by:
        return sorted_ranks(df.withColumn("_all", F.lit(0)), ["_all"], order_by).drop(
            "_all"
        )
    partitioned = checkpoint_table(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    return _with_rank(partitioned, by, order_by, F.col("_slice")).drop("_slice")


def shuffled_ranks(
    df: DataFrame,
    by: Sequence[str],
    key_col: str,
    seed: int,
    bucket_bits: int = _SHUFFLE_BUCKET_BITS,
) -> DataFrame:
    """Add ``group_size`` and a 1-based pseudorandom ``rank`` determined only by the seed and the row keys.

    Each group is split into ``2 ** bucket_bits`` buckets; the bucket count does not affect the ranks.
    """
    hashed = df.withColumn("_draw", seeded_hash(seed, key_col))
    return _with_rank(
        hashed, by, ["_draw", key_col], F.shiftright("_draw", 64 - bucket_bits)
    ).drop("_draw")


def value_distribution(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``cum_weight`` and ``total_weight`` to a histogram with one ``weight`` per group and distinct ``value``.

    Aggregate the result with :func:`quantile`. Spark's exact ``percentile`` would hold a whole group in memory.
    """
    signed_log = F.nanvl(
        F.signum("value") * F.log1p(F.abs("value")), F.lit(float("inf"))
    )
    bucket = F.coalesce(
        F.rint(signed_log * _VALUE_BUCKETS_PER_LOG_UNIT), F.lit(float("-inf"))
    )
    return running_totals(histogram, by, ["value"], bucket, ["weight"])


def quantile(share: float | Column) -> Column:
    """Aggregate a :func:`value_distribution` to an exact quantile, interpolated linearly at ``share * (n - 1)``."""
    position = (F.col("total_weight") - 1) * share

    def value_at(index: Column) -> Column:
        return F.max(
            F.when(
                (F.expr("cum_weight - weight") <= index)
                & (index < F.col("cum_weight")),
                F.col("value"),
            )
        )

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position - F.floor(position))
    )
