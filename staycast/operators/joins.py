"""Join helpers that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.session import is_local_mode
from staycast.sources.scratch import checkpoint_table

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# The build side of a shuffle hash join cannot spill, so larger partitions use a sort-merge join.
MAX_HASHED_BYTES = 128 * 1024 * 1024
# Target rows per task in a sort-merge join of two large tables, counting both sides.
ROWS_PER_MERGE = 1_000_000
# Target build-side rows per task when hash joining a narrow table to a wide one.
ROWS_PER_HASH = 250_000


def join_skewed(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key in ``rows`` across tasks.

    Spark does not split a skewed join that shares its partitioning with an upstream or downstream aggregation. Adding
    the key's hash to the join keys gives the join its own partitioning. As the leading sort key, the hash also sorts
    much faster than IDs with a common prefix. The join keys must have the same types on both sides.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*join_keys)
    return (
        rows.withColumn("_key", key_hash)
        .join(lookup.withColumn("_key", key_hash), ["_key", *join_keys], how)
        .drop("_key")
    )


def partitioned_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two materialized tables with nearly unique keys, limiting the number of rows per task.

    By default, Spark sizes partitions by compressed bytes and caps their number at the session's shuffle setting.
    """
    n_partitions = math.ceil((left.count() + right.count()) / ROWS_PER_MERGE)
    if n_partitions > 1:
        left = left.repartition(n_partitions, *join_keys)
        right = right.repartition(n_partitions, *join_keys)
    return left.join(right, list(join_keys), how)


def join_wide(
    narrow: DataFrame, wide: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner equi-join two materialized tables with nearly unique keys, without buffering the ``wide`` rows.

    A sort-merge join would spill all the wide rows. A shuffle hash join with ``narrow`` as the build side streams them.
    """
    n_rows = narrow.count()
    cores = narrow.sparkSession.sparkContext.defaultParallelism
    if n_rows <= ROWS_PER_HASH:
        return join_skewed(narrow, wide, join_keys)
    n_partitions = cores * math.ceil(n_rows / ROWS_PER_HASH / cores)
    return (
        narrow.repartition(n_partitions, *join_keys)
        .hint("shuffle_hash")
        .join(wide.repartition(n_partitions, *join_keys), list(join_keys))
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether an already materialized table is small enough to broadcast."""
    return _estimate_size_bytes(df) <= MAX_BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame, optional: bool = False) -> DataFrame:
    """Materialize a derived lookup table and broadcast it if it is small, otherwise falling back to a shuffle join.

    The optimizer cannot tell that an aggregate of a large table is small until it has also shuffled the other side.
    A large lookup gets a shuffle hash join hint if its partitions are small enough, to avoid sorting the other side.
    If ``optional`` is set, the broadcast is skipped when the session has automatic broadcast joins disabled.
    """
    return prepare_lookup(lookup, optional)[0]


def prepare_lookup(lookup: DataFrame, optional: bool = False) -> tuple[DataFrame, bool]:
    """Return the result of :func:`broadcast_if_small` and whether it is broadcast."""
    lookup, conf = checkpoint_table(lookup), lookup.sparkSession.conf
    skip_broadcast = optional and conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    n_bytes = _estimate_size_bytes(lookup)
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    if n_bytes <= MAX_BROADCAST_BYTES and not skip_broadcast:
        return F.broadcast(lookup), True
    return (
        lookup.hint("shuffle_hash")
        if n_bytes <= n_partitions * MAX_HASHED_BYTES
        else lookup
    ), False


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def repartition_across_cores(
    rows: DataFrame, in_order_of: Sequence[str] = ()
) -> DataFrame:
    """Repartition across all cores before a fan-out step, since Spark sizes partitions by input rather than output.

    ``in_order_of`` range-partitions and sorts by the given columns, so that a downstream aggregation can combine most
    rows map-side before the next shuffle.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A cluster may not have started its executors yet, so the current core count is only a lower bound.
    n_partitions = cores if is_local_mode(spark) else max(cores, shuffle_partitions)
    if in_order_of:
        return rows.repartitionByRange(n_partitions, *in_order_of).sortWithinPartitions(
            *in_order_of
        )
    return rows.repartition(n_partitions)
