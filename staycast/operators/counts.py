"""Point-in-time counts of a stay's events per feature, strictly before each prediction.

Joining every event to every prediction of its stay is quadratic in the length of the stay. Instead, a stay's events
and its predictions for all tasks are unioned into one *timeline*, with a single shuffle, and scanned once in time
order (a sweep-line pass). The result has one row per prediction, with its counts as a map.

A stay too long for one Spark task is split into segments of roughly equal row count. Each segment is a separate
timeline, initialized with the totals of the preceding segments. Those totals come from a second, much smaller sweep
over the segments.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from staycast.columns import PREDICTION_KEYS, STAY_ID
from staycast.operators import kernels
from staycast.operators.codes import tally_events
from staycast.operators.joins import broadcast_if_small, join_skewed, union_all
from staycast.session import run_concurrently
from staycast.sources.scratch import checkpoint_table

# A stay with more events and predictions than this is split into segments.
MAX_TIMELINE_ROWS = 65_536

# Target number of events and predictions sorted per partition, regardless of total input size.
ROWS_PER_SWEEP = 1_000_000

# Maximum number of segments across all long stays. Past this limit, the segments get larger instead.
_MAX_SEGMENTS = 65_536

_HORIZON_SLOTS = 2**21

# A code map with at most this many codes is serialized into the task closure.
_MAX_CODES_IN_TASKS = 100_000


class ShortStays(NamedTuple):
    """All events of the stays with at most ``max_events`` coded events, bucketed by stay ID."""

    rows: DataFrame
    n_buckets: int
    max_events: int


class _TimelinePartitioning(NamedTuple):
    """The number of timeline partitions, and whether the events are already bucketed by timeline to match."""

    n: int
    bucketed: bool = False


def _swept(
    events: DataFrame,
    questions: DataFrame,
    keep: Sequence[str],
    partitions: _TimelinePartitioning | None = None,
) -> DataFrame:
    """Return the ``keep`` columns of each query in ``questions`` with the ``counts`` of prior events on its ``timeline``.

    ``keep`` must include ``task``. If the events are bucketed, only the query rows are shuffled. Without
    ``partitions``, Spark chooses the partition count.
    """
    weight_columns = ["n"] if "n" in events.columns else []
    query_rows = questions.select("timeline", "time", *keep)
    event_rows = events.select("timeline", "time", "task", "feature", *weight_columns)
    # Queries sort before events with the same timestamp, so those events are not counted. The hash is the first sort
    # key because Spark sorts by a prefix of that key, and IDs tend to share a prefix.
    hash_column = {"hash": F.xxhash64("timeline")}
    timeline_keys = ["hash", "timeline"]
    sort_keys = ["time", F.isnotnull("feature")]
    if partitions and partitions.bucketed:
        # The window forces each timeline into one sorted partition. Unlike repartition, it shuffles only if needed.
        window = (
            Window.partitionBy(*timeline_keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        combined = union_all(
            [query_rows.repartition(partitions.n, "timeline"), event_rows]
        ).withColumns(hash_column)
        combined = combined.withColumn("timeline", F.first("timeline").over(window))
    else:
        combined = union_all([query_rows, event_rows])
        combined = (
            combined.repartition(partitions.n, "timeline")
            if partitions
            else combined.repartition("timeline")
        )
        combined = combined.withColumns(hash_column).sortWithinPartitions(
            *timeline_keys, *sort_keys
        )
    counts_field = StructField("counts", MapType(StringType(), LongType()))
    return combined.drop("hash", "time").mapInArrow(
        kernels.sweep, StructType([*combined.select(*keep).schema, counts_field])
    )


def _find_long_stays(
    stay_sizes: DataFrame, cohort: DataFrame, max_rows: int
) -> DataFrame:
    """Return the stays whose combined event and prediction count ``n`` exceeds ``max_rows``."""
    row_counts = union_all(
        [stay_sizes, cohort.select(STAY_ID, F.lit(1).alias("n_events"))]
    )
    return (
        row_counts.groupBy(STAY_ID)
        .agg(F.sum("n_events").alias("n"))
        .filter(F.col("n") > max_rows)
    )


def _prune_future_events(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Drop events at or after their stay's last prediction to avoid shuffling them.

    Stays are hashed into a bounded number of slots so the cutoff times can always be broadcast. On a hash collision,
    the later cutoff applies to both stays, which is safe because it only retains extra events.
    """
    slot = F.xxhash64(STAY_ID).bitwiseAND(_HORIZON_SLOTS - 1).alias("slot")
    cutoffs = (
        cohort.select(slot, "prediction_dttm")
        .groupBy("slot")
        .agg(F.max("prediction_dttm").alias("horizon"))
    )
    return (
        events.select("*", slot)
        .join(F.broadcast(cutoffs), "slot")
        .filter("time < horizon")
        .drop("slot", "horizon")
    )


def _segment_timelines(
    events: DataFrame, questions: DataFrame, n_segments: int
) -> tuple[DataFrame, DataFrame]:
    """Split the events and query rows of long stays into segments, each with its own ``timeline``.

    Identical events are pre-aggregated into counts. Rows are then range-partitioned by stay and time, so segments are
    similar in size even if timestamps are skewed. The checkpoint is required because Spark samples the range
    boundaries, which can change between evaluations.
    """
    event_counts = events.groupBy(STAY_ID, "time", "task", "feature").agg(
        F.count("*").alias("n")
    )
    sort_keys = [
        STAY_ID,
        "time",
        F.isnotnull("feature"),
        F.xxhash64(*PREDICTION_KEYS, "feature"),
    ]
    partitioned = union_all([questions, event_counts]).repartitionByRange(
        n_segments, *sort_keys
    )
    segmented = checkpoint_table(
        partitioned.withColumn("segment", F.spark_partition_id())
    )
    keys = [STAY_ID, "segment"]
    query_rows = segmented.filter("feature IS NULL")
    event_rows = segmented.filter("feature IS NOT NULL").select(
        "segment", *event_counts.columns
    )

    segment_as_time = {"timeline": F.col(STAY_ID), "time": F.col("segment")}
    initial_counts = _swept(
        event_rows.groupBy(*keys, "task", "feature")
        .agg(F.sum("n").alias("n"))
        .withColumns(segment_as_time),
        query_rows.select(*keys, "task").distinct().withColumns(segment_as_time),
        keep=[*keys, "task"],
    )
    # The initial counts have a null time, so they sort first in their segment.
    timeline = {"timeline": F.concat_ws(" ", "segment", STAY_ID)}
    return union_all([explode_counts(initial_counts), event_rows]).withColumns(
        timeline
    ), query_rows.withColumns(timeline)


def _event_features(code_map: DataFrame) -> DataFrame:
    """Map each code to its ``feature``. ``task`` is null unless tasks disagree, so most events are not copied per task."""
    if "task" not in code_map.columns:
        return code_map.selectExpr("code", "string(NULL) AS task", "feature")
    shared_mapping = (
        "array(named_struct('task', string(NULL), 'feature', min(feature)))"
    )
    mappings = F.expr(
        f"IF(min(feature) = max(feature), {shared_mapping}, collect_list(struct(task, feature))) AS readings"
    )
    return code_map.groupBy("code").agg(mappings).select("code", F.inline("readings"))


def point_in_time_counts(
    events: DataFrame,
    cohort: DataFrame,
    code_map: DataFrame | None = None,
    vocabulary: DataFrame | None = None,
    keep: Sequence[str] = (),
    max_timeline_rows: int = MAX_TIMELINE_ROWS,
    stay_sizes: DataFrame | None = None,
    short_stays: ShortStays | None = None,
) -> DataFrame:
    """Return one row per task and prediction with per-feature ``counts`` of the stay's strictly earlier events.

    Duplicate events are each counted; events with a null time or code are ignored. The map is sorted by feature and
    omits zeros, so it is empty for a prediction with no prior events. ``keep`` lists extra cohort columns to return.

    ``code_map`` maps each ``code`` to its ``feature``, per ``task`` if it has that column. By default, code types are
    inferred per task from the events of its stays. If ``vocabulary`` is given, only its features are counted. Passing
    ``stay_sizes`` from :func:`tally_events` along with the code map saves a pass over the events. Passing bucketed
    ``short_stays``, as the event store does, avoids shuffling those events.
    """
    if short_stays:
        max_timeline_rows = min(max_timeline_rows, short_stays.max_events)
    if code_map is None:
        code_map, stay_sizes = tally_events(events.drop("text_value"), cohort)
    elif stay_sizes is None:
        stay_sizes = events.select(STAY_ID, F.lit(1).alias("n_events"))

    def build_feature_lookup() -> DataFrame:
        lookup = _event_features(code_map)
        return broadcast_if_small(
            lookup
            if vocabulary is None
            else join_skewed(lookup, vocabulary, "feature", "left_semi")
        )

    def detect_long_stays() -> tuple[DataFrame | None, int]:
        long_stay_sizes = checkpoint_table(
            _find_long_stays(stay_sizes, cohort, max_timeline_rows)
        )
        n_rows = long_stay_sizes.agg(F.sum("n")).first()[0]
        return (
            (broadcast_if_small(long_stay_sizes.select(STAY_ID)), n_rows)
            if n_rows
            else (None, 0)
        )

    def choose_partitioning() -> _TimelinePartitioning | None:
        if short_stays:
            return _TimelinePartitioning(short_stays.n_buckets, bucketed=True)
        min_partitions = (
            stay_sizes.agg(F.zeroifnull(F.sum("n_events"))).first()[0] + cohort.count()
        ) / ROWS_PER_SWEEP
        cores = events.sparkSession.sparkContext.defaultParallelism
        return (
            _TimelinePartitioning(cores * math.ceil(min_partitions / cores))
            if min_partitions > 1
            else None
        )

    planning_jobs = [build_feature_lookup, detect_long_stays, choose_partitioning]
    feature_lookup, (long_stays, n_long_rows), partitions = run_concurrently(
        events.sparkSession, planning_jobs
    )
    output_columns = [*PREDICTION_KEYS, *keep]
    predictions = cohort.select(
        *dict.fromkeys([STAY_ID, *output_columns]),
        F.col("prediction_dttm").alias("time"),
    )

    def prepare_events(df: DataFrame) -> DataFrame:
        pruned = _prune_future_events(
            df.selectExpr(STAY_ID, "event_time AS time", "code"), cohort
        )
        return join_skewed(pruned, feature_lookup, "code")

    def filter_short_stays(df: DataFrame) -> DataFrame:
        df = (
            df
            if long_stays is None
            else join_skewed(df, long_stays, STAY_ID, "left_anti")
        )
        return df.withColumn("timeline", F.col(STAY_ID))

    source_events = short_stays.rows if short_stays else events
    counts = _swept(
        filter_short_stays(prepare_events(source_events)),
        filter_short_stays(predictions),
        output_columns,
        partitions,
    )
    if long_stays is None:
        return counts
    segments = _segment_timelines(
        *[
            join_skewed(df, long_stays, STAY_ID, "left_semi")
            for df in (prepare_events(events), predictions)
        ],
        n_segments=min(math.ceil(n_long_rows / max_timeline_rows), _MAX_SEGMENTS),
    )
    return counts.union(_swept(*segments, output_columns))


def explode_counts(counts: DataFrame) -> DataFrame:
    """Explode the ``counts`` map to long format: one row per prediction and ``feature``, with its count ``n``."""
    return counts.select(
        *counts.drop("counts").columns, F.explode("counts").alias("feature", "n")
    )


def aggregate_feature_counts(code_counts: DataFrame, code_map: DataFrame) -> DataFrame:
    """Roll up each prediction's raw code counts by feature, in the long format of :func:`explode_counts`.

    Each code must map to one feature. Counts are summed within each row, so only a very large code map needs a shuffle.
    """
    code_counts = code_counts.select(*PREDICTION_KEYS, "counts")
    code_map = code_map.select("code", "feature")
    local_map = code_map.limit(_MAX_CODES_IN_TASKS + 1).toArrow()
    if len(local_map) <= _MAX_CODES_IN_TASKS:
        return explode_counts(
            code_counts.mapInArrow(
                partial(kernels.regroup, code_map=local_map), code_counts.schema
            )
        )
    exploded = explode_counts(code_counts).withColumnRenamed("feature", "code")
    return (
        join_skewed(exploded, code_map, "code")
        .groupBy(*PREDICTION_KEYS, "feature")
        .agg(F.sum("n").alias("n"))
    )


def total_count() -> Column:
    """Return an expression that sums the values of a row's ``counts`` map."""
    return F.expr("aggregate(map_values(counts), 0L, (total, n) -> total + n)")


def sum_count_maps() -> Column:
    """Return an aggregate that sums a prediction's ``counts`` maps across batches. Assumes few maps per prediction."""
    merge_expr = "(total, more) -> map_zip_with(total, more, (feature, a, b) -> coalesce(a, 0) + coalesce(b, 0))"
    return F.expr(
        f"aggregate(collect_list(counts), cast(map() AS map<string, bigint>), {merge_expr}) AS counts"
    )


def align_vocabulary(cells: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``feature_index`` from the vocabulary, dropping rows with out-of-vocabulary features."""
    return cells.join(vocabulary.select("feature", "feature_index"), "feature")


def join_prior_events(
    events: DataFrame, cohort: DataFrame, code_map: DataFrame
) -> DataFrame:
    """Join each prediction to the prior events of its stay, for chart review and data leakage checks.

    Intended for tasks that predict once per stay, where each event appears at most once per task.
    """
    predictions = cohort.select(
        *PREDICTION_KEYS,
        STAY_ID,
        "prediction_dttm",
        F.col("hospitalization_id").alias("current"),
    )
    lookups = [
        partial(broadcast_if_small, lookup)
        for lookup in (code_map.select("code", "feature"), predictions)
    ]
    code_map, predictions = run_concurrently(events.sparkSession, lookups)
    return (
        join_skewed(join_skewed(events, code_map, "code"), predictions, STAY_ID)
        .filter("event_time < prediction_dttm")
        .withColumn("from_sibling", F.col("hospitalization_id") != F.col("current"))
        .select(
            *PREDICTION_KEYS,
            "event_time",
            "code",
            "feature",
            "numeric_value",
            "from_sibling",
        )
    )
