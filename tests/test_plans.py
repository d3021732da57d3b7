"""Tests for physical plan properties that are not visible in query results on small tables."""

import re

import pytest
from pyspark.sql import functions as F

from staycast.columns import STAY_ID
from staycast.operators import counts as counting
from staycast.operators.counts import point_in_time_counts
from staycast.operators.encounters import attach_encounter
from staycast.operators.events import filter_cohort_events
from staycast.queries import evaluation, events, features
from tests.support import get_physical_plan


@pytest.fixture
def nothing_is_small(setting):
    """Disable auto-broadcast joins and lower AQE size thresholds so Spark plans small tables like large ones."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "100")
    setting("spark.sql.shuffle.partitions", 32)


def make_skewed_df(spark, n_rows, *columns):
    """Build a DataFrame in which a third of the rows belong to one stay."""
    stay_id_expr = "string(IF(id % 3 = 0, 0, id % 1000))"
    return spark.range(n_rows, numPartitions=8).selectExpr(
        f"{stay_id_expr} AS {STAY_ID}",
        f"{stay_id_expr} AS hospitalization_id",
        *columns,
    )


def test_skewed_join_key_is_split_even_between_aggregations_on_that_key(
    spark, nothing_is_small
):
    events_df = make_skewed_df(spark, 60_000, "md5(string(id)) AS code")
    aggregated_df = (
        filter_cohort_events(events_df, make_skewed_df(spark, 3000))
        .groupBy(STAY_ID)
        .agg(F.max("code"))
    )
    enriched_df = attach_encounter(
        events_df.drop(STAY_ID),
        make_skewed_df(spark, 3000, "'p' AS patient_id").dropDuplicates(
            ["hospitalization_id"]
        ),
    )
    assert "skew=true" in get_physical_plan(
        aggregated_df
    ) and "skew=true" in get_physical_plan(enriched_df)


def test_filtering_to_small_cohort_does_not_shuffle_events(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", 1)
    filtered_df = filter_cohort_events(
        make_skewed_df(spark, 3000, "id"), make_skewed_df(spark, 1)
    )
    assert "hashpartitioning" not in get_physical_plan(filtered_df)
    assert sorted(row.id for row in filtered_df.collect()) == [
        n for n in range(3000) if n % 3 == 0 or n % 1000 == 0
    ]


def test_long_stay_is_counted_across_partitions(spark, nothing_is_small):
    time_template = "timestampadd(MINUTE, {}, TIMESTAMP_NTZ '2020-01-01')"
    events_df = make_skewed_df(
        spark,
        30_000,
        f"{time_template.format('id')} AS event_time",
        "'A//b' AS code",
        "1D AS numeric_value",
    )
    cohort_df = make_skewed_df(
        spark,
        3000,
        "'t' AS task",
        "string(id) AS prediction_id",
        f"{time_template.format('id * 10')} AS prediction_dttm",
    )
    counts_df = point_in_time_counts(
        events_df, cohort_df, keep=[STAY_ID], max_timeline_rows=500
    ).withColumn("part", F.spark_partition_id())
    hot_key_rows = [row for row in counts_df.collect() if row[STAY_ID] == "0"]
    assert len({row.part for row in hot_key_rows}) > 8
    for row in hot_key_rows[:50]:
        n_prior_events = sum(
            minute % 3 == 0 or minute % 1000 == 0
            for minute in range(10 * int(row.prediction_id))
        )
        assert row.counts.get("A//b", 0) == n_prior_events


def test_predictions_with_same_timestamp_are_split_across_partitions(
    spark, nothing_is_small
):
    events_df = make_skewed_df(
        spark,
        900,
        "TIMESTAMP_NTZ '2020-01-01' AS event_time",
        "'A//b' AS code",
        "1D AS numeric_value",
    )
    cohort_df = make_skewed_df(
        spark,
        900,
        "'t' AS task",
        "string(id) AS prediction_id",
        "TIMESTAMP_NTZ '2021' AS prediction_dttm",
    )
    counts_df = point_in_time_counts(
        events_df, cohort_df, keep=[STAY_ID], max_timeline_rows=20
    )
    hot_key_rows = [
        row
        for row in counts_df.withColumn("part", F.spark_partition_id()).collect()
        if row[STAY_ID] == "0"
    ]
    assert len({row.part for row in hot_key_rows}) > 4
    assert [row.counts for row in hot_key_rows] == [{"A//b": 300}] * 300


def test_single_day_burst_of_distinct_events_is_split_across_timelines(
    spark, nothing_is_small, monkeypatch
):
    captured_dfs, original_sweep = [], counting._swept

    def spy_sweep(event_counts_df, predictions_df, keep, n_buckets=None):
        captured_dfs.append(event_counts_df)
        return original_sweep(event_counts_df, predictions_df, keep, n_buckets)

    monkeypatch.setattr(counting, "_swept", spy_sweep)
    time_template = "timestampadd({}, id, TIMESTAMP_NTZ '{}')"
    stay_id_expr = f"'s' AS {STAY_ID}"
    burst_time_expr = f"{time_template.format('SECOND', '2020-06-15')} AS event_time"
    events_df = spark.range(20_000).selectExpr(
        stay_id_expr, burst_time_expr, "'A//b' AS code", "1D AS numeric_value"
    )
    future_events_df = events_df.withColumn(
        "event_time", F.expr("TIMESTAMP_NTZ '2030'")
    )
    monthly_time_expr = (
        f"{time_template.format('MONTH', '2020-01-01')} AS prediction_dttm"
    )
    cohort_df = spark.range(12).selectExpr(
        stay_id_expr, "'t' AS task", "hex(id) AS prediction_id", monthly_time_expr
    )

    counts_df = point_in_time_counts(
        events_df.union(future_events_df), cohort_df, max_timeline_rows=1000
    )
    assert [row.counts for row in counts_df.sort("prediction_id").collect()] == [
        {}
    ] * 6 + [{"A//b": 20_000}] * 6
    timelines_df = (
        captured_dfs[-1]
        .filter("time IS NOT NULL")
        .groupBy("timeline")
        .agg(F.sum("n").alias("n"))
    )
    max_events, total_events = timelines_df.agg(F.max("n"), F.sum("n")).first()
    assert max_events < 2000 and total_events == 20_000


def test_events_are_shuffled_once_and_counts_are_not_shuffled(spark, small_dir):
    plan = get_physical_plan(features.count_features(spark, small_dir))
    # One exchange shuffles the events. The other shuffles only one row per stay: its last prediction time.
    assert sorted(re.findall(r"\bExchange (\w+\(?\w*)", plan)) == [
        "hashpartitioning(slot",
        "hashpartitioning(timeline",
    ]
    assert "text_value" not in plan and "numeric_value" not in plan


def test_filters_are_pushed_down_to_file_scans(spark, setting, small_dir):
    setting("spark.sql.maxMetadataStringLength", 5000)
    assert "StringStartsWith(code,LAB//)" in get_physical_plan(
        events.select_domains(spark, small_dir)
    )
    assert "EqualTo(split,test)" in get_physical_plan(
        evaluation.roc_curve(spark, small_dir)
    )


def test_landmark_risk_sets_apply_window_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(evaluation.landmark_risk_sets(spark, small_dir)),
    )
