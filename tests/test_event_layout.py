"""Tests that counting reads bucketed short stays without a shuffle and still splits long stays into segments."""

import re

import pytest
from pyspark.sql import functions as F

from staycast.columns import STAY_ID
from staycast.operators.counts import ROWS_PER_SWEEP, point_in_time_counts
from staycast.queries.inputs import read
from staycast.sources.schemas import COHORT, EVENTS
from staycast.sources.stores import EventStore
from tests.support import get_final_plan

LONG_STAY_EVENTS = 200


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return read(spark, small_dir, EVENTS), read(spark, small_dir, COHORT)


@pytest.fixture(scope="module")
def store(spark, tables, tmp_path_factory):
    store = EventStore(
        spark,
        str(tmp_path_factory.mktemp("site") / "the site's events"),
        EVENTS,
        LONG_STAY_EVENTS,
    )
    store.replace_rows(tables[0])
    store.seal({})
    return store


@pytest.fixture(scope="module")
def shuffled_counts(tables):
    return collect_counts(point_in_time_counts(*tables))


def collect_counts(counts_df) -> dict:
    return {(row.task, row.prediction_id): row.counts for row in counts_df.collect()}


def get_ancestor_operators(plan: str, node_text: str) -> list[str]:
    """Return the ancestor operators of the single plan line that contains ``node_text``."""
    lines = [
        (re.search("[A-Za-z*]", line).start(), line)
        for line in plan.splitlines()
        if re.search("[A-Z]", line)
    ]
    [node_index] = [index for index, (_, line) in enumerate(lines) if node_text in line]
    depth, ancestors = lines[node_index][0], []
    for indent, line in reversed(lines[:node_index]):
        if indent < depth:
            depth = indent
            ancestors.append(line)
    return ancestors


def test_store_contains_all_events_and_buckets_only_short_stays(spark, store, tables):
    assert (
        store.is_finished() and spark.catalog.listTables("default", "staycast_*") == []
    )
    assert store.read().exceptAll(tables[0]).isEmpty()
    assert (
        spark.read.parquet(store.path).count()
        == tables[0].count()
        > store.short_stays().rows.count()
    )
    assert (
        store.short_stays()
        .rows.groupBy(STAY_ID)
        .agg(F.count("code"))
        .groupBy()
        .max()
        .first()[0]
        <= LONG_STAY_EVENTS
    )


def test_short_stays_are_not_shuffled_and_long_stays_are_segmented(
    store, tables, shuffled_counts
):
    counts_df = point_in_time_counts(
        store.read(), tables[1], short_stays=store.short_stays()
    )
    assert collect_counts(counts_df) == shuffled_counts
    plan = get_final_plan(counts_df)
    ancestors = get_ancestor_operators(plan, "Bucketed: true")
    assert any("MapInArrow" in node for node in ancestors) and not any(
        "Exchange" in node for node in ancestors
    )
    assert "segment" in plan


def test_counts_are_correct_when_spark_ignores_bucketing(
    store, tables, shuffled_counts, setting
):
    setting("spark.sql.unionOutputPartitioning", "false")
    assert (
        collect_counts(
            point_in_time_counts(
                store.read(), tables[1], short_stays=store.short_stays()
            )
        )
        == shuffled_counts
    )


def test_bucket_size_reserves_half_of_task_capacity_for_predictions(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    template_df = tables[0].filter("code IS NOT NULL").drop(STAY_ID).limit(1)
    events_df = (
        spark.range(ROWS_PER_SWEEP + 1)
        .selectExpr(f"string(id % 5000) AS {STAY_ID}")
        .crossJoin(F.broadcast(template_df))
    )
    store = EventStore(spark, str(tmp_path / "events"), EVENTS)
    store.replace_rows(events_df)
    rows_per_file = [
        n_rows
        for _, n_rows in store.read().groupBy("_metadata.file_name").count().collect()
    ]
    assert (
        sum(rows_per_file) == ROWS_PER_SWEEP + 1
        and max(rows_per_file) <= ROWS_PER_SWEEP / 2
    )
