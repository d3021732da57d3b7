"""Test that rows that are large in memory, such as count maps, are written without a sort."""

import pytest

from staycast.session import MAX_OPEN_FILES, unsorted_writes
from staycast.sources.schemas import Table
from staycast.sources.scratch import stage_table
from staycast.sources.stores import TaskPartitionedStore
from tests.support import plans_of_writes, collect_sorted_tuples

PAIRS = Table("pairs", "task string, n bigint")
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def make_pairs_df(spark, n_tasks: int):
    return spark.range(200, numPartitions=1).selectExpr(
        f"string(id % {n_tasks}) AS task", "id AS n"
    )


def test_task_store_writes_without_sort(spark, tmp_path):
    store = TaskPartitionedStore(spark, str(tmp_path), PAIRS)
    with plans_of_writes(spark) as plans:
        store.write(make_pairs_df(spark, 3), list("012"))
    assert plans and not any("Sort" in plan for plan in plans)
    assert collect_sorted_tuples(store.read("012")) == collect_sorted_tuples(
        make_pairs_df(spark, 3)
    )


@pytest.mark.parametrize("n_tasks", [3, MAX_OPEN_FILES + 2])
def test_partitioned_staging_plans_no_sort_and_preserves_rows(spark, n_tasks):
    with plans_of_writes(spark) as plans:
        staged_df = stage_table(make_pairs_df(spark, n_tasks), ["task"])
    assert plans and not any("Sort" in plan for plan in plans)
    assert collect_sorted_tuples(staged_df) == collect_sorted_tuples(
        make_pairs_df(spark, n_tasks)
    )


def test_session_config_is_restored_after_last_overlapping_write(spark, setting):
    first = unsorted_writes(spark)
    second = unsorted_writes(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == str(MAX_OPEN_FILES)
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"
    setting(MAX_FILE_WRITERS_KEY, 5)
    with unsorted_writes(spark):
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "5"
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "5"
