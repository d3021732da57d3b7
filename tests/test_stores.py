import json
import os
import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from staycast.errors import MissingStageError, StaleCountsError
from staycast.sources import files
from staycast.sources.schemas import COUNTS, Table
from staycast.sources.scratch import (
    checkpoint_table,
    get_checkpoint_dir,
    stage_table,
    stage_with_cleanup,
)
from staycast.sources.stores import CountStore, MaterializedTable, TaskPartitionedStore
from staycast.sources.upserts import UpsertTable
from tests.support import at_hour, plans_of_writes, table, collect_sorted_tuples

PAIRS = Table("pairs", "task string, n bigint")


def make_pairs_df(spark, *rows):
    return table(spark, PAIRS.ddl, rows)


def inject_failure(df):
    """Return a DataFrame that raises when evaluated, to simulate a job failing mid-write."""
    return df.repartition(2).withColumn(
        "n", F.when(F.col("n") < 0, F.col("n")).otherwise(F.raise_error("stopped"))
    )


def test_materialized_table_requires_valid_manifest_and_all_data_files(spark, tmp_path):
    store = MaterializedTable(spark, str(tmp_path / "t"), PAIRS)
    assert not store.is_finished()
    store.replace_rows(make_pairs_df(spark, ("a", 1), ("b", 2)))
    assert not store.is_finished()
    store.seal({"scope": "all"})
    assert store.is_made_from({"scope": "all"}) and not store.is_made_from(
        {"scope": "holdout"}
    )

    next((tmp_path / "t").glob("part-*")).unlink()
    assert not store.is_finished()
    store.seal({"scope": "all"})
    with pytest.raises(Exception, match="stopped"):
        store.replace_rows(inject_failure(make_pairs_df(spark, ("c", 3))))
    assert not store.is_made_from({"scope": "all"})

    # The manifest is deliberately truncated to simulate an interrupted write.
    (tmp_path / "t" / "_manifest.json").write_text('{"scope": "al')
    assert not store.is_finished()


def test_task_store_overwrites_only_specified_partitions_even_with_no_rows(
    spark, tmp_path
):
    store = TaskPartitionedStore(spark, str(tmp_path / "t"), PAIRS)
    special_names = ["007", "a/b: 5%", "é*{x}", " ", ""]
    store.write(
        make_pairs_df(
            spark, ("a", 1), ("b", 2), *[(name, 3) for name in special_names]
        ),
        ["a", "b", *special_names],
    )
    store.write(make_pairs_df(spark, ("a", 9)), ["a", "b"])
    assert store.tasks() == sorted(["a", "b", *special_names])
    assert collect_sorted_tuples(store.read(store.tasks())) == sorted(
        [("a", 9), *[(name, 3) for name in special_names]]
    )


def test_count_store_loads_only_for_matching_cohort(spark, tmp_path):
    store = CountStore(spark, str(tmp_path))
    cohort = table(
        spark,
        "task string, prediction_id string, hospitalization_join_id string, prediction_dttm timestamp_ntz",
        [("t", "p1", "s", at_hour(1)), ("t", "p2", "s", at_hour(2))],
    )
    counts = table(spark, COUNTS.ddl, [("t", "p1", []), ("t", "p2", [("f", 2)])])
    with pytest.raises(MissingStageError, match="featurize"):
        store.load(cohort, ["t"])
    store.save(
        counts,
        table(spark, "task string, feature string", [("t", "f"), ("t", "f")]),
        cohort,
        ["t"],
    )

    assert (
        store.load(cohort.sort(F.desc("prediction_id")), ["t"])
        .sort("prediction_id")
        .collect()
        == counts.collect()
    )
    assert collect_sorted_tuples(store.feature_names.read(["t"])) == [("t", "f")]
    assert store.counts.record("t")["n_predictions"] == 2
    for changed_cohort in (
        cohort.limit(1),
        cohort.replace("p1", "p3"),
        cohort.withColumn("prediction_dttm", F.expr("localtimestamp()")),
    ):
        with pytest.raises(StaleCountsError):
            store.load(changed_cohort, ["t"])


@pytest.mark.parametrize(
    ("adding", "final"),
    [(False, [("a", 3), ("b", 4), ("c", 0)]), (True, [("a", 4), ("b", 6), ("c", 0)])],
)
def test_upserts_are_atomic_and_idempotent_across_snapshots(
    spark, tmp_path, adding, final
):
    merge_exprs = [F.sum("n").alias("n")] if adding else ()
    target = UpsertTable(
        spark,
        str(tmp_path),
        PAIRS.schema,
        ["task"],
        merge_exprs,
        snapshot_every=2,
        n_buckets=1,
    )
    assert collect_sorted_tuples(target.read()) == []
    for batch_id, key in enumerate("cabab"):
        with pytest.raises(Exception, match="stopped"):
            target.upsert(batch_id, inject_failure(make_pairs_df(spark, (key, 99))))
        assert target.upsert(batch_id, make_pairs_df(spark, (key, batch_id)))
        assert not target.upsert(batch_id, make_pairs_df(spark, (key, batch_id)))
    assert collect_sorted_tuples(target.read()) == final
    assert collect_sorted_tuples(target.read(up_to=1)) == [("a", 1), ("c", 0)]
    assert collect_sorted_tuples(
        target.read(only=make_pairs_df(spark, ("b", 0), ("b", 1)))
    ) == [final[1]]
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "2",
        "4",
    ]


def test_batch_reads_and_compacts_only_affected_buckets(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), PAIRS.schema, ["task"], snapshot_every=2)
    initial_rows = [(f"key {i}", 0) for i in range(100)]
    for batch_id, rows in enumerate([initial_rows, [("key 0", 1)], [], [("key 0", 2)]]):
        target.upsert(batch_id, make_pairs_df(spark, *rows))
    assert len(list(tmp_path.glob("snapshots/*/*=*"))) == 1
    assert len(target.read(only=make_pairs_df(spark, ("key 0", 0))).inputFiles()) == 1
    assert collect_sorted_tuples(target.read()) == sorted(
        [("key 0", 2), *initial_rows[1:]]
    )


def make_unique_pairs_df(spark, n_rows: int):
    return spark.range(n_rows).selectExpr("md5(string(id)) AS task", "1L AS n")


def get_parquet_size(folder: Path) -> int:
    return sum(path.stat().st_size for path in folder.rglob("*.parquet"))


def make_sum_upsert_table(spark, folder: Path, **options) -> UpsertTable:
    return UpsertTable(
        spark, str(folder), PAIRS.schema, ["task"], [F.sum("n").alias("n")], **options
    )


def test_growing_table_is_rebucketed_to_keep_lookups_small(spark, tmp_path):
    target = make_sum_upsert_table(spark, tmp_path, n_buckets=2, bucket_bytes=20_000)
    for batch_id, n_rows in enumerate([10, 30_000, 3]):
        target.upsert(batch_id, make_unique_pairs_df(spark, n_rows))

    reader = make_sum_upsert_table(spark, tmp_path)
    lookup_df = reader.read(only=make_unique_pairs_df(spark, 2))
    assert [n for (n,) in collect_sorted_tuples(lookup_df, "n")] == [3, 3]
    assert (
        sum(Path(urlparse(uri).path).stat().st_size for uri in lookup_df.inputFiles())
        < 3 * 20_000
    )
    assert get_parquet_size(tmp_path / "snapshots") > 40 * 20_000
    assert collect_sorted_tuples(reader.read().groupBy("n").count()) == [
        (1, 29_990),
        (2, 7),
        (3, 3),
    ]
    assert [
        n
        for (n,) in collect_sorted_tuples(
            reader.read(up_to=0, only=make_unique_pairs_df(spark, 2)), "n"
        )
    ] == [1, 1]


def test_compaction_rewrites_base_only_when_deltas_reach_size_ratio(spark, tmp_path):
    target = make_sum_upsert_table(spark, tmp_path, n_buckets=2, snapshot_every=2)
    for batch_id, n_rows in enumerate([20_000, 20, 20, 20]):
        target.upsert(batch_id, make_unique_pairs_df(spark, n_rows))
    assert (
        get_parquet_size(tmp_path / "snapshots")
        < get_parquet_size(tmp_path / "changes" / "0") / 20
    )
    assert len(target.read().inputFiles()) == 4
    assert collect_sorted_tuples(target.read().groupBy("n").count()) == [
        (1, 19_980),
        (4, 20),
    ]

    target.upsert(4, make_unique_pairs_df(spark, 10_000))
    assert len(target.read().inputFiles()) == 2
    assert collect_sorted_tuples(target.read().groupBy("n").count()) == [
        (1, 10_000),
        (2, 9_980),
        (5, 20),
    ]
    assert collect_sorted_tuples(target.read(up_to=2).groupBy("n").count()) == [
        (1, 19_980),
        (3, 20),
    ]


def test_wide_rows_are_not_shuffled_until_a_snapshot_is_due(spark, tmp_path):
    target = make_sum_upsert_table(
        spark,
        tmp_path,
        n_buckets=2,
        bucket_bytes=20_000,
        snapshot_every=1,
        wide_rows=True,
    )
    with plans_of_writes(spark) as plans:
        target.upsert(0, make_unique_pairs_df(spark, 5000))
    [plan] = plans
    assert "Exchange" not in plan and "Sort" not in plan

    target.upsert(1, make_unique_pairs_df(spark, 3))
    assert len(list(tmp_path.glob("snapshots/1/*=*"))) >= 4
    assert collect_sorted_tuples(target.read().groupBy("n").count()) == [
        (1, 4997),
        (2, 3),
    ]


def test_upsert_supports_commit_markers_with_only_bucket_ids(spark, tmp_path):
    target = make_sum_upsert_table(spark, tmp_path, n_buckets=2, snapshot_every=1)
    for batch_id in range(2):
        target.upsert(batch_id, make_unique_pairs_df(spark, 9))
    for marker in tmp_path.glob("*/*/_COMMITTED"):
        marker.write_text("[0, 1]")
    target.upsert(2, make_unique_pairs_df(spark, 1))
    assert collect_sorted_tuples(target.read().groupBy("n").count()) == [(2, 8), (3, 1)]


def test_signature_detects_modified_nested_file_with_same_size(spark, tmp_path):
    nested_file = tmp_path / "a table" / "day=1" / "part-0.csv"
    nested_file.parent.mkdir(parents=True)
    nested_file.write_text("1.0")
    before = files.signature(spark, str(tmp_path / "a table"))
    assert (
        files.signature(
            spark, str(shutil.copytree(tmp_path / "a table", tmp_path / "moved" / "t"))
        )
        == before
    )
    nested_file.write_text("2.0")
    os.utime(nested_file, (0, nested_file.stat().st_mtime + 1))
    assert files.signature(spark, str(tmp_path / "a table")) != before


def test_stage_with_cleanup_deletes_intermediate_results(spark):
    before = set(Path(get_checkpoint_dir(spark)).glob("*/*"))
    result = stage_with_cleanup(
        spark, lambda: stage_table(checkpoint_table(make_pairs_df(spark, ("a", 1))))
    )
    assert collect_sorted_tuples(result) == [("a", 1)]
    assert len(set(Path(get_checkpoint_dir(spark)).glob("*/*")) - before) == 1
