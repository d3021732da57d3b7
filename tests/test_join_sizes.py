"""Tests that join partition sizes stay bounded regardless of the session's shuffle partition count."""

from collections import Counter

from pyspark.sql import functions as F

from staycast.operators import joins
from tests.support import get_final_plan


def test_join_partition_count_scales_with_row_count(spark, setting, monkeypatch):
    setting("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr(joins, "ROWS_PER_MERGE", 200)
    old_df = spark.range(2000).selectExpr("nullif(id, 7) AS key", "id AS old")
    new_df = spark.range(5, 2005).selectExpr("nullif(id, 7) AS key", "id AS new")
    rows = (
        joins.partitioned_join(old_df, new_df, ["key"], "full")
        .withColumn("part", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:3] for row in rows) == Counter(
        map(tuple, old_df.join(new_df, "key", "full").collect())
    )
    assert max(Counter(row.part for row in rows).values()) < 150


def test_join_wide_hashes_narrow_side_in_bounded_partitions(
    spark, setting, monkeypatch
):
    setting("spark.sql.shuffle.partitions", 2)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "ROWS_PER_HASH", 100)
    narrow_df = spark.range(2000).selectExpr(
        "nullif(id % 1990, 7) AS key", "id AS label"
    )
    wide_df = spark.range(5, 2005).selectExpr(
        "nullif(id % 1995, 7) AS key", "repeat(string(id), 50) AS counts"
    )
    joined_df = joins.join_wide(narrow_df, wide_df, ["key"]).withColumn(
        "part", F.spark_partition_id()
    )
    rows = joined_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(
        map(tuple, narrow_df.join(wide_df, "key").collect())
    )
    assert max(Counter(row.part for row in rows).values()) < 150
    assert "BuildLeft" in get_final_plan(joined_df) and "Sort" not in get_final_plan(
        joined_df
    )
