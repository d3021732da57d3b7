"""Test that counting sorts a bounded number of rows per Spark task, regardless of the shuffle partition setting."""

from collections import Counter

from pyspark.sql import functions as F

from staycast.columns import STAY_ID
from staycast.operators import counts


def test_partition_count_scales_with_row_count(spark, setting, monkeypatch):
    setting("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr(counts, "ROWS_PER_SWEEP", 200)
    stays = spark.range(2000)
    id_expr = f"string(id) AS {STAY_ID}"
    events = stays.selectExpr(
        id_expr,
        "TIMESTAMP_NTZ '2020' AS event_time",
        "'A//b' AS code",
        "1D AS numeric_value",
    )
    cohort = stays.selectExpr(
        id_expr,
        "'t' AS task",
        "hex(id) AS prediction_id",
        "TIMESTAMP_NTZ '2021' prediction_dttm",
    )
    rows = (
        counts.point_in_time_counts(events, cohort)
        .withColumn("part", F.spark_partition_id())
        .collect()
    )
    assert [row.counts for row in rows] == [{"A//b": 1}] * 2000
    assert max(Counter(row.part for row in rows).values()) < 150
