"""Check that code type inference keeps no per-event state in a Spark task, even with too many stays to broadcast."""

import re

from staycast.columns import STAY_ID
from staycast.operators import joins
from staycast.operators.codes import infer_code_types_by_group
from tests.support import get_physical_plan


def test_type_inference_avoids_sort_merge_join_and_per_stay_aggregation(
    spark, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    columns = [
        f"string(id % 4) AS {STAY_ID}",
        "'A//b//c' AS code",
        "IF(id = 0, 1D, NULL) AS numeric_value",
    ]
    events_df = spark.range(40).selectExpr(*columns)
    cohort_df = spark.createDataFrame(
        [("x", "0"), ("x", "1"), ("x", "1"), ("y", "1")], ["task", STAY_ID]
    )
    code_types_df = infer_code_types_by_group(events_df, cohort_df).select(
        "task", "feature", "n_events", "is_numeric", "is_text"
    )
    plan = get_physical_plan(code_types_df)
    assert (
        "ShuffledHashJoin" in plan
        and "SortMergeJoin" not in plan
        and not re.search(rf"keys?=\[{STAY_ID}", plan)
    )
    assert sorted(map(tuple, code_types_df.collect())) == [
        ("x", "A//b", 20, True, False),
        ("y", "A//b//c", 10, False, False),
    ]
