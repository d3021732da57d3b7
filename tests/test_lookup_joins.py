"""Tests that a join with a lookup too large to broadcast builds its hash table on the lookup, not the larger side."""

import pytest

from staycast.operators import joins
from staycast.queries import features
from tests.support import get_final_plan, collect_sorted_tuples


@pytest.mark.parametrize(("max_hashed_bytes", "sorts"), [(2**30, False), (0, True)])
def test_events_are_sorted_only_when_predictions_exceed_hash_join_limit(
    spark, small_dir, setting, monkeypatch, max_hashed_bytes, sorts
):
    expected = collect_sorted_tuples(features.point_in_time_join(spark, small_dir))
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MAX_HASHED_BYTES", max_hashed_bytes)
    joined_df = features.point_in_time_join(spark, small_dir)
    assert collect_sorted_tuples(joined_df) == expected
    assert ("Sort" in get_final_plan(joined_df)) == sorts
