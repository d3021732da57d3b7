"""Tests that filtering to holdout stays shuffles the full events table at most once, regardless of holdout size."""

import pytest

from staycast.columns import STAY_ID
from staycast.operators import joins
from staycast.plans import features
from staycast.queries.features import featurize_holdout
from staycast.sources.schemas import COHORT, EVENTS
from tests.support import at_hour, get_physical_plan, collect_sorted_tuples, write_table


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 2**20])
def test_rereading_filtered_events_does_not_shuffle(
    spark, tmp_path, setting, monkeypatch, max_broadcast_bytes
):
    def spy_tally_events(events, cohort):
        plans.append(get_physical_plan(events))
        return original_tally_events(events, cohort)

    # Synthetic stays. Only the train stay has a numeric value, which must not affect the code's inferred type.
    events = [{STAY_ID: "a", "numeric_value": 1.0}, {STAY_ID: "b"}, {STAY_ID: "b"}]
    cohort = [
        {STAY_ID: stay_id, "prediction_id": stay_id, "split": split}
        for stay_id, split in (("a", "train"), ("b", "test"))
    ]
    write_table(
        spark,
        tmp_path,
        EVENTS,
        [row | {"code": "A//b//c", "event_time": at_hour(0)} for row in events],
    )
    write_table(
        spark,
        tmp_path,
        COHORT,
        [row | {"task": "any", "prediction_dttm": at_hour(1)} for row in cohort],
    )
    plans = []
    original_tally_events = features.tally_events
    setting("spark.sql.autoBroadcastJoinThreshold", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    monkeypatch.setattr(features, "tally_events", spy_tally_events)

    counts_df = featurize_holdout(spark, str(tmp_path))
    assert collect_sorted_tuples(counts_df, "prediction_id", "feature", "n") == [
        ("b", "A//b//c", 2)
    ]
    assert plans and not any("hashpartitioning" in plan for plan in plans)
