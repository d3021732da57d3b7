from datetime import datetime

import pytest
from pyspark.sql import functions as F

from staycast.columns import STAY_ID
from staycast.operators import cohorts
from staycast.operators.encounters import (
    as_stays,
    expand_members,
    merge_stays,
    stitch_encounters,
)
from staycast.operators.grids import DAILY, HOURLY, prediction_grid
from staycast.operators.summaries import cohort_fingerprints
from staycast.queries.cohorts import cohort_fingerprint
from tests.support import at_hour, run_sql, table, collect_sorted_tuples

HOSPITALIZATIONS_SCHEMA = "hospitalization_id string, patient_id string, admission_dttm timestamp_ntz, discharge_dttm timestamp_ntz"
MICROSECOND_IN_HOURS = 1 / 3_600_000_000


def make_hospitalizations_df(spark, *intervals):
    rows = [
        (
            hospitalization_id,
            "p",
            *[None if hour is None else at_hour(hour) for hour in hours],
        )
        for hospitalization_id, *hours in intervals
    ]
    return table(spark, HOSPITALIZATIONS_SCHEMA, rows)


def make_encounter_index(spark, *intervals, gap_hours=6):
    return stitch_encounters(make_hospitalizations_df(spark, *intervals), gap_hours)


def test_merges_nested_stays_and_stays_at_exact_gap_limit(spark):
    index_df = make_encounter_index(
        spark,
        ("a", 0, 100),
        ("nested", 10, 20),
        ("limit", 106, 110),
        ("new", 116 + MICROSECOND_IN_HOURS, None),
        ("x", None, 5),
    )
    assert collect_sorted_tuples(
        index_df, "hospitalization_id", STAY_ID, "stay_end"
    ) == [
        ("a", "a", at_hour(110)),
        ("limit", "a", at_hour(110)),
        ("nested", "a", at_hour(110)),
        ("new", "new", at_hour(116 + MICROSECOND_IN_HOURS)),
    ]


@pytest.mark.parametrize(("gap_hours", "n_stays"), [(0, 3), (0.5, 2), (48, 1)])
def test_gap_limit_is_configurable(spark, gap_hours, n_stays):
    index_df = make_encounter_index(
        spark,
        ("a", 0, 1),
        ("b", 1, 2),
        ("c", 2.5, 3),
        ("d", 40, 41),
        gap_hours=gap_hours,
    )
    assert index_df.select(STAY_ID).distinct().count() == n_stays


def test_separate_stays_across_unix_epoch_are_not_merged(spark):
    epoch_hour = -438_288
    index_df = make_encounter_index(
        spark,
        ("a", epoch_hour - 5, epoch_hour - 5),
        ("b", epoch_hour + 5, epoch_hour + 5),
    )
    assert collect_sorted_tuples(index_df, STAY_ID, "stay_start") == [
        ("a", datetime(1969, 12, 31, 19)),
        ("b", datetime(1970, 1, 1, 5)),
    ]


def test_late_arriving_record_merges_two_existing_stays(spark):
    existing_df = merge_stays(
        as_stays(
            make_hospitalizations_df(spark, ("a", 0, 10), ("a2", 11, 12), ("c", 40, 50))
        )
    )
    late_df = as_stays(make_hospitalizations_df(spark, ("b", 15, 36)))
    assert collect_sorted_tuples(merge_stays(existing_df.unionByName(late_df))) == [
        ("a", "p", at_hour(0), at_hour(50), 4)
    ]


@pytest.mark.parametrize(
    ("stays", "members"),
    [
        (["J1"], ["h1", "h2"]),
        (["J1", "h9", "J1"], ["h1", "h2", "h9"]),
        (["J3"], ["h3"]),
    ],
)
def test_expand_members_returns_hospitalizations_and_passes_through_unknown_ids(
    spark, stays, members
):
    rows = [("h1", "J1", "p1"), ("h2", "J1", "p1"), ("h3", "J3", "p3")]
    index_df = table(
        spark, f"hospitalization_id string, {STAY_ID} string, patient_id string", rows
    )
    expanded_df = expand_members(
        table(spark, f"{STAY_ID} string", zip(stays)), index_df
    )
    assert collect_sorted_tuples(expanded_df, "hospitalization_id") == list(
        zip(members)
    )


def test_prediction_grid_excludes_start_includes_end_and_uses_latest_hospitalization(
    spark,
):
    index_df = make_encounter_index(
        spark, ("a", 7, 30), ("b", 31, 55), ("c", 31, 40), ("no tick", 200, 210)
    )
    assert collect_sorted_tuples(
        prediction_grid(index_df, DAILY), "prediction_id", "prediction_dttm"
    ) == [("a-c-p-1", at_hour(31)), ("a-c-p-2", at_hour(55))]


def test_hourly_grid_covers_multi_year_stay_without_duplicates(spark):
    grid_df = prediction_grid(make_encounter_index(spark, ("a", 0.5, 20_000)), HOURLY)
    assert (
        grid_df.agg(
            F.count("*"), F.count_distinct("prediction_dttm"), F.max("window_number")
        ).first()
        == (20_000,) * 3
    )


@pytest.mark.parametrize(
    ("returns_at", "label"), [(34, 1), (34 + MICROSECOND_IN_HOURS, 0)]
)
def test_reintubation_within_24_hours_inclusive_is_extubation_failure(
    spark, returns_at, label
):
    devices = [
        (1, "Room Air"),
        (2, " imv"),
        (5, "Room Air"),
        (5, "IMV"),
        (8, " "),
        (10, "Mask"),
        (returns_at, "IMV"),
    ]
    readings_df = table(
        spark,
        "hospitalization_id string, recorded_dttm timestamp_ntz, device_category string",
        [("a", at_hour(hour), device) for hour, device in devices],
    )
    cohort_df = cohorts.extubation_cohort(
        make_encounter_index(spark, ("a", 0, 99)), readings_df
    )
    assert collect_sorted_tuples(cohort_df, "prediction_dttm", "label") == [
        (at_hour(10), label)
    ]


def test_hourly_predictions_stop_at_onset_and_last_six_are_positive(spark):
    onsets_df = table(
        spark, f"{STAY_ID} string, onset_dttm timestamp_ntz", [("a", at_hour(9))]
    )
    cohort_df = cohorts.onset_cohort(
        make_encounter_index(spark, ("a", 0, 99)), onsets_df
    )
    assert collect_sorted_tuples(cohort_df, "prediction_dttm", "label") == [
        (at_hour(hour), int(hour >= 3)) for hour in range(1, 9)
    ]


@pytest.mark.parametrize(
    ("last_bed", "expected"), [((80, 90), (90, 0)), ((81, 90), (80, 1))]
)
def test_icu_bed_transfer_is_not_counted_as_readmission(spark, last_bed, expected):
    adt_rows = [
        ("a", at_hour(in_hour), at_hour(out_hour), "ICU")
        for in_hour, out_hour in [(0, 80), (30, 31), (60, 61), (95, 94), last_bed]
    ]
    adt_df = table(
        spark,
        "hospitalization_id string, in_dttm timestamp_ntz, out_dttm timestamp_ntz, location_category string",
        adt_rows,
    )
    cohort_df = cohorts.icu_readmission_cohort(
        make_encounter_index(spark, ("a", 0, 99)), adt_df
    )
    assert collect_sorted_tuples(cohort_df, "prediction_dttm", "label") == [
        (at_hour(expected[0]), expected[1])
    ]


def test_fingerprints_match_iff_id_sets_are_equal(spark, small_dir):
    cohort_rows = run_sql("FROM task_cohort", small_dir).to_pylist()
    fingerprints = cohort_fingerprint(spark, small_dir).collect()
    for id_column, count_column, hash_column in (
        ("prediction_id", "n_predictions", "ids_hash"),
        (STAY_ID, "n_stays", "stays_hash"),
    ):
        id_sets = [
            frozenset(
                row[id_column]
                for row in cohort_rows
                if row["task"] == fingerprint.task
                and (fingerprint.scope == "all" or row["split"] == "test")
            )
            for fingerprint in fingerprints
        ]
        hashes = [fingerprint[hash_column] for fingerprint in fingerprints]
        assert [fingerprint[count_column] for fingerprint in fingerprints] == list(
            map(len, id_sets)
        )
        assert len(set(id_sets)) == len(set(hashes)) == len(set(zip(id_sets, hashes)))


def test_equal_sets_have_equal_fingerprints_across_tasks_and_row_orders(spark):
    rows = [
        ("x", "1", "a"),
        ("x", "2", "a"),
        ("x", "3", "b"),
        ("y", "3", "b"),
        ("y", "2", "b"),
        ("y", "1", "a"),
    ]
    cohort_df = table(
        spark, f"task string, prediction_id string, {STAY_ID} string", rows
    )
    x, y = cohort_fingerprints(cohort_df).drop("task").collect()
    assert x == y
