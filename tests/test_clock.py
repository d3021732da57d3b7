from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from staycast.functions.clock import is_ambiguous_time, localize_timestamps
from tests.support import table


@pytest.mark.parametrize("session_zone", ["UTC", "US/Central", "Asia/Kolkata"])
def test_localization_is_idempotent_and_ignores_session_time_zone(
    spark, setting, session_zone
):
    setting("spark.sql.session.timeZone", session_zone)
    dst_gap_time = datetime(2020, 3, 8, 2, 30)
    rows = [
        (datetime(2020, 11, 1, *time, tzinfo=UTC), dst_gap_time)
        for time in [(6, 30), (7, 10, 0, 1)]
    ]
    localized_df = localize_timestamps(
        table(spark, "instant timestamp, local timestamp_ntz", rows), "US/Central"
    )
    assert localize_timestamps(localized_df, "US/Central").collect() == [
        (datetime(2020, 11, 1, 1, 30), dst_gap_time),
        (datetime(2020, 11, 1, 1, 10, 0, 1), dst_gap_time),
    ]


@pytest.mark.parametrize(
    ("zone", "repeated", "single"),
    [
        (
            "US/Central",
            ["2020-11-01 01:00", "2020-11-01 01:59:59.999999"],
            ["2020-11-01 02:00", "2020-11-01 00:59"],
        ),
        (
            "US/Central",
            ["1999-10-31 01:30"],
            ["2020-03-08 01:30", "2020-03-08 02:30", "2020-03-07 02:30"],
        ),
        (
            "Australia/Lord_Howe",
            ["2020-04-05 01:30"],
            ["2020-04-05 01:29", "2020-04-05 02:00"],
        ),
        ("Asia/Tokyo", [], ["2020-11-01 01:30"]),
    ],
)
def test_flags_ambiguous_dst_times(spark, zone, repeated, single):
    times_df = table(
        spark,
        "time timestamp_ntz",
        zip([*map(datetime.fromisoformat, repeated + single), None]),
    )
    flags = [
        row[0]
        for row in times_df.select(is_ambiguous_time(F.col("time"), zone)).collect()
    ]
    assert flags == [True] * len(repeated) + [False] * (len(single) + 1)
