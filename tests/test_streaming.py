"""Test that streaming results match batch results regardless of record order, micro-batch boundaries and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from staycast.queries import cohorts_sql, streams, streams_sql
from staycast.sources import buckets
from staycast.sources.schemas import COHORT, EVENTS, HOSPITALIZATION
from staycast.sources.scratch import get_checkpoint_dir
from staycast.sources.tables import TableFolder
from staycast.streaming import live, records
from tests.support import assert_same_table, run_sql

N_MICRO_BATCHES = 3


class FileStreamSimulator:
    """Copy a directory of tables, delivering the streamed tables one file at a time in random row order."""

    def __init__(self, source: str, folder: Path, *streamed: str):
        self.source = Path(source)
        self.folder = folder
        self.streamed = [f"{name}.parquet" for name in streamed]
        shutil.copytree(source, folder, ignore=shutil.ignore_patterns(*self.streamed))

    def deliver(self, batch_id: int, out_of: int = N_MICRO_BATCHES) -> None:
        for name in self.streamed:
            rows = pq.read_table(self.source / name)
            row_indices = np.random.default_rng(0).permutation(len(rows))[
                batch_id::out_of
            ]
            (self.folder / name).mkdir(exist_ok=True)
            pq.write_table(
                rows.take(row_indices), self.folder / name / f"{batch_id}.parquet"
            )


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a failure after the last batch was written but before it was committed to the checkpoint."""
    last_batch_id = max(
        int(path.name)
        for path in (output_dir / "checkpoint" / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (output_dir / "checkpoint" / "commits" / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("query", "streamed", "sql"),
    [
        pytest.param(query, streamed, sql, id=query.__name__)
        for query, streamed, sql in [
            (streams.stream_stitch_encounters, ["hospitalization"], cohorts_sql.STAYS),
            (
                streams.stream_event_ingest,
                ["vitals", "labs"],
                streams_sql.INGESTED_EVENTS,
            ),
            (
                streams.stream_code_registry,
                ["coded_events"],
                streams_sql.CUMULATIVE_CODES,
            ),
            (
                streams.stream_point_in_time_counts,
                ["coded_events"],
                streams_sql.CUMULATIVE_COUNTS,
            ),
            (streams.stream_stay_alarms, ["risk_scores"], streams_sql.STAY_ALARMS),
            (
                streams.stream_calibration_monitor,
                ["risk_scores"],
                streams_sql.MONTHLY_CALIBRATION,
            ),
        ]
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, query, streamed, sql
):
    simulator = FileStreamSimulator(odd_dir, tmp_path / "in", *streamed)
    output_dir = tmp_path / "out"
    for batch_id in range(N_MICRO_BATCHES):
        simulator.deliver(batch_id)
        result = query(spark, str(simulator.folder), str(output_dir))
        delete_last_commit(output_dir)
    assert_same_table(result.toArrow(), run_sql(sql, odd_dir))


def test_counts_handle_new_codes_and_numeric_values_that_change_a_feature(
    spark, odd_dir, tmp_path
):
    simulator = FileStreamSimulator(odd_dir, tmp_path / "in", "coded_events")
    output_dir = tmp_path / "out"
    events = pq.read_table(simulator.source / "coded_events.parquet")
    # The first batch omits most codes and contains only null numeric values.
    first_mask = pc.and_(
        pc.starts_with(events["code"], "LAB").fill_null(False),
        events["numeric_value"].is_null(),
    )
    (simulator.folder / "coded_events.parquet").mkdir()
    for batch_id, mask in enumerate([first_mask, pc.invert(first_mask)]):
        pq.write_table(
            events.filter(mask),
            simulator.folder / "coded_events.parquet" / f"{batch_id}.parquet",
        )
        result = streams.stream_point_in_time_counts(
            spark, str(simulator.folder), str(output_dir)
        )
        assert_same_table(
            result.toArrow(),
            run_sql(streams_sql.CUMULATIVE_COUNTS, str(simulator.folder)),
        )


def test_long_running_stream_retains_bounded_number_of_directories(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(live, "SNAPSHOT_EVERY", 1)
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 300)
    simulator = FileStreamSimulator(odd_dir, tmp_path / "in", "coded_events")
    output_dir = tmp_path / "out"
    for batch_id in range(7):
        simulator.deliver(batch_id, out_of=7)
    tables = TableFolder(spark, simulator.folder)
    counts = records.stream_counts(
        tables.stream(EVENTS, files_per_batch=1), tables.read(COHORT), str(output_dir)
    )

    scratch_before = set(Path(get_checkpoint_dir(spark)).glob("*/*"))
    assert_same_table(
        counts.catch_up().toArrow(), run_sql(streams_sql.CUMULATIVE_COUNTS, odd_dir)
    )
    assert sorted(
        str(path.relative_to(output_dir / "table"))
        for path in output_dir.glob("table/*/*")
    ) == ["changes/6", "snapshots/5", "snapshots/6"]
    assert set(Path(get_checkpoint_dir(spark)).glob("*/*")) <= scratch_before


def test_running_stream_processes_new_files(spark, odd_dir, tmp_path):
    simulator = FileStreamSimulator(odd_dir, tmp_path / "in", "hospitalization")
    simulator.deliver(0)
    stays = records.stream_stays(
        TableFolder(spark, simulator.folder).stream(HOSPITALIZATION),
        str(tmp_path / "out"),
    )
    query = stays.follow(every="1 second")
    try:
        for batch_id in range(1, N_MICRO_BATCHES):
            query.processAllAvailable()
            simulator.deliver(batch_id)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_table(stays.read().toArrow(), run_sql(cohorts_sql.STAYS, odd_dir))
