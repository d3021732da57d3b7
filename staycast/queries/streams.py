"""Streaming queries that read the input tables as file streams.

Each function processes the available files and returns the table it maintains. When called again with the same
``out_dir``, it resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.labels import TEST, in_split
from staycast.operators.events import lab_events, vital_events
from staycast.queries.inputs import resolve_output_dir, read_index
from staycast.sources.schemas import (
    COHORT,
    CONCEPT_CATALOG,
    EVENTS,
    HOSPITALIZATION,
    LABS,
    RISK_SCORES,
    VITALS,
)
from staycast.sources.tables import TableFolder
from staycast.streaming import monitors, records


def stream_stitch_encounters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally stitch hospitalizations into stays, regardless of arrival order."""
    hospitalizations = TableFolder(spark, data_dir).stream(HOSPITALIZATION)
    return records.stream_stays(
        hospitalizations, resolve_output_dir(spark, out_dir)
    ).catch_up()


def stream_event_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest vital signs and lab results into the event store."""
    tables = TableFolder(spark, data_dir)
    events = vital_events(tables.stream(VITALS)).unionByName(
        lab_events(tables.stream(LABS))
    )
    return records.stream_to_event_store(
        events, read_index(spark, data_dir), resolve_output_dir(spark, out_dir)
    ).catch_up()


def stream_code_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the raw code registry as events arrive, flagging out-of-vocabulary codes."""
    tables = TableFolder(spark, data_dir)
    registry_stream = records.live_code_registry(
        tables.stream(EVENTS),
        tables.read(CONCEPT_CATALOG),
        resolve_output_dir(spark, out_dir),
    )
    return registry_stream.catch_up()


def stream_point_in_time_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each prediction's feature counts from new events, including late-arriving ones."""
    tables = TableFolder(spark, data_dir)
    return records.stream_counts(
        tables.stream(EVENTS), tables.read(COHORT), resolve_output_dir(spark, out_dir)
    ).catch_up()


def stream_stay_alarms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain one alarm record per stay as risk scores arrive."""
    tables = TableFolder(spark, data_dir)
    alarm_stream = monitors.live_stay_alarms(
        tables.stream(RISK_SCORES),
        tables.read(COHORT),
        resolve_output_dir(spark, out_dir),
    )
    return alarm_stream.catch_up()


def stream_calibration_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each site's monthly calibration as scored outcomes arrive."""
    tables = TableFolder(spark, data_dir)
    scores = tables.stream(RISK_SCORES).filter(in_split(TEST))
    return monitors.stream_calibration(
        scores, tables.read(COHORT), resolve_output_dir(spark, out_dir)
    ).catch_up()
