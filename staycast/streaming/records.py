"""Streaming tables of stays, events, codes and counts. Each is eventually consistent with its batch counterpart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.columns import PREDICTION_KEYS, STAY_ID
from staycast.functions.codes import get_feature_code
from staycast.functions.disclosure import clamp_count
from staycast.operators.codes import infer_code_types
from staycast.operators.counts import aggregate_feature_counts, sum_count_maps
from staycast.operators.encounters import (
    DEFAULT_GAP_HOURS,
    as_stays,
    attach_encounter,
    merge_stays,
)
from staycast.plans.features import merge_events
from staycast.sources.buckets import BucketedLookup
from staycast.sources.schemas import CODE_TYPES, COUNTS, EVENTS
from staycast.sources.scratch import checkpoint_table, stage_table, temporary_results
from staycast.sources.upserts import UpsertTable
from staycast.streaming.live import (
    LiveTable,
    stream_aggregate,
    stream_upserts,
    create_sink_table,
    get_table_path,
)


def stream_stays(
    hospitalizations: DataFrame, folder: str, gap_hours: float = DEFAULT_GAP_HOURS
) -> LiveTable:
    """Maintain one row per stay. A late record may extend a stay, become its first hospitalization or merge two stays.

    The sink table serves as the state: each micro-batch merges its hospitalizations with the stored stays for the same
    patients, and replaces all rows for those patients.
    """
    incoming_stays = as_stays(hospitalizations)

    def merge_with_existing(batch_df: DataFrame, table: UpsertTable) -> DataFrame:
        return merge_stays(table.read(only=batch_df).unionByName(batch_df), gap_hours)

    return stream_upserts(
        incoming_stays,
        merge_with_existing,
        incoming_stays.schema,
        ["patient_id"],
        folder,
    )


def stream_to_event_store(
    events: DataFrame, encounter_index: DataFrame, folder: str
) -> LiveTable:
    """Append coded events with their stay ID to the store. The file sink's log guarantees exactly-once writes."""
    spark = events.sparkSession
    path = get_table_path(folder)
    stay_lookup = stage_table(
        encounter_index.select("hospitalization_id", STAY_ID, "patient_id")
    )
    enriched_events = attach_encounter(events, stay_lookup).select(*EVENTS.columns)
    writer = enriched_events.writeStream.format("parquet").option("path", path)
    return LiveTable(
        writer, folder, lambda: spark.read.schema(EVENTS.schema).parquet(path)
    )


def live_code_registry(
    events: DataFrame, vocabulary: DataFrame, folder: str
) -> LiveTable:
    """Track each raw code and whether its feature is in the vocabulary. A late numeric value can change the feature."""
    vocabulary_flags = vocabulary.select("feature", F.lit(True).alias("listed"))
    registry = (
        infer_code_types(events)
        .join(vocabulary_flags, "feature", "left")
        .select(
            "code",
            clamp_count("n_events").alias("event_count"),
            F.col("is_numeric").alias("is_numeric_value"),
            F.col("is_text").alias("is_text_value"),
            "feature",
            F.col("listed").isNotNull().alias("in_vocabulary"),
        )
    )
    return stream_aggregate(registry, ["code"], folder)


def stream_counts(events: DataFrame, cohort: DataFrame, folder: str) -> LiveTable:
    """Maintain point-in-time counts, one row per prediction and ``feature``. Late events are always counted.

    New codes can arrive at any time, and a late numeric value can change a code's feature. The stream therefore stores
    raw code counts and code types separately, and maps codes to features at read time.
    """
    counts = create_sink_table(
        events,
        get_table_path(folder),
        COUNTS.schema,
        PREDICTION_KEYS,
        [sum_count_maps()],
        wide_rows=True,
    )
    is_numeric = F.bool_or("is_numeric").alias("is_numeric")
    code_types = create_sink_table(
        events, f"{folder}/code_types", CODE_TYPES.schema, ["code"], [is_numeric]
    )
    prediction_lookup = BucketedLookup(
        cohort.select(*PREDICTION_KEYS, STAY_ID, "prediction_dttm"), [STAY_ID]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_results(batch_df.sparkSession):
            batch_code_types = checkpoint_table(infer_code_types(batch_df))
            code_types.upsert(batch_id, batch_code_types)
            merge_events(
                counts,
                batch_id,
                batch_df,
                prediction_lookup.around(batch_df),
                batch_code_types.withColumn("feature", F.col("code")),
            )

    def read_feature_counts() -> DataFrame:
        feature_mapping = code_types.read().select(
            "code", get_feature_code("code", F.col("is_numeric")).alias("feature")
        )
        return aggregate_feature_counts(counts.read(), feature_mapping)

    incoming_events = events.select(STAY_ID, "event_time", "code", "numeric_value")
    return LiveTable(
        incoming_events.writeStream.foreachBatch(upsert_batch),
        folder,
        read_feature_counts,
    )
