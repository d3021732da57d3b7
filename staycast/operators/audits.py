"""Data quality and leakage audits for a study. Violations are returned as rows rather than raised as exceptions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from staycast.columns import PREDICTION_KEYS, STAY_ID
from staycast.functions.codes import DIAGNOSIS_DOMAIN, is_in_domain
from staycast.functions.labels import TEST, TRAIN, in_split
from staycast.functions.text import has_text
from staycast.operators.counts import total_count
from staycast.operators.joins import join_skewed, union_all
from staycast.operators.ordering import running_totals
from staycast.sources.schemas import HOSPITALIZATION, PATIENT, Table

_SOURCE_AUDIT_COLUMNS = [
    "n_rows",
    "repeated_rows",
    "null_times",
    "blank_categories",
    "orphan_rows",
]


def audit_split(cohort: DataFrame) -> DataFrame:
    """Report, per task, the overlap between train and test stays and the fraction of stays in train."""
    stays = cohort.groupBy("task", STAY_ID).agg(
        F.count("*").alias("n"),
        F.bool_or(in_split(TRAIN)).alias("train"),
        F.bool_or(in_split(TEST)).alias("test"),
    )
    return stays.groupBy("task").agg(
        F.expr("count(*) AS n_stays"),
        F.expr("count_if(train) AS train_stays"),
        F.expr("count_if(test) AS test_stays"),
        F.expr("count_if(train AND test) AS leaking_stays"),
        F.expr("sum(IF(train AND test, n, 0)) AS leaking_rows"),
        F.expr(f"min({STAY_ID}) FILTER (WHERE train AND test) AS first_leaking_stay"),
        F.expr("count_if(train) / count(*) AS train_ratio"),
        F.expr("count_if(train AND test) = 0 AS disjoint"),
    )


def _recount_events(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Count each stay's events before, at and after each prediction time, independently of the feature count logic."""
    coded_events = events.dropna(subset="code").select(
        STAY_ID,
        F.col("event_time").alias("time"),
        is_in_domain("code", DIAGNOSIS_DOMAIN).alias("is_diagnosis"),
    )
    prediction_times = cohort.select(STAY_ID, F.col("prediction_dttm").alias("time"))
    counts_by_time = (
        union_all([coded_events, prediction_times])
        .groupBy(STAY_ID, "time")
        .agg(
            F.expr("IF(time IS NULL, 0, count(is_diagnosis)) AS timed"),
            F.expr("IF(time IS NULL, count(is_diagnosis), 0) AS untimed"),
            F.expr("IF(time IS NULL, 0, count_if(is_diagnosis)) AS diagnoses"),
            F.expr("count_if(is_diagnosis IS NULL) AS predictions"),
        )
    )
    day_bucket = F.coalesce(F.unix_date(F.to_date("time")), F.lit(-(2**31)))
    return (
        running_totals(
            counts_by_time,
            [STAY_ID],
            ["time"],
            day_bucket,
            ["timed", "untimed", "diagnoses", "predictions"],
        )
        .filter("total_predictions > 0 AND predictions > 0")
        .selectExpr(
            STAY_ID,
            "time AS prediction_dttm",
            "cum_timed - timed AS earlier_events",
            "timed AS tied_events",
            "total_timed - cum_timed AS later_events",
            "total_untimed AS untimed_events",
            "cum_diagnoses - diagnoses AS diagnosis_events",
        )
    )


def audit_leakage(
    counts: DataFrame, events: DataFrame, cohort: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Reconcile each prediction's feature counts with its earlier events, and count the diagnoses among those events.

    ``passed`` is true if the totals match exactly and the vocabulary contains no diagnosis features.
    """
    has_diagnosis_features = not vocabulary.filter(
        is_in_domain("feature", DIAGNOSIS_DOMAIN)
    ).isEmpty()
    feature_totals = counts.select(*PREDICTION_KEYS, total_count().alias("counted"))
    return (
        join_skewed(
            cohort, _recount_events(events, cohort), [STAY_ID, "prediction_dttm"]
        )
        .join(feature_totals, PREDICTION_KEYS, "left")
        .fillna(0, "counted")
        .select(
            *PREDICTION_KEYS,
            "counted",
            "earlier_events",
            "tied_events",
            "later_events",
            "untimed_events",
            "diagnosis_events",
            (
                F.expr("counted = earlier_events") & F.lit(not has_diagnosis_features)
            ).alias("passed"),
        )
    )


def has_zoneless_times(table: Table, df: DataFrame) -> bool:
    """Return whether the table's main time column is timezone-naive, and so must be assumed to be local time."""
    return bool(table.time_column) and isinstance(
        df.schema[table.time_column].dataType, TimestampNTZType
    )


def _audit_distinct_rows(table: Table, df: DataFrame) -> DataFrame:
    """Group identical rows of a source table and compute each group's contribution to the audit counts."""
    parent = PATIENT if table in (PATIENT, HOSPITALIZATION) else HOSPITALIZATION
    row_count = F.count("*")
    has_time = (
        F.col(table.time_column).isNotNull() if table.time_column else F.lit(True)
    )

    def count_invalid(is_valid: Column) -> Column:
        return F.when(is_valid, 0).otherwise(row_count)

    return (
        df.groupBy(*df.columns)
        .agg(
            row_count.alias("n_rows"),
            (row_count - 1).alias("repeated_rows"),
            count_invalid(has_time).alias("null_times"),
            count_invalid(has_text(table.category_column)).alias("blank_categories"),
        )
        .select(
            F.lit(table.name).alias("source_table"),
            F.lit(parent.name).alias("parent"),
            F.col(parent.columns[0]).alias("parent_id"),
            *_SOURCE_AUDIT_COLUMNS[:-1],
        )
    )


def audit_source_tables(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count, per source table, the duplicate rows and the rows lost downstream due to a missing time, category or id."""
    parent_keys = union_all(
        tables[parent].select(
            F.lit(parent.name).alias("parent"),
            F.col(parent.columns[0]).alias("parent_id"),
        )
        for parent in (PATIENT, HOSPITALIZATION)
    )
    counts_by_parent = (
        union_all(_audit_distinct_rows(table, df) for table, df in tables.items())
        .groupBy("source_table", "parent", "parent_id")
        .agg(*[F.sum(name).alias(name) for name in _SOURCE_AUDIT_COLUMNS[:-1]])
    )
    audit_counts = counts_by_parent.join(
        parent_keys.distinct().withColumn("known", F.lit(True)),
        ["parent", "parent_id"],
        "left",
    ).select(
        "source_table",
        *_SOURCE_AUDIT_COLUMNS[:-1],
        F.expr("IF(known, 0, n_rows) AS orphan_rows"),
    )
    table_names = parent_keys.sparkSession.tvf.explode(
        F.lit([table.name for table in tables])
    ).toDF("source_table")
    ntz_tables = [
        table.name for table, df in tables.items() if has_zoneless_times(table, df)
    ]
    return (
        union_all([audit_counts, table_names])
        .groupBy("source_table")
        .agg(
            *[
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in _SOURCE_AUDIT_COLUMNS
            ]
        )
        .withColumn("zoneless_times", F.col("source_table").isin(ntz_tables))
    )
