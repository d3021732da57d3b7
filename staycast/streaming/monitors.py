"""Streaming monitors for a deployed model. Scores with no matching cohort row have no timestamp and are dropped.

Each micro-batch is aggregated independently and merged into the sink table, which is the only state these streams keep.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.columns import PREDICTION_KEYS
from staycast.functions.disclosure import mask_small_cells
from staycast.operators.metrics import (
    as_histogram,
    compute_metrics,
    with_calibration_errors,
)
from staycast.operators.stays import SCORED_STAY_KEYS, stay_alarms, with_cohort_columns
from staycast.sources.buckets import BucketedLookup
from staycast.streaming.live import LiveTable, stream_upserts
from staycast.tasks import TASKS, Task, get_task_setting


def _stream_summary(
    scores: DataFrame,
    cohort: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    merge_exprs: Sequence[Column],
    folder: str,
) -> LiveTable:
    prediction_lookup = BucketedLookup(
        cohort.select(*PREDICTION_KEYS, "prediction_dttm"), PREDICTION_KEYS
    )

    def aggregate_batch(batch_df: DataFrame, _) -> DataFrame:
        return aggregate(
            with_cohort_columns(
                batch_df, prediction_lookup.around(batch_df), ["prediction_dttm"]
            )
        )

    schema = aggregate(with_cohort_columns(scores, cohort, ["prediction_dttm"])).schema
    return stream_upserts(scores, aggregate_batch, schema, keys, folder, merge_exprs)


def live_stay_alarms(
    scores: DataFrame, cohort: DataFrame, folder: str, tasks: Sequence[Task] = TASKS
) -> LiveTable:
    """Maintain one row per stay that reached its task's threshold. The first alarm is by event time, not arrival."""
    alarms = scores.filter(F.col("y_prob") >= get_task_setting("threshold", tasks))
    agg_funcs = {"first_alarm": F.min, "n_alarms": F.sum, "peak_prob": F.max}
    merge_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    return _stream_summary(
        alarms, cohort, stay_alarms, SCORED_STAY_KEYS, merge_exprs, folder
    )


def stream_calibration(scores: DataFrame, cohort: DataFrame, folder: str) -> LiveTable:
    """Track observed versus expected outcomes per site, task and month. Months with too few rows are masked."""
    keys = ["site", "task", "month_start"]
    metric_cols = ["observed", "expected", "brier"]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("pos", "neg", "risk", "squared_error")
    ]

    def aggregate_by_month(df: DataFrame) -> DataFrame:
        with_month = df.withColumn(
            "month_start", F.trunc(F.to_date("prediction_dttm"), "month")
        )
        return (
            with_calibration_errors(as_histogram(with_month))
            .groupBy(*keys)
            .agg(*sum_exprs)
        )

    monthly_totals = _stream_summary(
        scores, cohort, aggregate_by_month, keys, sum_exprs, folder
    )
    return monthly_totals.shown_as(
        lambda df: mask_small_cells(
            compute_metrics(df, keys, ["n", *metric_cols]), metric_cols
        )
    )
