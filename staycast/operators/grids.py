"""Generate prediction times for each stay, with the active hospitalization and a prediction ID."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.columns import STAY_ID
from staycast.functions.clock import (
    MICROS_PER_HOUR,
    from_micros,
    period_index,
    to_micros,
)
from staycast.operators.joins import join_skewed, repartition_across_cores, union_all

PREDICTION_COLUMNS = [
    "prediction_id",
    STAY_ID,
    "hospitalization_id",
    "prediction_dttm",
    "window_number",
]

_TICKS_PER_RUN = 4096
_RUN_COLUMNS = [
    STAY_ID,
    "hospitalization_id",
    "patient_id",
    "first_tick",
    "run",
    "to_tick",
]


@dataclass(frozen=True)
class Grid:
    """Evenly spaced wall-clock times (ticks), indexed so that any period maps to a range of integers."""

    step_hours: int
    anchor_hour: int = 0

    def _tick(self, micros: Column) -> Column:
        return period_index(
            micros - self.anchor_hour * MICROS_PER_HOUR,
            self.step_hours * MICROS_PER_HOUR,
        )

    def at_or_before(self, timestamp: Column | str) -> Column:
        """Return the index of the last tick at or before the timestamp."""
        return self._tick(to_micros(timestamp))

    def at_or_after(self, timestamp: Column | str) -> Column:
        """Return the index of the first tick at or after the timestamp."""
        return self._tick(to_micros(timestamp) - 1) + 1

    def time_of(self, tick: Column) -> Column:
        """Return the wall-clock time of a tick."""
        return from_micros(
            (tick * self.step_hours + self.anchor_hour) * MICROS_PER_HOUR
        )


DAILY = Grid(step_hours=24, anchor_hour=7)
HOURLY = Grid(step_hours=1)


def _latest_member() -> Column:
    return F.max(F.struct("admission_dttm", "hospitalization_id"))


def _split_into_runs(tick_ranges: DataFrame) -> DataFrame:
    """Split tick ranges into bounded runs so that a sentinel discharge date in 9999 does not create one huge array."""
    return tick_ranges.filter("from_tick <= to_tick").withColumn(
        "run", F.expr(f"explode(sequence(from_tick, to_tick, {_TICKS_PER_RUN}))")
    )


def _explode_ticks(runs: DataFrame) -> DataFrame:
    return runs.withColumn(
        "tick",
        F.expr(f"explode(sequence(run, least(run + {_TICKS_PER_RUN} - 1, to_tick)))"),
    )


def _with_prediction_id(df: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    prediction_id = F.concat_ws(
        "-", STAY_ID, "hospitalization_id", "patient_id", "window_number"
    )
    return df.withColumn("prediction_id", prediction_id).select(
        *PREDICTION_COLUMNS, *extra_cols
    )


def grid_runs(
    stay_index: DataFrame, grid: Grid, before: str | None = None
) -> DataFrame:
    """Build a compact :func:`prediction_grid`: one row per hospitalization and run, at its first prediction time."""
    extra_cols = [before] if before else []
    first_tick = grid.at_or_before("stay_start") + 1
    last_tick = grid.at_or_before("stay_end")
    tick_ranges = stay_index.groupBy(
        STAY_ID,
        "patient_id",
        *extra_cols,
        first_tick.alias("first_tick"),
        (
            F.least(last_tick, grid.at_or_after(before) - 1) if before else last_tick
        ).alias("last_tick"),
        F.greatest(grid.at_or_after("admission_dttm"), first_tick).alias("from_tick"),
    ).agg(_latest_member()["hospitalization_id"].alias("hospitalization_id"))
    next_from_tick = F.lead("from_tick").over(
        Window.partitionBy(STAY_ID).orderBy("from_tick")
    )
    runs = _split_into_runs(
        tick_ranges.withColumn("to_tick", F.least(next_from_tick - 1, "last_tick"))
    )
    return runs.select(*_RUN_COLUMNS, *extra_cols).withColumn(
        "prediction_dttm", grid.time_of(F.col("run"))
    )


def expand_runs(runs: DataFrame, grid: Grid) -> DataFrame:
    """Explode the output of :func:`grid_runs` to one row per prediction, preserving any additional columns."""
    ticks = _explode_ticks(
        repartition_across_cores(runs.drop("prediction_dttm"))
    ).withColumns(
        {
            "prediction_dttm": grid.time_of(F.col("tick")),
            "window_number": F.expr("int(tick - first_tick + 1)"),
        }
    )
    return _with_prediction_id(
        ticks, runs.drop(*_RUN_COLUMNS, "prediction_dttm").columns
    )


def prediction_grid(
    stay_index: DataFrame, grid: Grid, before: str | None = None
) -> DataFrame:
    """Generate one prediction row per stay and tick where ``stay_start < tick <= stay_end``.

    Each tick is assigned to the latest hospitalization admitted as of that time. ``before`` names a nullable cutoff
    timestamp column that is constant within a stay. Ticks at or after the cutoff are excluded, and the column is kept.

    Tick ranges are computed per hospitalization before being exploded, so the prediction rows, which far
    outnumber the hospitalizations, are never shuffled or sorted.
    """
    return expand_runs(grid_runs(stay_index, grid, before), grid)


def predictions_during(
    periods: DataFrame, stay_index: DataFrame, grid: Grid
) -> DataFrame:
    """Generate one prediction row per stay and tick where ``in_dttm < tick <= out_dttm`` for any of the stay's periods.

    ``periods`` must include the stay ID and ``patient_id``, and periods may overlap. Each tick is assigned to the
    latest hospitalization admitted as of that time, falling back to the first. Ticks are deduplicated before the
    window is applied, so overlapping periods do not increase its input size.
    """
    keys = [STAY_ID, "patient_id"]
    tick_ranges = periods.select(
        *keys,
        (grid.at_or_before("in_dttm") + 1).alias("from_tick"),
        grid.at_or_before("out_dttm").alias("to_tick"),
    )
    prediction_ticks = _explode_ticks(_split_into_runs(tick_ranges)).select(
        *keys, "tick", F.lit(True).alias("asked")
    )
    admissions = stay_index.select(
        *keys,
        grid.at_or_after("admission_dttm").alias("tick"),
        "admission_dttm",
        "hospitalization_id",
    )
    running_window = (
        Window.partitionBy(STAY_ID)
        .orderBy("tick")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ticks = (
        union_all([prediction_ticks, admissions])
        .groupBy(*keys, "tick")
        .agg(
            F.max("asked").alias("asked"),
            _latest_member()["hospitalization_id"].alias("admitted"),
        )
        .withColumns(
            {
                "hospitalization_id": F.coalesce(
                    F.last("admitted", ignorenulls=True).over(running_window), STAY_ID
                ),
                "window_number": F.count("asked").over(running_window).cast("int"),
                "prediction_dttm": grid.time_of(F.col("tick")),
            }
        )
    )
    return _with_prediction_id(ticks.filter("asked"), [])


def single_predictions(labels: DataFrame, stay_index: DataFrame) -> DataFrame:
    """Build prediction rows from a table with one ``prediction_dttm`` and ``label`` per stay."""
    hospitalizations = stay_index.select(
        STAY_ID, "patient_id", "admission_dttm", "hospitalization_id"
    )
    predictions = (
        join_skewed(
            hospitalizations,
            labels.select(STAY_ID, "prediction_dttm", "label"),
            STAY_ID,
        )
        .groupBy(STAY_ID, "patient_id", "prediction_dttm", "label")
        .agg(
            F.expr(
                "max(struct(admission_dttm, hospitalization_id)) FILTER (WHERE admission_dttm <= prediction_dttm)"
            ).alias("member")
        )
        .withColumns(
            {
                "hospitalization_id": F.coalesce("member.hospitalization_id", STAY_ID),
                "window_number": F.lit(1),
            }
        )
    )
    return _with_prediction_id(predictions, ["label"])
