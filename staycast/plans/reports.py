"""Evaluation reports that can be shared outside a site: one JSON file, with metadata, per task and section.

A task's report mode sets its unit of evaluation: prediction rows, rows at each landmark, or stays at peak risk. These
*units* are unioned, so each family of metrics is computed once for all sites, tasks and landmarks. Curves use a fixed
threshold grid, which bounds the file size and avoids exposing individual patients' scores.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staycast import __version__
from staycast.columns import DEMOGRAPHIC_COLUMNS, STAY_ID
from staycast.functions.disclosure import is_shareable, mask_small_cells, mask_count
from staycast.functions.labels import TEST, binary_label, in_split, predicted_class
from staycast.operators import metrics, stays
from staycast.operators.bootstrap import DEFAULT_REPLICATES, bootstrap_metrics
from staycast.operators.calibration import fit_logistic_calibration
from staycast.operators.fairness import FAIRNESS_METRICS, parity_gaps, subgroup_metrics
from staycast.operators.joins import union_all
from staycast.plans.privacy import check_no_identifiers
from staycast.session import run_concurrently
from staycast.sources import files
from staycast.sources.layout import Workspace, build_site_workspaces, slugify
from staycast.sources.scratch import (
    checkpoint_table,
    collect_bounded,
    create_small_table,
    stage_table,
)
from staycast.sources.stores import get_prediction_store
from staycast.tasks import (
    EPISODIC,
    LANDMARK,
    PEAK,
    TASKS,
    Task,
    filter_tasks_by_mode,
    is_in_tasks,
    get_task_setting,
)

log = logging.getLogger(__name__)

MAX_REPORTS = 100_000
_REPORTS_AT_ONCE = 100

# The maximum of many risk scores is biased upward, so peak reports omit calibration and net benefit.
SECTIONS = {
    EPISODIC: ("calibration", "dca", "discrimination", "fairness"),
    LANDMARK: ("calibration", "dca", "discrimination", "fairness", "leadtime"),
    PEAK: ("discrimination", "fairness"),
}

# Fields each section reports for a set of evaluation units, in addition to the unit count.
SECTION_FIELDS = {
    "discrimination": (
        "prevalence",
        "auroc",
        "auprc",
        "lift",
        "sensitivity",
        "specificity",
        "ppv",
        "npv",
        "nne",
        "curve",
    ),
    "calibration": ("brier", "ece", "oe_ratio", "slope", "intercept", "bins"),
    "dca": ("net_benefit", "decision_curve"),
    "fairness": ("subgroups", "parity_gaps"),
    "leadtime": ("detection_sensitivity", "trajectory"),
}

INTERVAL_METRICS = (
    "auroc",
    "auprc",
    "lift",
    "sensitivity",
    "specificity",
    "ppv",
    "npv",
    "nne",
    "brier",
    "ece",
    "oe_ratio",
    "net_benefit",
)

_REPORT_KEYS = ["site", "task"]
_ENTRY_KEYS = [*_REPORT_KEYS, "lead"]


def _collect_sorted_structs(*fields: Column | str, order: str | None = None) -> Column:
    """Collect a small group of rows into an array of structs, sorted by all fields or by one numeric field."""
    structs = F.collect_list(F.struct(*fields))
    if order is None:
        return F.sort_array(structs)
    return F.array_sort(
        structs, lambda left, right: left[order].cast("int") - right[order].cast("int")
    )


@dataclass(frozen=True)
class _Evaluation:
    """Test rows, their evaluation units and the units' score curve. Each method computes a subset of report fields."""

    rows: DataFrame
    units: DataFrame
    curve: DataFrame
    tasks: Sequence[Task]
    threshold: Column
    direction: Column

    @classmethod
    def of(
        cls, scores: DataFrame, cohort: DataFrame, tasks: Sequence[Task]
    ) -> "_Evaluation":
        test_df = scores.filter(in_split(TEST) & is_in_tasks(tasks)).select(
            *stays.SCORED_STAY_KEYS,
            "prediction_id",
            binary_label().alias("label"),
            "y_prob",
        )
        rows = stage_table(
            stays.with_cohort_columns(
                test_df,
                cohort,
                ["window_number", "prediction_dttm", *DEMOGRAPHIC_COLUMNS],
                "left",
            )
        )
        unit_builders = {
            EPISODIC: lambda df: df.withColumn("lead", F.lit(0)),
            LANDMARK: lambda df: stays.landmark_risk_sets(df.filter("in_cohort")),
            PEAK: lambda df: stays.peak_risk(df, DEMOGRAPHIC_COLUMNS).withColumn(
                "lead", F.lit(0)
            ),
        }
        modes = sorted({task.report_mode for task in tasks})
        units = union_all(
            unit_builders[mode](
                rows.filter(is_in_tasks(filter_tasks_by_mode(mode, among=tasks)))
            )
            for mode in modes
        )
        units = stage_table(
            units.drop(
                "prediction_id",
                "window_number",
                "prediction_dttm",
                "in_cohort",
                "n_predictions",
            )
        )
        curve = checkpoint_table(metrics.score_curve(units, _ENTRY_KEYS))
        return cls(
            rows,
            units,
            curve,
            tasks,
            get_task_setting("threshold", tasks),
            get_task_setting("direction", tasks),
        )

    def intervals(self, replicates: int) -> DataFrame:
        estimates = bootstrap_metrics(
            self.units,
            _ENTRY_KEYS,
            INTERVAL_METRICS,
            self.threshold,
            self.direction,
            replicates,
            curve=self.curve,
        )
        return metrics.compute_metrics(
            self.curve, _ENTRY_KEYS, ["n", "prevalence"]
        ).join(estimates, _ENTRY_KEYS)

    def curves(self) -> DataFrame:
        points = metrics.with_threshold_metrics(
            metrics.threshold_grid(self.curve, _ENTRY_KEYS), self.direction
        )
        return (
            points.withColumn("benefit_none", F.lit(0.0))
            .groupBy(*_ENTRY_KEYS)
            .agg(
                _collect_sorted_structs("threshold_pct", "tpr", "fpr", "ppv").alias(
                    "curve"
                ),
                _collect_sorted_structs(
                    "threshold_pct", "benefit_model", "benefit_all", "benefit_none"
                ).alias("decision_curve"),
            )
        )

    def bins(self) -> DataFrame:
        rates = ["observed_rate", "mean_risk"]
        cells = metrics.compute_metrics(
            metrics.with_calibration_errors(self.curve),
            [*_ENTRY_KEYS, "bin"],
            ["n", *rates],
        )
        cells = mask_small_cells(cells, rates)
        return cells.groupBy(*_ENTRY_KEYS).agg(
            _collect_sorted_structs(
                "bin", _display_count("n"), *rates, order="bin"
            ).alias("bins")
        )

    def slopes(self) -> DataFrame:
        needs_calibration = is_in_tasks(
            filter_tasks_by_mode(EPISODIC, LANDMARK, among=self.tasks)
        )
        shareable_df = self.curve.withColumn(
            "n", F.expr("total_pos + total_neg")
        ).filter(needs_calibration & is_shareable())
        return fit_logistic_calibration(shareable_df, _ENTRY_KEYS).drop("n")

    def fairness(self) -> DataFrame:
        # Include prevalence so that a coordinator can weight each rate by its own denominator.
        metric_names = ["prevalence", *FAIRNESS_METRICS]
        subgroups = checkpoint_table(
            subgroup_metrics(
                self.units, _ENTRY_KEYS, self.threshold, self.direction, metric_names
            )
        )
        gaps = (
            parity_gaps(subgroups, _ENTRY_KEYS)
            .groupBy(*_ENTRY_KEYS)
            .agg(
                _collect_sorted_structs(
                    "attribute", "metric", "lowest", "highest", "gap"
                ).alias("parity_gaps")
            )
        )
        subgroup_arrays = subgroups.groupBy(*_ENTRY_KEYS).agg(
            _collect_sorted_structs("attribute", "subgroup", "n", *metric_names).alias(
                "subgroups"
            )
        )
        return subgroup_arrays.join(gaps, _ENTRY_KEYS)

    def trajectories(self) -> DataFrame:
        by_outcome = stays.risk_trajectory_intervals(
            self.units.dropna(subset="ever_positive"), _REPORT_KEYS, self.threshold
        )
        return (
            mask_small_cells(by_outcome, ["mean_risk", "alarm_rate"])
            .groupBy(*_ENTRY_KEYS)
            .agg(
                F.max(F.when(F.col("ever_positive"), F.col("alarm_rate"))).alias(
                    "detection_sensitivity"
                ),
                _collect_sorted_structs(
                    "ever_positive",
                    _display_count("n"),
                    "mean_risk",
                    "alarm_rate",
                    order="ever_positive",
                ).alias("trajectory"),
            )
        )

    def stay_counts(self) -> DataFrame:
        return self.rows.groupBy(*_REPORT_KEYS).agg(
            F.count_distinct(STAY_ID).alias("n_stays")
        )

    def lead_times(self) -> DataFrame:
        landmark_df = self.rows.filter(
            F.col("in_cohort")
            & is_in_tasks(filter_tasks_by_mode(LANDMARK, among=self.tasks))
        )
        hours = F.expr(
            """named_struct('q1', q1_hours, 'q3', q3_hours,
            'median', named_struct('estimate', median_hours, 'ci_low', median_low, 'ci_high', median_high))"""
        )
        summary = F.struct(
            _display_count("positive_stays"),
            _display_count("detected_stays"),
            F.when(is_shareable("detected_stays"), hours).alias("hours"),
        )
        return stays.lead_time(landmark_df, _REPORT_KEYS, self.threshold).select(
            *_REPORT_KEYS, summary.alias("lead_time")
        )


def _display_count(count_col: str) -> Column:
    return mask_count(count_col, "variant").alias(count_col)


def _left_join_all(dfs: Iterable[DataFrame], join_keys: list[str]) -> DataFrame:
    return reduce(lambda acc, df: acc.join(df, join_keys, "left"), dfs)


def _evaluate(
    evaluation: _Evaluation, sections: Sequence[str], replicates: int
) -> tuple[DataFrame, DataFrame]:
    """Compute only the required metrics: one row per report, and one per report and landmark with small ones masked."""
    report_fns = [evaluation.stay_counts]
    entry_fns = [
        partial(evaluation.intervals, replicates),
        evaluation.curves,
        evaluation.fairness,
    ]
    if "calibration" in sections:
        entry_fns += [evaluation.bins, evaluation.slopes]
    if "leadtime" in sections:
        report_fns.append(evaluation.lead_times)
        entry_fns.append(evaluation.trajectories)
    dfs = run_concurrently(
        evaluation.rows.sparkSession,
        [lambda fn=fn: checkpoint_table(fn()) for fn in [*entry_fns, *report_fns]],
    )
    entries = _left_join_all(dfs[: len(entry_fns)], _ENTRY_KEYS)
    reports = _left_join_all(dfs[len(entry_fns) :], _REPORT_KEYS)
    return reports, checkpoint_table(
        mask_small_cells(entries, entries.drop(*_ENTRY_KEYS).columns)
    )


def _build_json_reports(
    reports: DataFrame,
    entries: DataFrame,
    metadata_df: DataFrame,
    sections: Sequence[str],
) -> DataFrame:
    """Return one row per report with a JSON string for each section. Landmark reports list one entry per lead."""
    fields = entries.drop(*_ENTRY_KEYS, "n").columns
    entries_by_report = entries.groupBy(*_REPORT_KEYS).agg(
        _collect_sorted_structs(
            "lead", _display_count("n"), *fields, order="lead"
        ).alias("entries"),
        F.expr("max(IF(lead = 0, n, NULL)) AS n"),
        F.expr("max(IF(lead = 0, prevalence, NULL)) AS prevalence"),
    )
    metadata = F.struct(
        *metadata_df.columns,
        _display_count("n_stays"),
        _display_count("n"),
        "prevalence",
    ).alias("metadata")

    def serialize_section(section: str) -> Column:
        field_names = ["n", *SECTION_FIELDS[section]]
        flat = F.struct(
            metadata, *[F.expr(f"entries[0].{name} AS {name}") for name in field_names]
        )
        struct_args = ", ".join(
            f"'{name}', entry.{name}" for name in ["lead", *field_names]
        )
        landmarks = F.expr(
            f"coalesce(transform(entries, entry -> named_struct({struct_args})), array()) AS landmarks"
        )
        nested = F.struct(
            metadata, *(["lead_time"] if section == "leadtime" else []), landmarks
        )
        return (
            F.when(F.col("report_mode") == LANDMARK, F.to_json(nested))
            .otherwise(F.to_json(flat))
            .alias(section)
        )

    joined_df = reports.join(metadata_df, _REPORT_KEYS).join(
        entries_by_report, _REPORT_KEYS, "left"
    )
    return joined_df.select(
        *_REPORT_KEYS, "report_mode", *map(serialize_section, sections)
    )


def _report_metadata(
    df: DataFrame, sites: Iterable[str], tasks: Sequence[Task]
) -> DataFrame:
    """Build the metadata a coordinator needs to determine which reports are comparable."""
    rows = [
        {
            "site": site,
            "site_slug": slugify(site),
            "task": task.name,
            "task_hash": task.digest,
            "version": __version__,
            "report_mode": task.report_mode,
            "split": TEST,
            "threshold": task.threshold,
            "direction": task.direction,
        }
        for site in sites
        for task in tasks
    ]
    schema = """site string, site_slug string, task string, task_hash string, version string, report_mode string,
        split string, threshold double, direction string"""
    return create_small_table(df.sparkSession, rows, schema)


def write_reports(
    scores: DataFrame,
    cohort: DataFrame,
    workspaces: Mapping[str, Workspace],
    tasks: Sequence[Task] = TASKS,
    replicates: int = DEFAULT_REPLICATES,
) -> DataFrame:
    """Evaluate the test rows of every site and task, and write the reports to the sites' upload folders.

    Returns the reported metrics, with one row per ``site``, ``task`` and ``lead`` (0 outside landmark mode).
    """
    sections = sorted(
        {section for task in tasks for section in SECTIONS[task.report_mode]}
    )
    reports, entries = _evaluate(
        _Evaluation.of(scores, cohort, tasks), sections, replicates
    )
    json_reports = _build_json_reports(
        reports, entries, _report_metadata(scores, workspaces, tasks), sections
    )

    def write_report(report: Row) -> None:
        for section in SECTIONS[report.report_mode]:
            files.write_text(
                scores.sparkSession,
                workspaces[report.site].report(report.task, section),
                report[section],
            )
        log.info("wrote the %s report of %s", report.task, report.site)

    report_iter = json_reports.toLocalIterator(prefetchPartitions=True)
    while batch := list(islice(report_iter, _REPORTS_AT_ONCE)):
        run_concurrently(
            scores.sparkSession, [partial(write_report, report) for report in batch]
        )
    return entries


def tasks_by_site(scores: DataFrame) -> dict[str, list[str]]:
    """Map each site to the tasks it has scores for."""
    site_tasks: dict[str, list[str]] = {}
    for site, task in sorted(
        collect_bounded(scores.select(*_REPORT_KEYS).distinct(), MAX_REPORTS, "reports")
    ):
        site_tasks.setdefault(site, []).append(task)
    return site_tasks


def publish_site_reports(
    scores: DataFrame, cohort: DataFrame, root: str, tasks: Sequence[Task] = TASKS
) -> None:
    """For each site in ``scores``, write predictions to its private folder and reports to its upload folder."""
    spark = scores.sparkSession
    scores = scores.filter(is_in_tasks(tasks))
    site_tasks = tasks_by_site(scores)
    workspaces = build_site_workspaces(root, site_tasks)

    def write_predictions() -> None:
        # Partition the scores by site once, so that each site's write scans only its own rows.
        partitioned = stage_table(
            scores.withColumn("y_pred", predicted_class()), partition_by=["site"]
        )

        def write_site(site: str) -> None:
            get_prediction_store(spark, workspaces[site]).write(
                partitioned.filter(F.col("site") == site), site_tasks[site]
            )

        run_concurrently(spark, [partial(write_site, site) for site in workspaces])

    run_concurrently(
        spark,
        [partial(write_reports, scores, cohort, workspaces, tasks), write_predictions],
    )
    check_no_identifiers(
        [workspace.upload for workspace in workspaces.values()], scores
    )
