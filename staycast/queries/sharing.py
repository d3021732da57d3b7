"""Cross-site sharing: masked aggregates, site reports and the coordinator's pooled results."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.operators import calibration, metrics, pooling, stays
from staycast.plans import pooling as coordinator
from staycast.plans import reports
from staycast.plans.cohorts import write_protected_descriptions, write_site_descriptions
from staycast.plans.features import write_site_registries
from staycast.queries.evaluation import landmark_risk_sets
from staycast.queries.inputs import resolve_output_dir, read, read_test_scores
from staycast.sources.layout import Workspace, build_site_workspaces
from staycast.sources.schemas import (
    COHORT,
    CONCEPT_CATALOG,
    EVENTS,
    RISK_SCORES,
    SITE_COHORTS,
)
from staycast.tasks import (
    EPISODIC,
    LANDMARK,
    PEAK,
    filter_tasks_by_mode,
    is_in_tasks,
    get_task_setting,
)


def _site_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration.calibration_bins(
        read_test_scores(spark, data_dir), ["site", "task"]
    )


def suppress_small_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's shareable calibration bins, masking cells with fewer than ten rows."""
    masked = pooling.suppress_small_cells(
        _site_bins(spark, data_dir), ["observed", "expected"]
    )
    return masked.select(
        "site", "task", "bin", "n_display", "n", "observed", "expected", "suppressed"
    )


def pool_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool the sites' shareable bins into one reliability table and calibration error per task."""
    return pooling.pool_calibration(_site_bins(spark, data_dir), ["task"])


def pool_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool the sites' ROC, precision and net-benefit curves on a common threshold grid, weighted by site size."""
    grid = metrics.threshold_grid(
        metrics.as_histogram(read_test_scores(spark, data_dir)), ["site", "task"]
    )
    return pooling.pool_curves(
        metrics.with_threshold_metrics(grid).withColumnRenamed(
            "benefit_model", "net_benefit"
        ),
        ["task"],
    )


def pool_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool the sites' risk trajectories and detection sensitivities at each lead time."""
    site_trajectories = stays.risk_trajectory(
        landmark_risk_sets(spark, data_dir),
        ["site", "task"],
        get_task_setting("threshold"),
    )
    return pooling.pool_landmarks(site_trajectories, ["task"])


def _publish_report_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    mode: str,
    keys: Sequence[str],
    metric_names: Sequence[str],
) -> DataFrame:
    """Write each site's reports for the tasks of one report mode and return their key metrics."""
    tasks = filter_tasks_by_mode(mode)
    scores = read_test_scores(spark, data_dir).filter(is_in_tasks(tasks))
    workspaces = build_site_workspaces(
        resolve_output_dir(spark, out_dir), reports.tasks_by_site(scores)
    )
    report_entries = reports.write_reports(
        scores, read(spark, data_dir, COHORT), workspaces, tasks
    )
    return report_entries.select(
        *keys,
        "n",
        "prevalence",
        *[F.col(f"{name}.estimate").alias(name) for name in metric_names],
    )


def report_episodic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each site's reports for the tasks with one prediction per stay and return their key metrics."""
    metric_names = [
        "auroc",
        "auprc",
        "brier",
        "ece",
        "sensitivity",
        "specificity",
        "ppv",
        "net_benefit",
    ]
    return _publish_report_metrics(
        spark, data_dir, out_dir, EPISODIC, ["site", "task"], metric_names
    )


def report_landmark(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each site's reports for the daily tasks and return their key metrics at each landmark."""
    metric_names = [
        "auroc",
        "auprc",
        "brier",
        "ece",
        "sensitivity",
        "specificity",
        "net_benefit",
    ]
    return _publish_report_metrics(
        spark, data_dir, out_dir, LANDMARK, ["site", "task", "lead"], metric_names
    )


def report_peak(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each site's screening report for the hourly sepsis task and return its key metrics."""
    return _publish_report_metrics(
        spark,
        data_dir,
        out_dir,
        PEAK,
        ["site"],
        ["auroc", "auprc", "sensitivity", "specificity", "nne"],
    )


def _publish_reports(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    """Publish all site reports and return their root directory."""
    root = resolve_output_dir(spark, out_dir)
    reports.publish_site_reports(
        read(spark, data_dir, RISK_SCORES), read(spark, data_dir, COHORT), root
    )
    return root


def publish_site_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each site's private and upload directories and return a summary of the written reports."""
    root = _publish_reports(spark, data_dir, out_dir)
    headlines = coordinator.site_headlines(spark, root)
    sections = coordinator.report_sections(spark, root)
    return headlines.join(sections, ["site", "task"]).select(
        "site",
        "task",
        "site_slug",
        "report_mode",
        "threshold",
        "n",
        "prevalence",
        "headline_auroc",
        "sections",
    )


def pool_site_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all site reports, then pool their headline metrics using only the uploaded files."""
    return coordinator.pool_headlines(
        spark, _publish_reports(spark, data_dir, out_dir)
    ).drop("task_hash")


def _drop_rule_columns(pooled: DataFrame) -> DataFrame:
    """Drop the columns that identify the task rules, which are redundant when all pooled reports use the same rules."""
    return pooled.drop("task_hash", "report_mode", "threshold")


def pool_uploaded_curves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all site reports, then pool their ROC, precision and net-benefit curves using only the uploaded files."""
    return _drop_rule_columns(
        coordinator.pool_curves(spark, _publish_reports(spark, data_dir, out_dir))
    )


def pool_uploaded_calibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all site reports, then pool their reliability tables using only the uploaded files."""
    return _drop_rule_columns(
        coordinator.pool_calibration(spark, _publish_reports(spark, data_dir, out_dir))
    )


def pool_uploaded_landmarks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all site reports, then pool their metrics at each lead time using only the uploaded files."""
    return _drop_rule_columns(
        coordinator.pool_landmarks(spark, _publish_reports(spark, data_dir, out_dir))
    )


def pool_uploaded_uncertainty(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all site reports, then pool AUROCs based on their confidence intervals using only the uploaded files."""
    return _drop_rule_columns(
        coordinator.pool_uncertainty(spark, _publish_reports(spark, data_dir, out_dir))
    )


def pool_uploaded_fairness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all site reports, then pool subgroup metrics and compute fairness gaps using only the uploaded files."""
    return _drop_rule_columns(
        coordinator.pool_fairness(spark, _publish_reports(spark, data_dir, out_dir))
    )


def _upload_paths(
    cohort: DataFrame, root: str, get_path: Callable[[Workspace, str], str]
) -> dict[tuple[str, str], str]:
    """Map each (site, task) pair in the cohort to the upload path given by ``get_path``."""
    site_tasks = reports.tasks_by_site(cohort)
    workspaces = build_site_workspaces(root, site_tasks)
    return {
        (site, task): get_path(workspaces[site], task)
        for site, tasks in site_tasks.items()
        for task in tasks
    }


def pool_uploaded_cohorts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each site's descriptive tables, then summarize the network's cohorts using only the uploaded files."""
    cohort = read(spark, data_dir, SITE_COHORTS)
    root = resolve_output_dir(spark, out_dir)
    write_site_descriptions(cohort, _upload_paths(cohort, root, Workspace.table_one))
    return coordinator.pool_cohorts(spark, root)


def pool_uploaded_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each site's code registries, then compare the files for missing, inconsistently typed or dropped codes."""
    events, cohort, catalog = (
        read(spark, data_dir, table)
        for table in (EVENTS, SITE_COHORTS, CONCEPT_CATALOG)
    )
    root = resolve_output_dir(spark, out_dir)
    write_site_registries(
        events, cohort, catalog, _upload_paths(cohort, root, Workspace.code_registry)
    )
    return coordinator.pool_codes(spark, root, catalog)


def protect_table_one(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each site's cohort counts, suppressed so that no count under ten can be derived by subtraction."""
    cohort = read(spark, data_dir, SITE_COHORTS)
    return write_protected_descriptions(
        cohort,
        _upload_paths(cohort, resolve_output_dir(spark, out_dir), Workspace.table_one),
    )
