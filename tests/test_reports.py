import json
import shutil
from dataclasses import replace

import pytest

from staycast.cli import main
from staycast.plans.reports import SECTIONS, write_reports
from staycast.queries import evaluation_sql
from staycast.sources.layout import Workspace, slugify
from staycast.sources.schemas import COHORT, RISK_SCORES
from staycast.sources.tables import TableFolder
from staycast.tasks import BELOW, TASKS, select_tasks
from tests.support import run_sql, table

EPISODIC_FILTER = "task IN ('extubation', 'readmission')"


@pytest.fixture(scope="module")
def published(spark, medium_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("published")
    assert main(["publish", "--data", medium_dir, "--out", str(root)]) == 0
    return root


@pytest.fixture(scope="module")
def documents(published):
    return {
        path: json.loads(path.read_text())
        for path in published.glob("*_upload/*/report/*.json")
    }


def iter_json_objects(node):
    """Recursively yield every JSON object in a document."""
    if isinstance(node, dict):
        yield node
    for child in (
        node.values()
        if isinstance(node, dict)
        else node if isinstance(node, list) else ()
    ):
        yield from iter_json_objects(child)


def test_reports_have_task_sections_and_metadata(documents):
    assert len(documents) == 5 * sum(len(SECTIONS[task.report_mode]) for task in TASKS)
    for path, document in documents.items():
        metadata, [task] = document["metadata"], select_tasks(path.parts[-3])
        assert (
            path.stem in SECTIONS[task.report_mode]
            and path.parts[-4] == f"{slugify(metadata['site'])}_upload"
        )
        assert (metadata["task_hash"], metadata["threshold"], metadata["split"]) == (
            task.digest,
            task.threshold,
            "test",
        )
        assert {"version", "report_mode", "n_stays"} <= set(metadata)
        assert ("landmarks" in document) == (task.report_mode == "landmark")


def test_small_cell_counts_and_metrics_are_suppressed(documents):
    cells = [
        cell
        for document in documents.values()
        for cell in iter_json_objects(document)
        if "n" in cell
    ]
    suppressed_cells = [cell for cell in cells if cell["n"] == "<10"]
    assert suppressed_cells and all(
        cell["n"] == "<10" or cell["n"] >= 10 for cell in cells
    )
    for cell in suppressed_cells:
        assert (
            "prevalence" not in cell
            if "task_hash" in cell
            else set(cell) <= {"n", "metadata", "lead", "bin", "ever_positive"}
        )


def test_large_site_report_has_curves_intervals_and_lead_times(documents):
    largest_path = max(
        (path for path in documents if path.stem == "leadtime"),
        key=lambda path: path.stat().st_size,
    )
    lead_0 = {
        name: documents[largest_path.with_stem(name)]["landmarks"][0]
        for name in SECTIONS["landmark"]
    }
    assert (
        len(lead_0["discrimination"]["curve"])
        == len(lead_0["dca"]["decision_curve"])
        == 99
    )
    assert (
        lead_0["fairness"]["subgroups"]
        and lead_0["fairness"]["parity_gaps"]
        and lead_0["calibration"]["bins"]
    )
    intervals = [
        obj
        for section in lead_0.values()
        for obj in iter_json_objects(section)
        if "estimate" in obj
    ]
    assert len(intervals) > 10 and all(
        interval["ci_low"] <= interval["ci_high"] for interval in intervals
    )
    assert "detected_stays" in documents[largest_path]["lead_time"]


def test_predictions_are_written_only_to_site_private_directory(
    spark, published, medium_dir
):
    assert not list(published.glob("*_upload/**/*.parquet"))
    for row in run_sql(
        "SELECT site, count(*) AS n FROM risk_scores GROUP BY site", medium_dir
    ).to_pylist():
        assert (
            spark.read.parquet(
                f"{Workspace(published, row['site']).private}/predictions"
            ).count()
            == row["n"]
        )


def test_reports_with_different_task_hashes_are_pooled_separately(
    spark, published, tmp_path
):
    uploads_dir = shutil.copytree(
        published, tmp_path / "uploads", ignore=shutil.ignore_patterns("*_private")
    )
    path = next(uploads_dir.glob("*/sepsis/report/discrimination.json"))
    document = json.loads(path.read_text())
    document["metadata"]["task_hash"] = "other rules"
    path.write_text(json.dumps(document, indent=2))
    assert main(["pool", "--uploads", str(uploads_dir), "--out", str(tmp_path)]) == 0
    pooled = (
        spark.read.parquet(str(tmp_path / "pooled_headlines"))
        .filter("task = 'sepsis'")
        .collect()
    )
    assert sorted(row.sites_pooled + row.sites_suppressed for row in pooled) == [1, 4]


def test_below_threshold_task_targets_negative_class(spark, odd_dir, tmp_path):
    tables = TableFolder(spark, odd_dir)
    task = replace(select_tasks("readmission")[0], direction=BELOW)
    scores_df = tables.read(RISK_SCORES).drop("site").selectExpr("*", "'all' AS site")
    [report] = write_reports(
        scores_df, tables.read(COHORT), {"all": Workspace(tmp_path, "all")}, [task]
    ).collect()

    def get_expected_rows(sql):
        filtered_sql = f"FROM ({sql}) WHERE task = 'readmission' AND direction = 'below' ORDER BY 3"
        return run_sql(filtered_sql, odd_dir).to_pylist()

    [point], curve = get_expected_rows(
        evaluation_sql.OPERATING_POINTS
    ), get_expected_rows(evaluation_sql.DECISION_CURVES)
    assert [report.sensitivity.estimate, report.ppv.estimate] == pytest.approx(
        [point["sensitivity"], point["ppv"]]
    )
    assert [row.benefit_model for row in report.decision_curve] == pytest.approx(
        [row["benefit_model"] for row in curve], abs=1e-9
    )
    assert report.net_benefit.estimate == pytest.approx(curve[19]["benefit_model"])
