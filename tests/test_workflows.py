"""Test pipeline stages as a site runs them: individually, end to end, repeatedly and out of order."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from staycast.plans.cohorts import build_cohorts
from staycast.plans.features import build_vocabulary, featurize
from staycast.plans.models import infer, train
from staycast.tasks import KNOWN_TASKS

TWO_TASK_ARGS = ["--task", "mortality", "--task", "readmission"]


def get_file_mtimes(folder: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def test_task_digest_depends_on_normalized_rules():
    mortality, *_, sepsis = KNOWN_TASKS
    assert len({task.digest for task in KNOWN_TASKS}) == len(KNOWN_TASKS)
    assert (
        len(
            {
                mortality.with_rules({"categories": values}).digest
                for values in (["a", "b"], ("b", "a", "b"))
            }
        )
        == 1
    )
    assert (
        sepsis.with_rules(
            json.loads(json.dumps(sepsis.rules)) | {"horizon_hours": 6.0}
        ).digest
        == sepsis.digest
    )
    assert sepsis.with_rules({"sepsis": {"lactate_mmol_l": 4}}).digest != sepsis.digest
