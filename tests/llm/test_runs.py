"""Test that a pipeline run resumes after a failure and never reuses incomplete or stale stage output."""

import json
import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staycast.llm.runs import run_stages
from tests.llm.corpus import documents
from tests.support import collect_sorted_tuples

DROP_EMPTY_STEP = ("filled", lambda docs: docs.filter("text != ''"))
UPPERCASE_STEP = ("upper", lambda docs: docs.withColumn("text", F.upper("text")))


@pytest.fixture
def docs(spark):
    return documents(spark, [(1, "a"), (2, ""), (3, None), (None, "b")])


def reused(stage_results) -> list[bool]:
    return [stage.reused for stage in stage_results.values()]


def test_resumes_from_stage_that_failed_during_write(docs, tmp_path):
    failing_step = (
        "upper",
        lambda df: df.withColumn("text", F.raise_error(F.col("text")).cast("string")),
    )
    with pytest.raises(PySparkException):
        run_stages(docs, [DROP_EMPTY_STEP, failing_step], tmp_path, "first")
    stage_results = run_stages(
        docs, [DROP_EMPTY_STEP, UPPERCASE_STEP], tmp_path, "first"
    )
    assert reused(stage_results) == [True, False]
    assert collect_sorted_tuples(stage_results["upper"].rows) == [(None, "B"), (1, "A")]
    assert json.loads((tmp_path / "upper.json").read_text())["n_rows"] == 2


def test_new_input_reruns_all_stages_and_preserves_previous_output(docs, tmp_path):
    output_dir = tmp_path / "run [1]"
    first_run = run_stages(docs, [DROP_EMPTY_STEP, UPPERCASE_STEP], output_dir, "first")
    second_run = run_stages(
        docs.limit(0), [DROP_EMPTY_STEP, UPPERCASE_STEP], output_dir, "second"
    )
    assert reused(second_run) == [False, False]
    assert (first_run["upper"].rows.count(), second_run["upper"].rows.count()) == (2, 0)


def test_missing_output_reruns_stage_and_downstream_stages(docs, tmp_path):
    run_stages(docs, [DROP_EMPTY_STEP, UPPERCASE_STEP], tmp_path, "first")
    shutil.rmtree(next(tmp_path.glob("filled-*")))
    assert reused(
        run_stages(docs, [DROP_EMPTY_STEP, UPPERCASE_STEP], tmp_path, "first")
    ) == [False, False]
