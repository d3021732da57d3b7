"""Run pipeline stages over a corpus with durable checkpoints, so that an interrupted application can resume.

Each stage attempt writes to its own folder, which is committed to the ``<stage>.json`` manifest only once complete. The
manifest also records the stage's input, so new input or a recomputed stage invalidates all downstream stages.
"""

import logging
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from staycast.sources import files
from staycast.sources.scratch import temporary_results

log = logging.getLogger(__name__)


class StageResult(NamedTuple):
    """A stage's persisted output, and whether it was reused from a previous run."""

    rows: DataFrame
    reused: bool


def _find_completed_output(
    spark: SparkSession, output_dir: str, name: str, fingerprint: str
) -> str | None:
    """Return the stage's committed output folder for this input fingerprint, or None if no such folder exists."""
    manifest = files.read_json(spark, f"{output_dir}/{name}.json")
    if (
        manifest
        and manifest["source"] == fingerprint
        and files.exists(spark, f"{output_dir}/{manifest['folder']}")
    ):
        return manifest["folder"]
    return None


def run_stages(
    docs: DataFrame,
    stages: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]],
    output_dir: str,
    fingerprint: str,
) -> dict[str, StageResult]:
    """Run each stage on the previous stage's Parquet output, reusing results already in ``output_dir``.

    ``fingerprint`` is any string that changes whenever ``docs`` or a stage's settings change. Nothing in ``output_dir``
    is ever removed: folders that no manifest references come from interrupted or stale attempts and are safe to delete.
    """
    spark = docs.sparkSession
    output_dir = str(output_dir).rstrip("/")
    results = {}
    for name, stage in stages:
        checkpoint = _find_completed_output(spark, output_dir, name, fingerprint)
        folder = checkpoint or f"{name}-{uuid.uuid4().hex}"
        if not checkpoint:
            with temporary_results(spark):
                stage(docs).write.parquet(f"{output_dir}/{folder}")
        docs = spark.read.parquet(files.escape_glob(f"{output_dir}/{folder}"))
        n_rows = docs.count()
        if not checkpoint:
            files.write_json(
                spark,
                f"{output_dir}/{name}.json",
                {"source": fingerprint, "folder": folder, "n_rows": n_rows},
            )
        log.info(
            "%s: %d rows %s %s",
            name,
            n_rows,
            "reused from" if checkpoint else "written to",
            folder,
        )
        results[name], fingerprint = StageResult(docs, bool(checkpoint)), folder
    return results
