"""Helpers that read the inputs and resolve the output directories of the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.labels import TEST, in_split
from staycast.operators.encounters import stitch_encounters
from staycast.site import Site
from staycast.sources.layout import Workspace
from staycast.sources.schemas import (
    COHORT,
    ENCOUNTER_INDEX,
    EVENTS,
    HOSPITALIZATION,
    RISK_SCORES,
    Table,
)
from staycast.sources.scratch import new_scratch_path, stage_table
from staycast.sources.tables import TableFolder


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir``, with timestamps as local times in the default time zone."""
    return TableFolder(spark, data_dir).read(table)


def read_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encounter index from the hospitalizations in ``data_dir``."""
    return stitch_encounters(read(spark, data_dir, HOSPITALIZATION))


def materialize_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the encounter index so that rules that read it several times do not recompute it."""
    return stage_table(read_index(spark, data_dir).select(*ENCOUNTER_INDEX.columns))


def read_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the risk scores of the test split."""
    return read(spark, data_dir, RISK_SCORES).filter(in_split(TEST))


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new path in the cluster's shared scratch directory."""
    return str(out_dir) if out_dir else new_scratch_path(spark, "run")


def create_site(spark: SparkSession, data_dir: str, out_dir: str | None) -> Site:
    """Create a site for the raw extract in ``data_dir``."""
    return Site("hospital", data_dir, resolve_output_dir(spark, out_dir))


def create_workspace(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Workspace:
    """Create a workspace that uses the precomputed events and cohorts in ``data_dir``."""
    tables = TableFolder(spark, data_dir)
    return Workspace(
        resolve_output_dir(spark, out_dir),
        "network",
        tables.path(EVENTS),
        tables.path(COHORT),
    )
