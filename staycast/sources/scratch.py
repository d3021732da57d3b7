"""Intermediate results. They lie in the shared folder that ``spark.checkpoint.dir`` names, and outlive executors."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycast.errors import StaycastError, TooLargeError
from staycast.session import is_local_mode, unsorted_writes
from staycast.sources import files

# Directories created inside the innermost ``temporary_results`` block.
_temp_paths: ContextVar[list[str]] = ContextVar("temporary_results")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. If none is set, create a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise StaycastError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="staycast-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/staycast-{purpose}-{uuid.uuid4().hex}"


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Best for aggregates whose consumers need every column."""
    get_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    _temp_paths.get([]).append(
        df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return df


def stage_table(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as Parquet for column pruning and predicate pushdown. The files are deleted on exit."""
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "stage")
    files.create_temp_dir(spark, staging_dir)
    _temp_paths.get([]).append(staging_dir)
    with unsorted_writes(spark):
        df.write.partitionBy(*partition_by).parquet(f"{staging_dir}/rows")
    staged_df = spark.read.schema(df.schema).parquet(f"{staging_dir}/rows")
    return staged_df.select(*df.columns) if partition_by else staged_df


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged or checkpointed inside the block when it exits."""
    created_paths: list[str] = []
    token = _temp_paths.set(created_paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in created_paths:
            files.remove_owned_dir(spark, path)


def stage_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of a multi-step computation and delete its intermediate results."""
    with temporary_results(spark):
        staged_df = stage_table(compute())
        staging_dir = _temp_paths.get().pop()
    _temp_paths.get([]).append(staging_dir)
    return staged_df


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Raise rather than truncate if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooLargeError(f"more than {max_rows:,} {description}")
    return rows


def create_small_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from driver-side data, such as settings or fitted values.

    Using Arrow gives the optimizer size statistics and lets Spark scan the data without a Python worker.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
