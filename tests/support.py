"""Test helpers for building small DataFrames and comparing results with reference SQL."""

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from staycast.sources.schemas import Table
from staycast.sources.scratch import create_small_table

START = datetime(2020, 1, 1)


def at_hour(hours: float) -> datetime:
    """Return the naive datetime `hours` hours after the start of 2020."""
    return START + timedelta(hours=hours)


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return create_small_table(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_table(
    spark: SparkSession, data_dir: Path, table_spec: Table, rows: Iterable[dict] = ()
) -> None:
    """Write rows as a Parquet table in `data_dir`. Columns missing from a row are set to null."""
    create_small_table(spark, list(rows), table_spec.schema).write.parquet(
        str(data_dir / f"{table_spec.name}.parquet")
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only `columns` if given."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with every Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).arrow().read_all()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance as summation order can vary."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def pairwise_auroc(labels, scores) -> float | None:
    """Compute AUROC over all positive-negative pairs, or return None if either class is absent."""
    is_positive = np.array([label == 1 for label in labels], bool)
    scores = np.asarray(scores)
    margins = scores[is_positive, None] - scores[None, ~is_positive]
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else None


def get_final_plan(df: DataFrame) -> str:
    """Return the final physical plan after adaptive query execution. `df` must already have been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_physical_plan(df: DataFrame) -> str:
    df.collect()
    return get_final_plan(df)


@contextmanager
def plans_of_writes(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the query plan of each partitioned write in the block, using the Spark config active at that write."""
    plans = []
    original_partition_by = DataFrameWriter.partitionBy

    def partition_by_spy(writer: DataFrameWriter, *columns: str) -> DataFrameWriter:
        if columns:
            with tempfile.TemporaryDirectory() as tmp_dir:
                table_clauses = f"USING parquet PARTITIONED BY ({', '.join(columns)}) LOCATION '{tmp_dir}'"
                spark.sql(
                    f"CREATE TABLE explained ({writer._df.schema.toNullable().toDDL()}) {table_clauses}"
                )
                try:
                    writer._df.createOrReplaceTempView("written")
                    plans.append(
                        spark.sql(
                            "EXPLAIN INSERT INTO explained BY NAME TABLE written"
                        ).first()[0]
                    )
                finally:
                    spark.sql("DROP TABLE explained")
            assert "WriteFiles" in plans[-1]
        return original_partition_by(writer, *columns)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
        yield plans
