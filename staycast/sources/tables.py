"""Read input tables and enforce their declared schemas."""

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from staycast.errors import SourceTableError
from staycast.functions.clock import localize_timestamps
from staycast.sources import files
from staycast.sources.schemas import Table

DEFAULT_TIME_ZONE = "US/Central"
FILE_TYPES = ("parquet", "orc", "csv")

# Unquoted empty fields are always read as null; a custom nullValue preserves quoted empty strings.
_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "nullValue": r"\N",
    "mode": "FAILFAST",
}
_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class TableFolder:
    """Reader for a directory of tables, each stored as a file or subdirectory named ``<prefix><name>.<file_type>``."""

    spark: SparkSession
    folder: str
    file_type: str = "parquet"
    time_zone: str = DEFAULT_TIME_ZONE
    prefix: str = ""
    _opened: dict[Table, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self):
        if self.file_type not in FILE_TYPES:
            raise ValueError(
                f"unknown file type '{self.file_type}'; choose from {FILE_TYPES}"
            )

    def path(self, table: Table) -> str:
        """Return the expected path of a table."""
        return (
            f"{str(self.folder).rstrip('/')}/{self.prefix}{table.name}.{self.file_type}"
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table's declared columns with timestamps in site-local time. Memoized so files are listed once."""
        if table not in self._opened:
            self._opened[table] = self.read_at(self.path(table), table)
        return self._opened[table]

    def read_at(self, path: str, table: Table) -> DataFrame:
        """Read a table from an explicit path, applying the same conversions as :meth:`read`."""
        return localize_timestamps(self.read_as_recorded(table, path), self.time_zone)

    def read_as_recorded(self, table: Table, path: str | None = None) -> DataFrame:
        """Read a table's declared columns, keeping each timestamp's stored type (with or without time zone)."""
        path = path or self.path(table)
        return self._load(
            self.spark.read, table, self._stored_schema(table, path), path
        )

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's existing and newly arriving files, applying the same conversions as :meth:`read`."""
        path = self.path(table)
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source requires a directory or glob, so turn a single file's path into an exact-match glob.
        pattern = (
            re.sub(r"(.)$", r"[\1]", path) if files.is_file(self.spark, path) else path
        )
        return localize_timestamps(
            self._load(reader, table, self._stored_schema(table, path), pattern),
            self.time_zone,
        )

    def signature(self, table: Table) -> str:
        """Return a fingerprint that changes when the table's files change."""
        return files.signature(self.spark, self._existing(table, self.path(table)))

    def _existing(self, table: Table, path: str) -> str:
        if not files.exists(self.spark, path):
            raise SourceTableError(
                f"table '{table.name}' is missing: nothing at {path}"
            )
        return path

    def _options(self) -> dict[str, str]:
        return (
            {**_CSV_OPTIONS, "timeZone": self.time_zone}
            if self.file_type == "csv"
            else {}
        )

    def _stored_schema(self, table: Table, path: str) -> StructType:
        """Validate that the files contain all required columns and return the read schema."""
        inferred = (
            self.spark.read.options(**self._options())
            .load(self._existing(table, path), self.file_type)
            .schema
        )
        missing = [
            name
            for name in table.columns
            if name not in inferred.names and name not in table.optional
        ]
        if missing:
            raise SourceTableError(
                f"table '{table.name}' lacks the required column {', '.join(missing)}"
            )
        if self.file_type != "csv":
            return StructType(
                [inferred[name] for name in table.columns if name in inferred.names]
            )
        scalar_fields = {
            column.name: column
            for column in table.schema
            if not isinstance(column.dataType, ArrayType)
        }
        return StructType(
            [scalar_fields.get(column.name, column) for column in inferred]
        )

    def _load(
        self, reader, table: Table, read_schema: StructType, path: str
    ) -> DataFrame:
        df = (
            reader.format(self.file_type)
            .options(**self._options())
            .schema(read_schema)
            .load(path)
        )
        return df.select(
            *[_cast_to_declared_type(column, read_schema) for column in table.schema]
        )


def _cast_to_declared_type(
    column: StructField, read_schema: StructType
) -> Column | str:
    """Cast a column to its declared type. IDs may be stored as numbers, and arrays as JSON strings."""
    if column.name not in read_schema.names:
        return F.lit(None).cast(column.dataType).alias(column.name)
    dtype = read_schema[column.name].dataType
    if dtype == column.dataType or (
        isinstance(dtype, _TIMESTAMP_TYPES)
        and isinstance(column.dataType, _TIMESTAMP_TYPES)
    ):
        return column.name
    if isinstance(dtype, StringType) and isinstance(column.dataType, ArrayType):
        return F.from_json(column.name, column.dataType, {"mode": "FAILFAST"}).alias(
            column.name
        )
    if isinstance(dtype, StringType) and isinstance(column.dataType, _TIMESTAMP_TYPES):
        raise SourceTableError(
            f"column {column.name} holds text where times are expected"
        )
    return F.col(column.name).cast(column.dataType)
