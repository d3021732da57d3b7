"""Utilities for running vectorized code on DataFrame text columns in size-limited chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, pairwise
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Built = TypeVar("Built")

# Approximate text size per chunk. Kept small because intermediate arrays are many times larger than the text.
CHUNK_BYTES = 2**19
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


class Texts(NamedTuple):
    """A batch of texts in one contiguous UTF-8 buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, treating nulls as empty."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return a view of the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def character_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty byte ranges to per-text code point offsets, including partially covered characters."""
        char_offsets = np.concatenate([[0], np.cumsum(self.data & 0xC0 != 0x80)])
        text_starts = char_offsets[
            self.bounds[np.searchsorted(self.bounds, starts, "right") - 1]
        ]
        return (
            char_offsets[starts + 1] - 1 - text_starts,
            char_offsets[ends] - text_starts,
        )


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[nonempty_rows] = np.add.reduceat(
        values, bounds[nonempty_rows], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_list_array(bounds: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Combine ragged arrays of the same shape into an Arrow ``list<struct>`` array."""
    return to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), bounds
    )


def iter_chunks(column: pa.Array) -> Iterator[slice]:
    """Yield row slices of roughly ``CHUNK_BYTES`` bytes or list elements. Oversized rows are never split."""
    sizes = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    chunk_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    return (
        slice(*span)
        for span in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(column)]
        )
    )


def release_unused_memory() -> None:
    """Release allocator memory retained from earlier tasks, since workers are reused across different stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_keyed_texts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, Texts]]:
    """Yield the ``key`` and ``text`` columns of a task's batches in chunks."""
    release_unused_memory()
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            yield batch["key"][chunk].to_numpy(), Texts.of(batch["text"][chunk])


def limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Spark's default suits narrow rows, not documents."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Sequence], schema: str, *input_cols: Column | str
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, without a shuffle. Only ``input_cols`` are sent to Python.

    ``func`` receives one Arrow array per input, chunked by the size of the first, and returns one array per new column.
    """
    limit_batch_size(df.sparkSession)
    out_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(out_type))

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunk_results = [
            func(*[column[chunk] for column in columns])
            for chunk in iter_chunks(columns[0])
        ]
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(list(cols), out_type.names).cast(
                    pa.struct(fields)
                )
                for cols in chunk_results
            ]
        )

    # Marked nondeterministic only to stop a downstream filter on the result from evaluating the UDF twice.
    result = F.arrow_udf(apply_in_chunks, out_type).asNondeterministic()(*input_cols)
    used_names = {name.lower() for name in [*df.columns, *out_type.names]}
    tmp_col = next(
        name for suffix in count() if (name := f"computed_{suffix}") not in used_names
    )
    return (
        df.withColumn(tmp_col, result)
        .withColumns({name: F.col(tmp_col)[name] for name in out_type.names})
        .drop(tmp_col)
    )


class WorkerSingleton(Generic[Built]):
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *arguments: object
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
            release_unused_memory()
        return state["built"]
