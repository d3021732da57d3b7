"""Tables maintained by streaming queries.

None of the streams sets a watermark, because hospital records can arrive weeks late and must still be included.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from staycast.sources.scratch import temporary_results
from staycast.sources.upserts import UpsertTable

SNAPSHOT_EVERY = 16


@dataclass(frozen=True)
class LiveTable:
    """A stream and its sink table, both stored under ``folder``. Restarting there resumes from the checkpoint."""

    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    def _start(self, **trigger_options) -> StreamingQuery:
        return (
            self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger_options)
            .start()
        )

    def follow(self, every: str = "1 minute") -> StreamingQuery:
        """Update the table on a processing-time trigger until the returned query is stopped."""
        return self._start(processingTime=every)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def shown_as(self, transform: Callable[[DataFrame], DataFrame]) -> "LiveTable":
        """Return a copy that uses the same stream and applies ``transform`` when the table is read."""
        return replace(self, read=lambda: transform(self.read()))


def get_table_path(folder: str) -> str:
    """Return the path of the sink table under a stream's directory."""
    return f"{folder}/table"


def create_sink_table(
    stream: DataFrame,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    merge: Sequence[Column] = (),
    wide_rows: bool = False,
) -> UpsertTable:
    """Create an upsert table for use as a streaming sink, with history retention disabled."""
    spark = stream.sparkSession
    return UpsertTable(
        spark,
        path,
        schema,
        keys,
        merge,
        SNAPSHOT_EVERY,
        keep_history=False,
        wide_rows=wide_rows,
    )


def stream_upserts(
    stream: DataFrame,
    compute_changes: Callable[[DataFrame, UpsertTable], DataFrame],
    schema: StructType,
    keys: Sequence[str],
    folder: str,
    merge: Sequence[Column] = (),
) -> LiveTable:
    """Upsert the result of ``compute_changes`` for each micro-batch, then clean up its intermediate results."""
    table = create_sink_table(stream, get_table_path(folder), schema, keys, merge)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            with temporary_results(batch_df.sparkSession):
                table.upsert(batch_id, compute_changes(batch_df, table))

    return LiveTable(stream.writeStream.foreachBatch(upsert_batch), folder, table.read)


def stream_aggregate(
    aggregated_df: DataFrame, keys: Sequence[str], folder: str
) -> LiveTable:
    """Upsert a streaming aggregation in update mode. Each micro-batch writes only the groups it updated."""
    table = create_sink_table(
        aggregated_df, get_table_path(folder), aggregated_df.schema, keys
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_id, batch_df):
            # The batch is already committed, but it must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()

    return LiveTable(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
        table.read,
    )
