"""Bucketed shuffle for small records, one per word of a corpus.

Shuffling each record as its own row would cost several times its size and about a microsecond per record. Instead, the
records in an input batch are packed into one binary block per bucket (the ``parcel`` column), and Spark groups the
blocks by bucket. The bucket count scales with the corpus so that each bucket stays small.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from staycast.llm.batches import limit_batch_size, release_unused_memory
from staycast.llm.words import mix64, is_run_start

PACKED_RECORDS_SCHEMA = "bucket long, parcel binary"
RECORDS_PER_BUCKET = 2**20
RECORDS_PER_LOAD = 2**18

# Above this many buckets, blocks would hold too few records, so the shuffle runs in two stages.
MAX_FAN_OUT = 4096


def choose_bucket_count(spark: SparkSession, n_records: int) -> int:
    """Return a bucket count high enough to keep buckets small and use every shuffle partition."""
    return max(
        math.ceil(n_records / RECORDS_PER_BUCKET),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def batch_records(
    arrays: Iterable[np.ndarray], at_once: int = 1
) -> Iterator[np.ndarray]:
    """Concatenate record arrays for efficient sorting, flushing once ``at_once * RECORDS_PER_LOAD`` records are buffered."""
    buffer, size = [], 0
    for records in arrays:
        buffer.append(records)
        size += len(records)
        if size >= at_once * RECORDS_PER_LOAD:
            batch = np.concatenate(buffer)
            buffer = []
            size = 0
            yield batch
    if size:
        yield np.concatenate(buffer)


@dataclass(frozen=True)
class BucketShuffle:
    """Hash-partitions records of one type into buckets. Each record has the given ``fields`` plus a ``bucket`` field."""

    fields: tuple[tuple[str, str], ...]
    n_buckets: int

    @property
    def record(self) -> np.dtype:
        """The structured NumPy dtype of a record."""
        return np.dtype([*self.fields, ("bucket", "<u4")])

    def records(
        self, partition_keys: np.ndarray, /, **fields: np.ndarray | int
    ) -> np.ndarray:
        """Build records from ``fields``. Records with the same 64-bit partition key go to the same bucket."""
        records = np.empty(len(partition_keys), self.record)
        records["bucket"] = mix64(partition_keys.astype(np.uint64)) % np.uint64(
            self.n_buckets
        )
        for name, values in fields.items():
            records[name] = values
        return records

    def pack(self, arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Serialize records into rows matching :data:`PACKED_RECORDS_SCHEMA`."""
        return (
            self._parcels(records, records["bucket"] % MAX_FAN_OUT)
            for records in batch_records(arrays)
        )

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Deserialize each batch of blocks into a record array."""
        release_unused_memory()
        record_size = self.record.itemsize
        for batch in batches:
            byte_planes = [
                np.frombuffer(block, np.uint8).reshape(record_size, -1)
                for block in batch["parcel"].to_pylist()
            ]
            yield np.frombuffer(
                b"".join(plane.T.tobytes() for plane in byte_planes), self.record
            )

    def deliver(self, blocks: DataFrame) -> GroupedData:
        """Group blocks by the destination bucket of their records."""
        limit_batch_size(blocks.sparkSession)
        if self.n_buckets > MAX_FAN_OUT:
            blocks = (
                blocks.repartition("bucket")
                .sortWithinPartitions("bucket")
                .mapInArrow(self._forward, PACKED_RECORDS_SCHEMA)
            )
        return blocks.groupBy("bucket")

    def _forward(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            self._parcels(records, records["bucket"])
            for records in batch_records(self.unpack(batches))
        )

    def _parcels(self, records: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(
            targets.astype(np.min_scalar_type(targets.max())), kind="stable"
        )
        record_bytes = (
            records.view(np.uint8).reshape(len(records), -1).take(order, axis=0)
        )
        targets = targets[order]
        starts = np.flatnonzero(is_run_start(targets))
        # As in Parquet's byte-stream split, store bytes of equal significance contiguously for better compression.
        blocks = [
            record_bytes[start:end].T.tobytes()
            for start, end in pairwise([*starts, len(record_bytes)])
        ]
        return pa.record_batch(
            {
                "bucket": targets[starts].astype(np.int64),
                "parcel": pa.array(blocks, pa.binary()),
            }
        )
