"""Merge-on-read upserts for plain Parquet, which does not support in-place updates.

Each batch writes only its changed keys to a separate directory, and readers merge the directories. A directory becomes
visible once its commit marker exists, so a batch replayed after a restart is detected and skipped.

Keys are hashed into buckets of bounded size, and a lookup reads only the buckets for its keys. Small deltas are
compacted together, and are merged into the bucket's base segment only once they reach a large enough fraction of its
size. The cost of a batch therefore scales with the batch size rather than the table size.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.operators.joins import union_all
from staycast.session import MAX_OPEN_FILES, unsorted_writes
from staycast.sources import files
from staycast.sources.buckets import (
    BUCKET_COLUMN,
    MAX_BUCKETS,
    compute_bucket_id,
    collect_bucket_ids,
)
from staycast.sources.scratch import create_small_table

BUCKET_BYTES = 32 * 2**20
# A segment is rewritten only once the newer segments total this fraction of its size.
MIN_CHANGED_FRACTION = 0.25

_CHANGES, _SNAPSHOTS = "changes", "snapshots"
_COMMIT_MARKER = "_COMMITTED"


class _BucketSegment(NamedTuple):
    """One bucket's data within a commit, covering batches ``since`` through ``batch``."""

    batch: int
    folder: str
    bucket: int
    since: int
    n_bytes: int


class _Commit(NamedTuple):
    """A committed directory. Commits sort in write order, with a batch's snapshot after its changes."""

    batch: int
    folder: str
    n_buckets: int
    parts: list[_BucketSegment]


def _select_segments_to_compact(
    segments: Sequence[_BucketSegment],
) -> Sequence[_BucketSegment]:
    """Return a bucket's segments, oldest first, skipping leading ones far larger than the rest. Keep at least two."""
    while (
        len(segments) > 2
        and sum(seg.n_bytes for seg in segments[1:])
        < MIN_CHANGED_FRACTION * segments[0].n_bytes
    ):
        segments = segments[1:]
    return segments


@dataclass(frozen=True)
class UpsertTable:
    """A table updated in batches numbered from 0. A batch's rows replace all existing rows with the same ``keys``.

    If ``merge`` provides an aggregate for each non-key column, new rows are aggregated with the existing rows instead.
    When a bucket has more than ``snapshot_every`` segments, the newer ones are compacted into a snapshot.

    A new table starts with ``n_buckets`` buckets and is rebucketed when their average size reaches twice
    ``bucket_bytes``. The bucket count is stored with the table, so readers do not need to know it.

    Set ``wide_rows`` for rows, such as count maps, that grow to many times their stored size in a shuffle. Each task
    then writes them to their buckets without shuffling, and rebucketing is deferred until a snapshot is due.

    If ``keep_history`` is false, directories written by this run are deleted one snapshot after being superseded, which
    gives readers time to finish. Directories from earlier runs are never deleted; :meth:`superseded` lists them.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    merge: Sequence[Column] = ()
    snapshot_every: int = 16
    n_buckets: int = 16
    keep_history: bool = True
    bucket_bytes: int = BUCKET_BYTES
    wide_rows: bool = False
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}/{batch_id}"

    def _read_commit(self, kind: str, batch_id: int) -> _Commit | None:
        folder = self._folder(kind, batch_id)
        match files.read_json(self.spark, f"{folder}/{_COMMIT_MARKER}"):
            case {"n_buckets": n_buckets, "parts": segments}:
                return _Commit(
                    batch_id,
                    folder,
                    n_buckets,
                    [_BucketSegment(batch_id, folder, **seg) for seg in segments],
                )
            case list(buckets):
                # Legacy markers list only bucket IDs, and legacy snapshots contain complete buckets.
                start_batch = batch_id if kind == _CHANGES else 0
                return _Commit(
                    batch_id,
                    folder,
                    self.n_buckets,
                    [
                        _BucketSegment(batch_id, folder, bucket, start_batch, 0)
                        for bucket in buckets
                    ],
                )
        return None

    def _commits(self, up_to: float = math.inf) -> list[_Commit]:
        commit_ids = (
            marker.split("/")[-3:-1]
            for marker in files.glob_paths(
                self.spark, f"{self.path}/*/*/{_COMMIT_MARKER}"
            )
        )
        commits = (
            self._read_commit(kind, int(batch_id))
            for kind, batch_id in commit_ids
            if int(batch_id) <= up_to
        )
        return sorted(filter(None, commits))

    def _live(self, up_to: float = math.inf) -> tuple[int, list[_BucketSegment]]:
        """Return the bucket count and the segments not superseded by a snapshot as of ``up_to``, oldest first."""
        commits = self._commits(up_to)
        active_segments = []
        covered_since = {}
        n_buckets = commits[-1].n_buckets if commits else self.n_buckets
        for seg in (
            seg
            for commit in reversed(commits)
            if commit.n_buckets == n_buckets
            for seg in commit.parts
        ):
            if seg.batch < covered_since.get(seg.bucket, math.inf):
                active_segments.append(seg)
                covered_since[seg.bucket] = seg.since
        return n_buckets, sorted(active_segments)

    def _commit(
        self, kind: str, batch_id: int, df: DataFrame, start_batches: Sequence[int]
    ) -> None:
        """Write and commit a directory. ``start_batches`` has one entry per bucket: the first batch it covers."""
        folder = self._folder(kind, batch_id)
        bucketed = df.select(
            *self.schema.names, compute_bucket_id(self.keys, len(start_batches))
        )
        if not self.wide_rows or len(start_batches) > MAX_OPEN_FILES:
            bucketed = bucketed.hint("rebalance", BUCKET_COLUMN)
        with unsorted_writes(df.sparkSession):
            bucketed.write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(folder)
        sizes = files.get_partition_sizes(self.spark, folder, BUCKET_COLUMN)
        segments = [
            {
                "bucket": int(bucket),
                "since": start_batches[int(bucket)],
                "n_bytes": size,
            }
            for bucket, size in sizes.items()
        ]
        files.write_json(
            self.spark,
            f"{folder}/{_COMMIT_MARKER}",
            {"n_buckets": len(start_batches), "parts": segments},
        )
        self._written.add(folder)

    def _rows(self, segments: Sequence[_BucketSegment]) -> DataFrame:
        paths = [f"{seg.folder}/{BUCKET_COLUMN}={seg.bucket}" for seg in segments]
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .withColumn("_batch", F.lit(segments[0].batch))
        )

    def _merged(
        self, segments: Iterable[_BucketSegment], only: DataFrame | None = None
    ) -> DataFrame:
        segments_by_folder = [
            list(group)
            for _, group in groupby(sorted(segments), lambda seg: seg.folder)
        ]
        if not segments_by_folder:
            return create_small_table(self.spark, [], self.schema)
        versions = union_all(map(self._rows, segments_by_folder))
        if only is not None:
            versions = versions.join(
                only.select(*self.keys).distinct(), list(self.keys), "left_semi"
            )
        if len(segments_by_folder) > 1 and self.merge:
            versions = versions.groupBy(*self.keys).agg(*self.merge)
        elif len(segments_by_folder) > 1:
            version_rank = F.rank().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
            )
            versions = versions.withColumn("_age", version_rank).filter("_age = 1")
        return versions.select(*self.schema.names)

    def _snapshot(
        self,
        batch_id: int,
        segments: Iterable[_BucketSegment],
        start_batches: Sequence[int],
    ) -> None:
        if not self.keep_history:
            for folder in self._written.intersection(self.superseded()):
                files.remove_owned_dir(self.spark, folder)
                self._written.remove(folder)
        self._commit(_SNAPSHOTS, batch_id, self._merged(segments), start_batches)

    def _compact(self, batch_id: int) -> None:
        n_buckets, active_segments = self._live()
        segments_by_bucket = defaultdict(list)
        for seg in active_segments:
            segments_by_bucket[seg.bucket].append(seg)
        to_compact = {
            bucket: _select_segments_to_compact(segments)
            for bucket, segments in segments_by_bucket.items()
            if len(segments) > self.snapshot_every
        }
        target_buckets = min(
            sum(seg.n_bytes for seg in active_segments) // self.bucket_bytes,
            MAX_BUCKETS,
        )
        if target_buckets >= 2 * n_buckets and (to_compact or not self.wide_rows):
            self._snapshot(batch_id, active_segments, [0] * target_buckets)
        elif to_compact:
            start_batches = [
                to_compact[bucket][0].since if bucket in to_compact else batch_id
                for bucket in range(n_buckets)
            ]
            self._snapshot(
                batch_id,
                [seg for segments in to_compact.values() for seg in segments],
                start_batches,
            )

    def superseded(self) -> list[str]:
        """Return the directories no longer needed to read the latest state. The latest commit is always excluded."""
        active_folders = {seg.folder for seg in self._live()[1]}
        return [
            commit.folder
            for commit in self._commits()[:-1]
            if commit.folder not in active_folders
        ]

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed. Batches are committed in ascending order."""
        return any(commit.batch >= batch_id for commit in self._commits())

    def upsert(self, batch_id: int, df: DataFrame) -> bool:
        """Upsert a batch idempotently. Return True if it was applied, or False if it was already committed."""
        if self.has(batch_id):
            return False
        n_buckets, _ = self._live()
        self._commit(_CHANGES, batch_id, df, [batch_id] * n_buckets)
        self._compact(batch_id)
        return True

    def batch_rows(self, batch_id: int) -> DataFrame:
        """Return the rows written by a single batch."""
        commit = self._read_commit(_CHANGES, batch_id)
        return self._merged(commit.parts if commit else [])

    def read(self, up_to: float = math.inf, only: DataFrame | None = None) -> DataFrame:
        """Read the table as of batch ``up_to`` (default: latest). If ``only`` is given, merge only its keys."""
        n_buckets, active_segments = self._live(up_to)
        if only is not None:
            bucket_ids = set(collect_bucket_ids(only, self.keys, n_buckets))
            active_segments = [
                seg for seg in active_segments if seg.bucket in bucket_ids
            ]
        return self._merged(active_segments, only)
