"""Train many models as Spark jobs. Each Spark task holds at most one bounded-size block of rows at a time.

Rows stay in their blocks. Each tree level runs as one job shared by all models, in which every partition sums the
histograms of its blocks. Histogram size depends on the trees, not on the row count. Small histograms are aggregated on
the driver, so that a level is a single stage. Otherwise Spark aggregates them by model and feature shard, and only the
best splits are collected.

A small prediction task fits in a single block. Its histograms need no aggregation and are far larger than the rows, so
a job per level would only add latency. These tasks are model-parallel instead of data-parallel: the block is replicated
to one Spark task per batch of models, and each trains independently. Both strategies produce bit-identical trees.
A few such batches leave most cores idle, so large tasks train concurrently on the idle cores, then on all cores.
"""

import gc
import math
import pickle
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, chain, groupby, pairwise
from threading import Event
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from staycast.session import run_concurrently
from staycast.sources import files
from staycast.sources.scratch import (
    get_checkpoint_dir,
    create_small_table,
    stage_table,
    temporary_results,
)
from staycast.trees.binning import ORDER_OF_GROWTH, TaskShape, binned, find_bins
from staycast.trees.blocks import Block, Descent, Layout, bytes_per_row
from staycast.trees.cells import PackedVectors, PlainVectors, native
from staycast.trees.chains import Chains, compact_layout
from staycast.trees.forest import NODES, Forest
from staycast.trees.settings import Fit
from staycast.trees.splits import Batch, Saplings, Splits
from staycast.trees.storage import from_bytes, to_bytes

MAX_BLOCK_BYTES = 128 * 2**20

# Models are batched together up to about this many (model, row) or (node, bin) pairs.
_ROWS_PER_BATCH = 2**15
_BINS_PER_BATCH = 2**23
# To keep all cores busy, blocks may be as small as this fraction of the size limit.
_MIN_FILL_RATIO = 1 / 16
# Every job streams the cached blocks to Python. Blocks of this size transfer several times faster than large ones.
_STREAMED_BYTES = 8 * 2**20
# A Spark task processes several blocks in sequence, since task startup costs more than one level on a small block.
_FULL_BLOCKS_PER_PARTITION = 8
# Aggregate on the driver if the widest level's histograms, across all partitions, fit within this size.
_MAX_COLLECTED_BYTES = 128 * 2**20
# A Spark task accumulates the histograms of its blocks and flushes them once they exceed this size.
_MAX_CACHED_BYTES = 32 * 2**20
_GRADIENT_BYTES = 16
_BLOCKS_PER_SHARD = 8
_TREES_PER_CHECKPOINT = 20
# Blocks reach the executor already serialized. The default level would compress them and decompress them for every job.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_GC_FREEZE_THRESHOLD = 50_000

_FITTED_NODES_SCHEMA = NODES.insert(0, pa.field("fit", pa.int64()))
_CURVES_SCHEMA = pa.schema(
    {"fit": pa.int64(), "tree": pa.int32(), "auroc": pa.float64()}
)

# Keyed by batch ID: the latest trees, or just the tree number and per-level splits needed to rebuild them.
TreesByBatch = Mapping[int, Saplings]
SplitHistories = Mapping[int, tuple[int, list[tuple]]]
# A batch's margins within a block and, once the first tree is built, the gradients for its next trees.
BatchState = tuple[np.ndarray, np.ndarray | None]
# A serialized block and the state of each batch of its prediction task.
CachedPartition = tuple[list[bytes], dict[int, BatchState]]


class _TrainingRows(Protocol):
    """Training rows and current margins for a set of model batches, identified by batch ID."""

    def best_splits(self, active_trees: TreesByBatch) -> dict[int, Splits]:
        """Return the best split for every open node."""

    def add_trees(self, grown: TreesByBatch) -> None:
        """Update the margins with the finished trees."""

    def held_out_aurocs(self, grown: TreesByBatch) -> dict[int, float]:
        """Return the held-out AUROC of each model updated in this round, keyed by fit ID."""


ReportCallback = Callable[[_TrainingRows, TreesByBatch], Iterable[pa.RecordBatch]]


def _boost(
    rows: _TrainingRows, batches: Mapping[int, Batch], report: ReportCallback
) -> Iterator[pa.RecordBatch]:
    """Train all batches in lockstep, yielding the output of ``report`` after each boosting round."""
    for tree_number in range(1, max(batch.n_trees for batch in batches.values()) + 1):
        round_trees = {
            batch_id: Saplings(batch, tree_number)
            for batch_id, batch in batches.items()
            if tree_number <= batch.n_trees
        }
        while active_trees := {
            batch_id: trees
            for batch_id, trees in round_trees.items()
            if len(trees.open)
        }:
            for batch_id, splits in rows.best_splits(active_trees).items():
                round_trees[batch_id].grow(splits)
        rows.add_trees(round_trees)
        yield from report(rows, round_trees)


def _report_nodes(_: _TrainingRows, grown: TreesByBatch) -> Iterable[pa.RecordBatch]:
    return (trees.table() for trees in grown.values())


def _report_aurocs(
    rows: _TrainingRows, grown: TreesByBatch
) -> Iterable[pa.RecordBatch]:
    aurocs = rows.held_out_aurocs(grown)
    tree_number = next(iter(grown.values())).tree
    return [
        pa.record_batch(
            [list(aurocs), [tree_number] * len(aurocs), list(aurocs.values())],
            _CURVES_SCHEMA,
        )
    ]


def _compute_auroc(negatives: np.ndarray, positives: np.ndarray) -> float:
    """Return the AUROC, counting ties as half, or NaN if either class is empty."""
    negatives = np.sort(negatives)
    positives = np.sort(positives)
    twice_u_statistic = (
        negatives.searchsorted(positives, "left").sum()
        + negatives.searchsorted(positives, "right").sum()
    )
    return int(twice_u_statistic) / (2 * len(negatives) * len(positives) or math.nan)


def _iter_held_out_margins(
    block: Block, margins: np.ndarray, batch: Batch
) -> Iterator[tuple[int, tuple]]:
    for fit_id, fold, fit_margins in zip(
        batch.ids.tolist(), batch.held_out.tolist(), margins
    ):
        yield fit_id, block.of_fold(fit_margins, fold)


def _freeze_imports_for_gc() -> None:
    """Exclude imports from GC. Workers collect after each task, and scanning imports can take longer than a tree level."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


class _BlockProcessor:
    """Executor-side operations on blocks and histograms. Broadcast once, so each job ships only the splits so far.

    Histograms are keyed by a single integer encoding the batch and shard, and hold one array per tree level.
    """

    def __init__(
        self, batches: Mapping[int, Batch], shards: Mapping[str, list[np.ndarray]]
    ):
        self._batches = batches
        self._stride = max(map(len, shards.values()))
        self._shards = {
            batch_id: shards[batch.task] for batch_id, batch in batches.items()
        }

    def _descents(
        self, histories: SplitHistories, blocks: Iterable[CachedPartition]
    ) -> Iterator[tuple[list[bytes], Iterator[tuple]]]:
        """Yield each serialized block with its (batch ID, traversal) pairs. Trees are rebuilt once for all blocks."""
        _freeze_imports_for_gc()
        rebuild_trees = cache(
            lambda batch_id: Saplings(self._batches[batch_id], *histories[batch_id])
        )

        def iter_traversals(
            block: Block, batch_states: Mapping[int, BatchState]
        ) -> Iterator[tuple[int, Descent]]:
            for batch_id in batch_states.keys() & histories.keys():
                margins, gradients = batch_states[batch_id]
                yield batch_id, Descent(
                    block, margins, rebuild_trees(batch_id), gradients
                )

        return (
            (serialized, iter_traversals(from_bytes(serialized), batch_states))
            for serialized, batch_states in blocks
        )

    def _sums(
        self, histories: SplitHistories, blocks: Iterable[CachedPartition]
    ) -> Iterator[tuple[int, np.ndarray]]:
        sums = {}
        for batch_id, traversal in chain.from_iterable(
            traversals for _, traversals in self._descents(histories, blocks)
        ):
            sums[batch_id] = sums.get(batch_id, 0) + traversal.histograms()
            if (
                sum(histograms.nbytes for histograms in sums.values())
                > _MAX_CACHED_BYTES
            ):
                yield from sums.items()
                sums = {}
        yield from sums.items()

    def filled_sums(
        self, histories: SplitHistories, blocks: Iterable[CachedPartition]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield sparse partial histograms as (batch ID, indices of non-empty bins, sums at those indices)."""
        for batch_id, histograms in self._sums(histories, blocks):
            indices = np.flatnonzero(histograms.imag > 0)
            yield batch_id, indices.astype(
                np.min_scalar_type(histograms.size)
            ), histograms.take(indices)

    def partial_sums(
        self, histories: SplitHistories, blocks: Iterable[CachedPartition]
    ) -> Iterator[tuple[int, dict]]:
        for batch_id, histograms in self._sums(histories, blocks):
            _, levels = histories[batch_id]
            for shard, bins in enumerate(self._shards[batch_id]):
                yield batch_id * self._stride + shard, {
                    len(levels): histograms.take(bins, axis=1)
                }

    def search(
        self, histories: SplitHistories, key: int, level_sums: Mapping[int, np.ndarray]
    ) -> Iterator[tuple]:
        (batch_id, shard), histograms = divmod(key, self._stride), None
        if batch_id in histories:
            trees = Saplings(self._batches[batch_id], *histories[batch_id])
            for level, sums in sorted(level_sums.items()):
                histograms = trees.completed(level, sums, histograms)
            yield batch_id, shard, tuple(
                trees.best_splits(histograms, self._shards[batch_id][shard])
            )

    def advance(
        self, histories: SplitHistories, blocks: Iterable[CachedPartition]
    ) -> Iterator[CachedPartition]:
        """Update the margins with the finished trees and sample the gradients shared by all levels of the next trees."""
        get_next_trees = cache(
            lambda batch_id: Saplings(
                self._batches[batch_id], histories[batch_id][0] + 1
            )
        )
        for serialized, traversals in self._descents(histories, blocks):
            if batch_states := {
                batch_id: traversal.handed_on(get_next_trees(batch_id))
                for batch_id, traversal in traversals
            }:
                yield serialized, batch_states

    def margins_by_fit(
        self, serialized: list[bytes], batch_states: Mapping[int, BatchState]
    ) -> Iterator[tuple[int, tuple]]:
        block = from_bytes(serialized)
        for batch_id, (margins, _) in batch_states.items():
            yield from _iter_held_out_margins(block, margins, self._batches[batch_id])


class _PickleByValue:
    """Unpickles as the wrapped value. A plain broadcast pickles classes by reference, and executors may lack them."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _get_split_histories(trees_by_batch: TreesByBatch) -> SplitHistories:
    return {
        batch_id: (trees.tree, list(trees.levels))
        for batch_id, trees in trees_by_batch.items()
    }


class _PartitionedRows:
    """Training rows distributed across the cluster as (block, batch states) pairs.

    RDDs are used because each level reuses the shuffle output of earlier levels for histogram subtraction, and because
    thousands of jobs read the same arrays. Periodic checkpoints limit recomputation after an executor is lost.
    The partition count excludes ``reserved_cores`` used by other work, or every level would need a second wave of tasks.
    Once ``cores_released`` is set, the blocks are rebalanced across all cores at the next checkpoint.
    """

    def __init__(
        self,
        rows: DataFrame,
        shapes: Mapping[str, TaskShape],
        batches: Mapping[int, Batch],
        max_block_bytes: int,
        reserved_cores: int,
        cores_released: Event,
    ):
        self._spark = rows.sparkSession
        self._taken = reserved_cores
        self._released = cores_released
        get_checkpoint_dir(self._spark)
        self._shards = {}
        task_rdds = []
        self._full_blocks = 0
        for task in sorted({batch.task for batch in batches.values()}):
            model_counts = {
                batch_id: len(batch.ids)
                for batch_id, batch in batches.items()
                if batch.task == task
            }
            task_rdds.append(
                _blocks(
                    rows.where(F.col("task") == task).drop("task"),
                    shapes[task],
                    model_counts,
                    max_block_bytes,
                    reserved_cores,
                )
            )
            self._shards[task] = shapes[task].bins.shards(
                math.ceil(task_rdds[-1].getNumPartitions() / _BLOCKS_PER_SHARD)
            )
            self._full_blocks += (
                _estimate_max_bytes(shapes[task], model_counts) / max_block_bytes
            )
        self._work = self._spark.sparkContext.broadcast(
            _PickleByValue(_BlockProcessor(batches, self._shards))
        )
        self._blocks = _distribute_blocks(
            task_rdds, self._full_blocks, reserved_cores
        ).persist(_STORAGE_LEVEL)
        self._blocks.checkpoint()
        self._widest_level = sum(map(_estimate_max_level_bytes, batches.values()))
        self._outdated: RDD | None = None
        self._checkpoint: str | None = None
        self._levels: RDD | None = None
        self._above: dict[int, np.ndarray] = {}

    def best_splits(self, active_trees: TreesByBatch) -> dict[int, Splits]:
        aggregate_on_driver = (
            self._blocks.getNumPartitions() * self._widest_level <= _MAX_COLLECTED_BYTES
        )
        return (
            self._from_collected_sums(active_trees)
            if aggregate_on_driver
            else self._from_shuffled_sums(active_trees)
        )

    def _from_collected_sums(self, active_trees: TreesByBatch) -> dict[int, Splits]:
        processor = self._work
        histories = _get_split_histories(active_trees)
        splits = {}
        sums = {
            batch_id: trees.blank_histograms()[0]
            for batch_id, trees in active_trees.items()
        }
        partial_sums = self._blocks.mapPartitions(
            lambda blocks: processor.value.filled_sums(histories, blocks)
        )
        for batch_id, indices, values in self._run(partial_sums):
            np.add.at(sums[batch_id].ravel(), indices, native(values))
        for batch_id, trees in active_trees.items():
            self._above[batch_id] = trees.completed(
                trees.depth, sums[batch_id], self._above.get(batch_id)
            )
            splits[batch_id] = trees.best_splits(
                self._above[batch_id], np.arange(len(trees.batch.bins))
            )
        return splits

    def _from_shuffled_sums(self, active_trees: TreesByBatch) -> dict[int, Splits]:
        processor = self._work
        histories = _get_split_histories(active_trees)
        partial_sums = self._blocks.mapPartitions(
            lambda blocks: processor.value.partial_sums(histories, blocks)
        )
        if self._levels is None:
            n_keys = sum(
                len(self._shards[trees.batch.task]) for trees in active_trees.values()
            )
            self._levels = partial_sums.partitionBy(
                min(n_keys, partial_sums.getNumPartitions())
            )
        else:
            self._levels = self._levels.union(
                partial_sums.partitionBy(self._levels.getNumPartitions())
            )
        sums = self._levels.reduceByKey(
            _merge_level_sums, self._levels.getNumPartitions()
        )
        candidates = self._run(
            sums.flatMap(lambda item: processor.value.search(histories, *item))
        )
        by_batch = groupby(
            sorted(candidates, key=lambda candidate: candidate[:2]),
            key=lambda candidate: candidate[0],
        )
        return {
            batch_id: Splits.best_of([splits for _, _, splits in group])
            for batch_id, group in by_batch
        }

    def add_trees(self, grown: TreesByBatch) -> None:
        processor = self._work
        histories = _get_split_histories(grown)
        if self._levels is not None:
            self._levels.cleanShuffleDependencies()
        self._levels, self._outdated = None, self._blocks
        should_checkpoint = next(iter(grown.values())).tree % _TREES_PER_CHECKPOINT == 0
        if should_checkpoint and self._taken and self._released.is_set():
            self._blocks, self._taken = (
                _rebalance_blocks(self._blocks, self._full_blocks),
                0,
            )
        self._blocks = self._blocks.mapPartitions(
            lambda blocks: processor.value.advance(histories, blocks)
        ).persist(_STORAGE_LEVEL)
        if should_checkpoint:
            self._blocks.checkpoint()

    def held_out_aurocs(self, grown: TreesByBatch) -> dict[int, float]:
        processor = self._work
        n_fits = sum(trees.n_models for trees in grown.values())
        margins = self._blocks.flatMap(
            lambda cached_block: processor.value.margins_by_fit(*cached_block)
        )
        folds = margins.groupByKey(min(n_fits, self._blocks.getNumPartitions()))
        aurocs = dict(
            self._run(
                folds.mapValues(
                    lambda parts: _compute_auroc(*map(np.concatenate, zip(*parts)))
                )
            )
        )
        folds.cleanShuffleDependencies()
        return aurocs

    def _run(self, results: RDD) -> list:
        """Collect a few values per model. This materializes the latest margins, so the previous ones can be released."""
        collected = results.collect()
        if self._outdated is not None:
            self._outdated.unpersist()
            self._outdated = None
        if (latest_checkpoint := self._blocks.getCheckpointFile()) not in (
            None,
            self._checkpoint,
        ):
            self._remove_checkpoint()
            self._checkpoint = latest_checkpoint
        return collected

    def _remove_checkpoint(self) -> None:
        if self._checkpoint:
            files.remove_owned_dir(self._spark, self._checkpoint)

    def __enter__(self) -> "_PartitionedRows":
        return self

    def __exit__(self, *_) -> None:
        for blocks in filter(None, [self._blocks, self._outdated]):
            blocks.unpersist()
        self._work.unpersist()
        self._remove_checkpoint()


def _merge_level_sums(
    sums: dict[int, np.ndarray], more: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return sums | {
        level: histograms + sums[level] if level in sums else histograms
        for level, histograms in more.items()
    }


def _estimate_max_level_bytes(batch: Batch) -> int:
    """Return the maximum size in bytes of one level's aggregated histograms. Only one sibling per pair is aggregated."""
    return (
        sum(2 ** max(depth - 2, 0) for depth in batch.settings["max_depth"].tolist())
        * len(batch.bins)
        * 16
    )


def _estimate_max_bytes(shape: TaskShape, model_counts: Mapping[int, int]) -> float:
    n_models = sum(model_counts.values())
    row_bytes = max(
        bytes_per_row(shape, n_models, layout) for layout in (Chains, PackedVectors)
    )
    return shape.n_rows * (row_bytes + _GRADIENT_BYTES * n_models)


def _compute_num_partitions(cores: int, full_blocks: float, n_blocks: int) -> int:
    return min(
        cores * math.ceil(full_blocks / _FULL_BLOCKS_PER_PARTITION / cores), n_blocks
    )


def _distribute_blocks(
    task_rdds: Sequence[RDD], full_blocks: float, reserved_cores: int
) -> RDD:
    """Serialize the blocks and assign them round-robin to the fewest partitions that load the free cores evenly."""

    def serialize_with_index(blocks: RDD, offset: int) -> RDD:
        return blocks.mapPartitionsWithIndex(
            lambda index, partition: (
                (offset + index, (to_bytes(block), states))
                for block, states in partition
            )
        )

    sc = task_rdds[0].context
    *offsets, n_blocks = accumulate(
        (rdd.getNumPartitions() for rdd in task_rdds), initial=0
    )
    n_partitions = _compute_num_partitions(
        max(sc.defaultParallelism - reserved_cores, 1), full_blocks, n_blocks
    )
    return (
        sc.union(list(map(serialize_with_index, task_rdds, offsets)))
        .partitionBy(n_partitions, int)
        .values()
    )


def _rebalance_blocks(blocks: RDD, full_blocks: float) -> RDD:
    """Spread cached blocks round-robin over all cores in size order. Key by content, as a retry may reorder a partition."""

    def compute_fingerprint(cached_block: CachedPartition) -> tuple[int, ...]:
        return sum(map(len, cached_block[0])), *map(zlib.crc32, cached_block[0])

    fingerprints = sorted(blocks.map(compute_fingerprint).collect())
    n_partitions = _compute_num_partitions(
        blocks.context.defaultParallelism, full_blocks, len(fingerprints)
    )
    if n_partitions == blocks.getNumPartitions():
        return blocks
    return (
        blocks.keyBy(
            lambda cached_block: bisect_left(
                fingerprints, compute_fingerprint(cached_block)
            )
        )
        .partitionBy(n_partitions, int)
        .values()
    )


def _blocks(
    rows: DataFrame,
    shape: TaskShape,
    model_counts: Mapping[int, int],
    max_bytes: int,
    reserved_cores: int = 0,
) -> RDD:
    """Split a task's rows into similar-sized partitions of a few blocks, with zero margins per batch in ``model_counts``.

    Rows are range-partitioned, so a stay's rows are contiguous and form chains, and a very long stay spans several blocks.
    """
    bins = shape.bins
    full_blocks = _estimate_max_bytes(shape, model_counts) / max_bytes
    cores = max(rows.sparkSession.sparkContext.defaultParallelism - reserved_cores, 1)
    n_blocks = min(
        cores * math.ceil(full_blocks / cores), math.ceil(full_blocks / _MIN_FILL_RATIO)
    )

    # Pass whole Arrow batches to the RDD to avoid a Python call per row.
    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "stream": [
                        batch.schema.serialize().to_pybytes()
                        + batch.serialize().to_pybytes()
                    ]
                }
            )

    def init_block(table: pa.Table) -> tuple[Block, dict[int, BatchState]]:
        block = Block.of(table, bins, compact_layout)
        return block, {
            batch_id: (np.zeros((n, block.n_vectors)), None)
            for batch_id, n in model_counts.items()
        }

    def build_blocks(
        streams: Iterable[tuple],
    ) -> Iterator[tuple[Block, dict[int, BatchState]]]:
        if tables := [pa.ipc.open_stream(stream).read_all() for (stream,) in streams]:
            table = pa.concat_tables(tables).sort_by(
                [(name, "ascending") for name in ORDER_OF_GROWTH]
            )
            # Build a block to measure the actual size, since chains use only a fraction of their upper bound.
            step = math.ceil(
                len(table)
                / math.ceil(len(cloudpickle.dumps(init_block(table))) / _STREAMED_BYTES)
            )
            yield from (
                init_block(table[start : start + step])
                for start in range(0, len(table), step)
            )

    partitioned_df = rows.repartitionByRange(n_blocks, *ORDER_OF_GROWTH, "key")
    return partitioned_df.mapInArrow(
        serialize_batches, "stream binary"
    ).rdd.mapPartitions(build_blocks)


class _SingleBlockRows:
    """Training rows of a single-block prediction task, held with one model batch inside a single Spark task."""

    def __init__(self, block: Block, batch: Batch):
        self._block = block
        self._batch = batch
        self._every_bin = np.arange(len(batch.bins))
        self._margins = np.zeros((len(batch.ids), block.n_vectors))
        self._descent = self._histograms = None
        # Models share a batch only when there are few rows, and then an inverted index of the bins is not worth building.
        if len(batch.ids) == 1:
            block.vectors.invert()

    def best_splits(self, active_trees: TreesByBatch) -> dict[int, Splits]:
        [(batch_id, trees)] = active_trees.items()
        if not trees.depth:
            self._descent = Descent(self._block, self._margins, trees)
        self._histograms = trees.completed(
            trees.depth, self._descent.histograms(), self._histograms
        )
        return {batch_id: trees.best_splits(self._histograms, self._every_bin)}

    def add_trees(self, _: TreesByBatch) -> None:
        self._margins = self._descent.margins()

    def held_out_aurocs(self, _: TreesByBatch) -> dict[int, float]:
        return {
            fit_id: _compute_auroc(*margins)
            for fit_id, margins in _iter_held_out_margins(
                self._block, self._margins, self._batch
            )
        }


def _boost_small_tasks(
    rows: DataFrame,
    batches: Sequence[Batch],
    plain_layout_tasks: set[str],
    report: ReportCallback,
    schema: pa.Schema,
) -> pa.Table:
    """Train each batch in its own Spark task on a copy of the binned rows. Batches start in the given order.

    The blocks of ``plain_layout_tasks`` have room for ``PlainVectors``, the fastest layout for routing rows.
    """

    def train_batch(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        batch = batches[key[0].as_py()]
        block = Block.of(
            table,
            batch.bins,
            PlainVectors if batch.task in plain_layout_tasks else compact_layout,
        )
        results = _boost(_SingleBlockRows(block, batch), {0: batch}, report)
        return pa.Table.from_batches(results, schema).combine_chunks()

    batch_lookup = [
        {"task": batch.task, "batch": batch_id}
        for batch_id, batch in enumerate(batches)
    ]
    replicated_df = rows.join(
        F.broadcast(
            create_small_table(
                rows.sparkSession, batch_lookup, "task string, batch int"
            )
        ),
        "task",
    )
    partitioned_df = replicated_df.drop("task").repartitionById(
        len(batches), F.col("batch")
    )
    return (
        partitioned_df.groupBy("batch")
        .applyInArrow(train_batch, from_arrow_schema(schema))
        .toArrow()
    )


def _batches(
    fits: Sequence[Fit], shapes: Mapping[str, TaskShape], width: int
) -> list[Batch]:
    """Batch fits by task and similar tree depth. Return the batches in descending order of estimated cost."""
    groups = []
    for task, shape in shapes.items():
        pending_ids = [fit_id for fit_id, fit in enumerate(fits) if fit.task == task]
        pending_ids.sort(
            key=lambda fit_id: (
                -fits[fit_id].params.max_depth,
                -fits[fit_id].params.trees,
            )
        )
        while pending_ids:
            max_nodes = min(2 ** fits[pending_ids[0]].params.max_depth, shape.n_rows)
            batch_size = 1 + min(
                _ROWS_PER_BATCH // shape.n_rows,
                _BINS_PER_BATCH // (max_nodes * len(shape.bins)),
            )
            groups.append(
                sorted(
                    pending_ids[:batch_size],
                    key=lambda fit_id: -fits[fit_id].params.trees,
                )
            )
            pending_ids = pending_ids[batch_size:]

    def estimate_cost(ids: list[int]) -> int:
        return sum(
            fits[n].params.trees
            * fits[n].params.max_depth
            * shapes[fits[n].task].n_cells
            for n in ids
        )

    sorted_groups = sorted(groups, key=estimate_cost, reverse=True)
    return [
        Batch(ids, [fits[n] for n in ids], shapes[fits[ids[0]].task], width)
        for ids in sorted_groups
    ]


@dataclass(frozen=True)
class BinnedRows:
    """Training rows for a set of prediction tasks, binned once and reused across fits.

    Each Spark task needs about three times ``max_block_bytes`` of memory. The setting does not affect the models.
    """

    rows: DataFrame
    shapes: Mapping[str, TaskShape]
    width: int
    max_block_bytes: int = MAX_BLOCK_BYTES

    @classmethod
    def of(cls, vectors: DataFrame, width: int) -> "BinnedRows":
        """Bin rows with ``task``, ``prediction_id``, ``label``, an optional ``fold``, and ``features`` of size ``width``."""
        with temporary_results(vectors.sparkSession):
            shapes = find_bins(vectors)
        return cls(
            stage_table(binned(vectors, shapes), partition_by=["task"]), shapes, width
        )

    def forests(self, fits: Sequence[Fit]) -> list[Forest]:
        """Train the models together and return one forest per fit."""
        return [
            Forest(nodes)
            for nodes in self._run(fits, _report_nodes, _FITTED_NODES_SCHEMA)
        ]

    def held_out_curves(self, fits: Sequence[Fit]) -> list[np.ndarray]:
        """Train the models together and return only each model's exact held-out AUROC after each tree.

        A fold's margins (eight bytes per row) are ranked in a single Spark task, so the rows must be a bounded sample.
        """
        return [
            curve["auroc"].to_numpy()
            for curve in self._run(fits, _report_aurocs, _CURVES_SCHEMA)
        ]

    def _fitting_one_block(self, layout: type[Layout]) -> set[str]:
        sizes = {
            task: shape.n_rows * bytes_per_row(shape, 1, layout)
            for task, shape in self.shapes.items()
        }
        return {task for task, size in sizes.items() if size <= self.max_block_bytes}

    def _run(
        self, fits: Sequence[Fit], report: ReportCallback, schema: pa.Schema
    ) -> list[pa.Table]:
        """Train the models and return one table of ``report`` output per fit, sorted by tree."""
        if missing_tasks := {fit.task for fit in fits} - set(self.shapes):
            raise ValueError(f"no rows to fit for {sorted(missing_tasks)}")
        spark = self.rows.sparkSession
        batches = _batches(fits, self.shapes, self.width)
        single_block_tasks = self._fitting_one_block(PackedVectors)
        plain_layout_tasks = self._fitting_one_block(PlainVectors)
        small_batches = [batch for batch in batches if batch.task in single_block_tasks]
        large_batches = dict(
            enumerate(
                batch for batch in batches if batch.task not in single_block_tasks
            )
        )
        reserved_cores = (
            len(small_batches)
            if 2 * len(small_batches) <= spark.sparkContext.defaultParallelism
            else 0
        )
        cores_released = Event()

        def train_model_parallel() -> pa.Table:
            results = _boost_small_tasks(
                self.rows, small_batches, plain_layout_tasks, report, schema
            )
            cores_released.set()
            return results

        def train_data_parallel() -> pa.Table:
            with _PartitionedRows(
                self.rows,
                self.shapes,
                large_batches,
                self.max_block_bytes,
                reserved_cores,
                cores_released,
            ) as rows:
                return pa.Table.from_batches(
                    _boost(rows, large_batches, report), schema
                )

        strategies = [
            (small_batches, train_model_parallel),
            (large_batches, train_data_parallel),
        ]
        results = [
            schema.empty_table(),
            *run_concurrently(
                spark,
                [train for group, train in strategies if group],
                2 if reserved_cores else 1,
            ),
        ]
        table = pa.concat_tables(results).sort_by(
            [("fit", "ascending"), ("tree", "ascending")]
        )
        return [
            table[start:end]
            for start, end in pairwise(
                np.searchsorted(table["fit"], np.arange(len(fits) + 1))
            )
        ]


def fit_forests(vectors: DataFrame, fits: Sequence[Fit], width: int) -> list[Forest]:
    """Fit each model on all rows of its task, then clean up intermediate results."""
    with temporary_results(vectors.sparkSession):
        return BinnedRows.of(
            vectors.where(F.col("task").isin([fit.task for fit in fits])), width
        ).forests(fits)
