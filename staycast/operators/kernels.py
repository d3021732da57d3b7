"""Kernels that process Arrow batches inside Spark tasks, after Spark has partitioned and sorted the rows.

They process an entire feature matrix row at once. Window functions would work cell by cell, requiring several more
shuffles of far more rows. This module is pickled by value and sent to the executors with each task, so it imports
nothing else from the library.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A batch is split in half if its output would exceed this many cells.
MAX_CELLS_PER_BATCH = 2_000_000


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _dense_rank(values: pa.Array) -> np.ndarray:
    """Return the 1-based dense rank of each value, or 0 for nulls."""
    encoded = values.dictionary_encode()
    return (
        pc.rank(encoded.dictionary)
        .take(encoded.indices)
        .fill_null(0)
        .to_numpy()
        .astype(np.int64)
    )


def _offsets(parent_indices: np.ndarray, n_rows: int) -> pa.Array:
    """Compute Arrow list offsets for elements sorted by parent row index."""
    return pa.array(
        np.concatenate([[0], np.cumsum(np.bincount(parent_indices, minlength=n_rows))]),
        pa.int32(),
    )


def _sweep_batch(
    batch: pa.RecordBatch, max_cells: int
) -> tuple[pa.RecordBatch, pa.RecordBatch] | None:
    """Return the query results and the last timeline's totals, or None if the output would have too many cells."""
    timeline_changed = pc.not_equal(batch["timeline"][1:], batch["timeline"][:-1])
    timeline_ids = np.cumsum(
        np.concatenate([[0], timeline_changed.to_numpy(zero_copy_only=False)])
    )
    is_query = batch["feature"].is_null().to_numpy(zero_copy_only=False)
    queries = np.flatnonzero(is_query)
    events = np.flatnonzero(~is_query)
    feature_ids = _dense_rank(batch["feature"])
    task_ids = _dense_rank(batch["task"])

    # Sort events into one time-ordered series per timeline, feature and task, then compute running totals per series.
    series_ids = (
        timeline_ids[events] * (feature_ids.max() + 1) + feature_ids[events]
    ) * (task_ids.max() + 1) + task_ids[events]
    series_order = np.argsort(series_ids, kind="stable")
    events = events[series_order]
    is_series_start = _run_start_mask(series_ids[series_order])
    is_series_end = np.roll(is_series_start, -1)
    weights = batch["n"].take(events).to_numpy()
    totals = np.cumsum(weights)
    totals -= (totals - weights)[is_series_start][np.cumsum(is_series_start) - 1]

    # An event's running total applies to every query until the next event in its series, or the end of its timeline.
    first_query = np.cumsum(is_query)[events]
    timeline_end = np.cumsum(
        np.bincount(timeline_ids[queries], minlength=timeline_ids[-1] + 1)
    )[timeline_ids[events]]
    fanout = (
        np.where(is_series_end, timeline_end, np.roll(first_query, -1)) - first_query
    )
    if fanout.sum() > max_cells and len(queries) > 1:
        return None
    source_idx = np.repeat(np.arange(len(events)), fanout)
    query_idx = (
        np.arange(len(source_idx))
        + (first_query - (np.cumsum(fanout) - fanout))[source_idx]
    )
    query_order = np.argsort(
        query_idx.astype(np.min_scalar_type(len(queries))), kind="stable"
    )
    source_idx = source_idx[query_order]
    query_idx = query_idx[query_order]
    event_idx = events[source_idx]
    values = totals[source_idx]

    if task_ids[events].any():
        # Drop task-specific counts for other tasks' queries, then sum the remaining counts per query and feature.
        matches_task = (task_ids[event_idx] == 0) | (
            task_ids[event_idx] == task_ids[queries][query_idx]
        )
        event_idx = event_idx[matches_task]
        query_idx = query_idx[matches_task]
        values = values[matches_task]
        cell_starts = np.flatnonzero(
            _run_start_mask(query_idx) | _run_start_mask(feature_ids[event_idx])
        )
        event_idx = event_idx[cell_starts]
        query_idx = query_idx[cell_starts]
        values = np.add.reduceat(values, cell_starts)

    counts = pa.MapArray.from_arrays(
        _offsets(query_idx, len(queries)),
        batch["feature"].take(event_idx),
        pa.array(values),
    )
    results = (
        batch.drop_columns(["timeline", "feature", "n"])
        .take(queries)
        .append_column("counts", counts)
    )
    state_mask = is_series_end & (timeline_ids[events] == timeline_ids[-1])
    state = batch.take(events[state_mask])
    weight_col_idx = state.schema.get_field_index("n")
    return results, state.set_column(
        weight_col_idx, state.schema.field(weight_col_idx), pa.array(totals[state_mask])
    )


def sweep(
    batches: Iterable[pa.RecordBatch], max_cells: int = MAX_CELLS_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Yield each query row with the ``counts`` of preceding events on its timeline, as a map sorted by feature.

    Input must be sorted by ``timeline`` and time. Event rows have a ``feature``, a weight ``n`` (1 if the column is
    absent), and a ``task`` if they apply to that task only. Query rows have a null feature; their other columns pass
    through. The only state kept between batches is one total per feature, so a timeline of any length fits in memory.
    """
    state: list[pa.RecordBatch] = []
    for batch in batches:
        if "n" not in batch.schema.names:
            batch = batch.append_column(
                "n", pa.array(np.ones(batch.num_rows, np.int64))
            )
        pending = [batch] if batch.num_rows else []
        while pending:
            chunk = pending.pop()
            output = _sweep_batch(pa.concat_batches([*state, chunk]), max_cells)
            if output is None:
                pending += [chunk[len(chunk) // 2 :], chunk[: len(chunk) // 2]]
            else:
                results, *state = output
                yield results


def regroup(
    batches: Iterable[pa.RecordBatch], code_map: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Roll up each row's ``counts`` from ``code`` to ``feature``, dropping codes missing from ``code_map``."""
    codes = code_map["code"].combine_chunks()
    features = code_map["feature"].combine_chunks().dictionary_encode()
    for batch in batches:
        count_maps = batch["counts"]
        entries = count_maps.cast(
            pa.list_(pa.struct([count_maps.type.key_field, count_maps.type.item_field]))
        )
        names, counts = entries.flatten().flatten()
        mapped_ids = features.indices.take(pc.index_in(names, codes.cast(names.type)))
        parent_indices, is_mapped = (
            pc.list_parent_indices(entries),
            mapped_ids.is_valid(),
        )
        row_idx, feature_ids, values = (
            arr.filter(is_mapped).to_numpy()
            for arr in (parent_indices, mapped_ids, counts)
        )
        cell_ids = row_idx * len(features.dictionary) + feature_ids
        sort_order = np.argsort(cell_ids, kind="stable")
        cell_starts = np.flatnonzero(_run_start_mask(cell_ids[sort_order]))
        first_idx = sort_order[cell_starts]
        sums = pa.array(np.add.reduceat(values[sort_order], cell_starts))
        keys = features.dictionary.take(feature_ids[first_idx]).cast(names.type)
        feature_counts = pa.MapArray.from_arrays(
            _offsets(row_idx[first_idx], batch.num_rows), keys, sums
        )
        yield batch.drop_columns(["counts"]).append_column("counts", feature_counts)


def vectorize(
    batches: Iterable[pa.RecordBatch],
    features: Sequence[str | None],
    n_extras: int,
    layout: pa.StructType,
) -> Iterator[pa.RecordBatch]:
    """Replace the ``counts`` map and ``extras`` list with ``features``, an MLlib sparse vector of type ``layout``."""
    feature_names = pa.array(features, pa.string())
    vector_size = len(features) + n_extras
    for batch in batches:
        n_rows = batch.num_rows
        count_maps = batch["counts"]
        entries = count_maps.cast(
            pa.list_(pa.struct([count_maps.type.key_field, count_maps.type.item_field]))
        )
        names, counts = entries.flatten().flatten()
        feature_idx = pc.index_in(names, feature_names.cast(names.type))
        is_mapped = feature_idx.is_valid()

        row_idx = np.concatenate(
            [
                pc.list_parent_indices(entries).filter(is_mapped),
                np.repeat(np.arange(n_rows), n_extras),
            ]
        )
        col_idx = np.concatenate(
            [
                feature_idx.filter(is_mapped),
                np.tile(np.arange(len(features), vector_size), n_rows),
            ]
        )
        values = np.concatenate([counts.filter(is_mapped), batch["extras"].flatten()])
        sort_order = np.argsort(row_idx * vector_size + col_idx, kind="stable")
        offsets = _offsets(row_idx, n_rows)
        fields = [
            pa.array(np.zeros(n_rows, np.int8)),
            pa.array(np.full(n_rows, vector_size, np.int32)),
            pa.ListArray.from_arrays(
                offsets,
                col_idx[sort_order].astype(np.int32),
                layout.field("indices").type,
            ),
            pa.ListArray.from_arrays(
                offsets,
                values[sort_order].astype(np.float64),
                layout.field("values").type,
            ),
        ]
        vectors = pa.StructArray.from_arrays(fields, fields=list(layout))
        yield batch.drop_columns(["counts", "extras"]).append_column(
            "features", vectors
        )
