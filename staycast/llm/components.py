"""Scalable connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each edge points from a ``node`` to a smaller ``parent``. Both steps use only aggregations and joins, so the
neighbours of a high-degree node are never collected in a single task.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.parcels import RECORDS_PER_LOAD, batch_records
from staycast.operators.joins import join_skewed
from staycast.sources.scratch import stage_table


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch of edges to one star per local component, reducing the number of distributed iterations."""
    for edges in batch_records(
        np.column_stack([batch["node"], batch["parent"]]) for batch in batches
    ):
        nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
        endpoints = endpoints.reshape(-1, 2)
        root = np.arange(len(nodes))
        while len(endpoints):
            np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        is_leaf = root != np.arange(len(nodes))
        yield pa.record_batch({"node": nodes[is_leaf], "parent": nodes[root[is_leaf]]})


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract a staged edge table locally, with about one full batch per task since larger batches contract better."""
    n_partitions = max(1, math.ceil(edges.count() / RECORDS_PER_LOAD))
    return stage_table(
        edges.coalesce(n_partitions).mapInArrow(
            _contract_partition, "node long, parent long"
        )
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return join_skewed(edges, grandparents, "parent", "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return join_skewed(edges, _min_parents(edges), "node").select(
        child.alias("node"), F.col("least").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    return degrees.filter("is_child = 1 AND degree > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest reachable node.

    ``links`` must be a staged table with two integer columns. The smallest node of each component has no output row.
    """
    endpoints = [F.col(name).cast("long") for name in links.columns]
    edges = _contract_edges(
        links.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
        )
    )
    while not _is_star_forest(edges):
        edges = _contract_edges(stage_table(_small_star(_large_star(edges)).distinct()))
    return edges.withColumnRenamed("parent", "component")
