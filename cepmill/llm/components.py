"""Distributed connected components.

Each task first contracts size-bounded blocks of edges into star graphs. Components that span blocks
are then merged by alternating large-star and small-star steps (Kiveris et al., 2014).
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, some, when

from cepmill.scratch import materialize, materialize_with_metrics
from cepmill.skew.joins import salted_join
from cepmill.skew.limits import max_group_rows


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges (a, b), map each non-root `node` to `root`, its component's smallest node."""
    block_rows = max_group_rows(pairs.sparkSession)
    pairs, metrics = materialize_with_metrics(pairs.select("a", "b"), count=count("*"))
    num_blocks = max(math.ceil(metrics["count"] / block_rows), 1)
    contract = partial(_contract_blocks, block_rows=block_rows)
    edges = materialize(
        pairs.coalesce(num_blocks).mapInArrow(contract, "high long, low long")
    )

    endpoints = cycle(["low", "high"])
    stable_steps = 0
    while num_blocks > 1 and stable_steps < 2:
        edges, metrics = materialize_with_metrics(
            _star_step(edges, next(endpoints)), moved=some("moved")
        )
        stable_steps = 0 if metrics["moved"] else stable_steps + 1
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _contract_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    block = np.empty((2, 0), np.int64)
    for batch in batches:
        if block.shape[1] > block_rows:
            yield _to_star_edges(block)
            block = block[:, :0]
        block = np.hstack([block, [column.to_numpy() for column in batch.columns]])
    yield _to_star_edges(block)


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its local component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while np.not_equal(*(endpoint_roots := root[endpoints])).any():
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_leaf = nodes[root] != nodes
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[root[is_leaf]]})


def _star_step(edges: DataFrame, endpoint: str) -> DataFrame:
    """Replace each edge's `endpoint` with its smallest neighbour, if that is less than `low`."""
    edges = edges.select("high", "low")
    min_neighbours = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("lowest")
    )
    should_move = coalesce(col("lowest") < col("low"), lit(False))
    other_endpoint = col("low" if endpoint == "high" else "high")
    high = when(should_move, other_endpoint).otherwise(col("high"))
    updated_edges = salted_join(edges, min_neighbours, [endpoint]).select(
        high.alias("high"),
        least("low", "lowest").alias("low"),
        should_move.alias("moved"),
    )
    return updated_edges.groupBy("high", "low").agg(some("moved").alias("moved"))
