"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.session import materialize

TASK_EDGES = 1_000_000  # edges that one task contracts at a time


def connected_components(edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """Label each node of ``edges(a, b)``, two long columns, with the smallest node it is connected to.

    Returns ``node, root`` with one row per node that has an edge to another
    node. Nulls and loops are ignored; an empty table gives an empty result.

    In every pass, each task replaces about ``task_edges`` edges by links to
    the smallest node of each group among them, without a shuffle. Edges that
    fit one task are done then. Otherwise, the neighbours of each node are
    linked to the smallest of them, first those above the node and then those
    below it, until nothing changes. Passes grow with the logarithm of the
    longest chain. A hub costs one grouped minimum and a join that adaptive
    execution can split.
    """
    links = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    state = _fingerprint(links)
    while state[0]:
        tasks = -(-state[0] // task_edges)
        links = links.coalesce(tasks).mapInArrow(_contracted, "a long, b long")
        if tasks == 1:
            links = materialize(links)
            break
        links = materialize(links.distinct())
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        up = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a")
        down = (down.select("b", "low").where("b <> low").withColumnRenamed("b", "a")
                .unionByName(low).select("a", F.col("low").alias("b")).distinct())
        links = materialize(down)
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node of a partition's edges to the smallest node that they connect it to."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    edges = pa.Table.from_batches(held)
    nodes, ends = np.unique(np.concatenate((edges["a"].to_numpy(), edges["b"].to_numpy())), return_inverse=True)
    ends = ends.reshape(2, -1)
    label = np.arange(len(nodes))
    while ((sides := label[ends])[0] != sides[1]).any():
        np.minimum.at(label, sides.max(axis=0), sides.min(axis=0))
        while (label[label] != label).any():
            label = label[label]
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    yield pa.record_batch({"a": nodes[moved], "b": nodes[label[moved]]})


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free hash by which two passes are compared."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first())
