"""Reachability over concept hierarchies by path doubling.

Each round knows all pairs up to some distance and doubles that distance, so
rounds grow with the logarithm of the hierarchy's depth. Pairs are kept at
their shortest distance and never found again, so cycles end the search
instead of looping. Each round is checkpointed to the session's checkpoint
folder, which keeps the plan short and limits what a lost executor costs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.session import materialize


def closure(edges: DataFrame) -> DataFrame:
    """All pairs of nodes joined by a path along ``edges(src, dst)``.

    Returns ``src, dst, depth`` with the fewest steps, one row per pair. A
    node on a cycle is reached from itself. Repeated edges count once, edges
    with a null end lead nowhere, and an empty table gives an empty result.
    """
    rounds = [materialize(edges.select("src", "dst").dropna().distinct().withColumn("depth", F.lit(1)))]
    reach = 1
    while True:
        known = reduce(DataFrame.unionByName, rounds)
        # A path longer than ``reach`` passes a node exactly that far from its start.
        first = rounds[-1].where(F.col("depth") == reach).select("src", F.col("dst").alias("via"))
        rest = known.select(F.col("src").alias("via"), "dst", "depth")
        longer = (first.join(rest, "via").groupBy("src", "dst").agg((F.min("depth") + reach).alias("depth"))
                  .join(known.select("src", "dst"), ["src", "dst"], "left_anti"))
        longer = materialize(longer)
        if longer.isEmpty():
            return known
        rounds.append(longer)
        reach *= 2
