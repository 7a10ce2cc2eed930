"""Near-duplicate code sets by MinHash with banded locality-sensitive hashing.

Each set gets ``bands * rows`` min-hash values (one 64-bit hash family
member per index, minimum over the set's codes). Sets agreeing on all
``rows`` values of some band become candidate pairs; only sets sharing a
band bucket are ever paired, never all sets of a folder or tree. Candidates
are then scored with their exact Jaccard similarity, so every reported
score is exact. With the defaults (30 bands of 4 rows) a pair with
similarity 0.7 becomes a candidate with probability above 0.999
(1 - (1 - 0.7**4)**30), and one with similarity 0.2 with about 0.05.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minhash_signatures(members: DataFrame, bands: int = 30, rows: int = 4) -> DataFrame:
    """(set_id, band, bucket) from distinct (set_id, item) rows.

    Each item is hashed once; the family member ``i`` rehashes that 64-bit
    value with ``i``, which is cheaper than rehashing the text.
    """
    n = bands * rows
    hashed = (members.select("set_id", F.xxhash64("item").alias("_h0"))
              .select("set_id", "_h0", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("idx"))
              .select("set_id", "idx", F.xxhash64("_h0", "idx").alias("h")))
    mins = hashed.groupBy("set_id", "idx").agg(F.min("h").alias("h"))
    banded = mins.withColumn("band", F.expr(f"idx div {rows}"))
    return banded.groupBy("set_id", "band").agg(
        F.xxhash64(F.array_sort(F.collect_list(F.struct("idx", "h")))).alias("bucket"))


def candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Distinct (a, b) with a < b sharing a band bucket."""
    left = signatures.select(F.col("set_id").alias("a"), "band", "bucket")
    right = signatures.select(F.col("set_id").alias("b"), "band", "bucket")
    return left.join(right, ["band", "bucket"], "inner").where(F.col("a") < F.col("b")).select("a", "b").distinct()


def exact_jaccard(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """(a, b, jaccard) for given pairs of sets."""
    sizes = members.groupBy("set_id").agg(F.count(F.lit(1)).alias("n"))
    a_items = members.select(F.col("set_id").alias("a"), "item")
    b_items = members.select(F.col("set_id").alias("b"), "item")
    shared = (pairs.join(a_items, "a", "inner").join(b_items, ["b", "item"], "left_semi")
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("_i")))
    sa = sizes.select(F.col("set_id").alias("a"), F.col("n").alias("_na"))
    sb = sizes.select(F.col("set_id").alias("b"), F.col("n").alias("_nb"))
    scored = pairs.join(shared, ["a", "b"], "left").join(sa, "a", "inner").join(sb, "b", "inner")
    inter = F.coalesce("_i", F.lit(0))
    return scored.select("a", "b", (inter / (F.col("_na") + F.col("_nb") - inter)).alias("jaccard"))


def similar_sets(members: DataFrame, threshold: float = 0.5, bands: int = 30, rows: int = 4,
                 min_size: int = 1) -> DataFrame:
    """Pairs (a, b), a < b, with exact Jaccard similarity at least ``threshold``.

    ``members`` holds (set_id, item) rows and may repeat them: a minimum is
    unaffected by repeats, so signatures are computed from the rows as they
    come, before any shuffle, and partial aggregation shrinks them to one
    row per (set, hash) and task. Sets with fewer than ``min_size`` distinct
    items are ignored.
    """
    distinct = members.select("set_id", "item").distinct()
    sizes = distinct.groupBy("set_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_size)
    signatures = minhash_signatures(members.select("set_id", "item"), bands, rows).join(
        sizes.select("set_id"), "set_id", "left_semi")
    pairs = candidate_pairs(signatures)
    return exact_jaccard(pairs, distinct).where(F.col("jaccard") >= threshold)
