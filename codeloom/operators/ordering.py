"""Row ordinals within large groups without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordinal(df: DataFrame, group: Sequence[str], order: str, alias: str = "row_no",
            block: int = 4096) -> DataFrame:
    """Add the 1-based rank of ``order`` within ``group`` (values unique per group).

    Rows are cut into blocks of ``block`` consecutive ``order`` values. Each
    block is ranked on its own (a window over at most ``block`` rows), and
    block offsets come from a running sum over per-block counts, which are
    ``block`` times fewer than the rows. A group holding a large share of
    all rows is therefore spread over many tasks.
    """
    group = list(group)
    blocked = df.withColumn("_blk", F.expr(f"`{order}` div {int(block)}"))
    local = F.row_number().over(Window.partitionBy(*group, "_blk").orderBy(order))
    counts = blocked.groupBy(*group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = blocked.withColumn("_local", local).join(offsets, [*group, "_blk"], "inner")
    return ranked.withColumn(alias, (F.col("_off") + F.col("_local")).cast("bigint")).drop(
        "_blk", "_local", "_off")


def global_rank(df: DataFrame, order: Sequence[str], alias: str, offset: int = 0) -> DataFrame:
    """Add the 1-based position of each row in the total order of ``order``
    (plus ``offset``), without sorting all rows in one task.

    Rows are range-partitioned by the order columns and checkpointed, which
    fixes which range each row fell into; each range is ranked on its own,
    and a running sum over per-range counts (one row per range) gives its
    offset.
    """
    from codeloom.session import materialize
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = ranged.withColumn("_local", local).join(offsets, "_range", "inner")
    return ranked.withColumn(alias, (F.col("_off") + F.col("_local") + F.lit(offset)).cast("bigint")).drop(
        "_range", "_local", "_off")
