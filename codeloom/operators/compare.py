"""Comparisons of paired lists: multiset differences and position-by-position checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.operators.ordering import ordinal


def multiplicities(rows: DataFrame, key: str, code: str, alias: str) -> DataFrame:
    return rows.groupBy(key, code).agg(F.count(F.lit(1)).alias(alias))


def bag_difference(left: DataFrame, right: DataFrame, both: DataFrame, key: str = "path", code: str = "code") -> DataFrame:
    """Multiset difference both ways per key: key, side, code, count.

    ``left``/``right`` hold one row per code occurrence; ``both`` holds the
    keys to compare, which may have no codes on one side.
    """
    l = multiplicities(left, key, code, "_l")
    r = multiplicities(right, key, code, "_r")
    full = l.join(r, [key, code], "full_outer").join(both, key, "left_semi")
    diff = F.coalesce("_l", F.lit(0)) - F.coalesce("_r", F.lit(0))
    return (full.select(key, code, diff.alias("_d"))
            .where(F.col("_d") != 0)
            .select(key, F.when(F.col("_d") > 0, F.lit("left_only")).otherwise(F.lit("right_only")).alias("side"),
                    code, F.abs("_d").cast("bigint").alias("count")))


def positions(rows: DataFrame, key: str, order: str, alias: str = "pos") -> DataFrame:
    """1-based position of each row within its key by ``order``."""
    return ordinal(rows, [key], order, alias)


def compare_by_position(left: DataFrame, right: DataFrame, key: str = "path", code: str = "code",
                        order: str = "line_no") -> DataFrame:
    """For keys with equal non-zero counts on both sides: n, mismatches and the left codes in order."""
    lp = positions(left, key, order).select(key, "pos", F.col(code).alias("_lc"))
    rp = positions(right, key, order).select(key, "pos", F.col(code).alias("_rc"))
    ln = left.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    rn = right.groupBy(key).agg(F.count(F.lit(1)).alias("_rn"))
    equal = ln.join(rn, key, "inner").where((F.col("n") == F.col("_rn")) & (F.col("n") > 0)).select(key, "n")
    paired = lp.join(equal, key, "left_semi").join(rp, [key, "pos"], "inner")
    return (paired.groupBy(key).agg(
        F.count(F.when(~F.col("_lc").eqNullSafe(F.col("_rc")), 1)).cast("bigint").alias("mismatches"),
        F.array_sort(F.collect_list(F.struct("pos", "_lc"))).alias("_codes"))
        .join(equal, key, "inner")
        .select(key, F.col("n").cast("bigint"), "mismatches",
                F.array_join(F.transform("_codes", lambda s: s["_lc"]), ";").alias("left_codes")))
