"""Checks of converted Aurum lists against their Read source lists.

A pair is ``read/X`` (codes in ``readcode``) and ``aurum/X`` (codes in
``CleansedReadCode``) for the same relative path X ending '.txt', with no
folder starting '.' or '_'. Only non-null codes count, in line order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.operators import compare
from codeloom.session import materialize
from codeloom.sources.list_tree import bind_by_header, path_filter
from codeloom.sources.tables import read_table


def pairs(lines: DataFrame):
    """(source files, source code rows, target files, target code rows).

    Both sides are parsed in one pass over the lines and materialised once,
    since every check reads them several times.
    """
    files = lines.where(path_filter(F.col("list_path"), "read", ".txt")
                        | path_filter(F.col("list_path"), "aurum", ".txt"))
    side = F.substring_index("list_path", "/", 1)
    rel = F.expr("substring(list_path, length(substring_index(list_path, '/', 1)) + 2)")
    bound = bind_by_header(files, ["readcode", "CleansedReadCode"], "tsv")
    rows = materialize(
        bound.select(side.alias("side"), rel.alias("path"), "line_no",
                     F.when(side == "read", F.col("readcode")).otherwise(F.col("CleansedReadCode")).alias("code"))
        .where(F.col("code").isNotNull()))
    names = materialize(files.select(side.alias("side"), rel.alias("path")).distinct())
    pick = lambda df, s: df.where(F.col("side") == s).drop("side")
    return pick(names, "read"), pick(rows, "read"), pick(names, "aurum"), pick(rows, "aurum")


def bag_difference_frames(lines: DataFrame) -> DataFrame:
    sources, s, targets, t = pairs(lines)
    return compare.bag_difference(s, t, sources.join(targets, "path", "left_semi"))


def bag_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list pair, codes over-represented on one side, with the surplus."""
    return bag_difference_frames(read_table(spark, tables_dir, "list_lines"))


def compare_by_position_frames(lines: DataFrame) -> DataFrame:
    _, s, _, t = pairs(lines)
    return compare.compare_by_position(s, t)


def compare_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list pair of equal length: positions where the codes differ."""
    return compare_by_position_frames(read_table(spark, tables_dir, "list_lines"))


def check_conversion_frames(lines: DataFrame) -> DataFrame:
    sf, s, tf, t = pairs(lines)
    sn = s.groupBy("path").agg(F.count(F.lit(1)).alias("_sn"))
    tn = t.groupBy("path").agg(F.count(F.lit(1)).alias("_tn"))
    counts = (sf.withColumn("_has_s", F.lit(True))
              .join(tf.withColumn("_has_t", F.lit(True)), "path", "full_outer")
              .join(sn, "path", "left").join(tn, "path", "left")
              .select("path", F.coalesce("_has_s", F.lit(False)).alias("_has_s"),
                      F.coalesce("_has_t", F.lit(False)).alias("_has_t"),
                      F.coalesce("_sn", F.lit(0)).alias("_sn"), F.coalesce("_tn", F.lit(0)).alias("_tn")))
    missing = counts.where(~(F.col("_has_s") & F.col("_has_t"))).select(
        "path",
        F.when(F.col("_has_s"), F.lit("no_target")).otherwise(F.lit("no_source")).alias("kind"),
        F.lit(None).cast("string").alias("code"),
        F.when(F.col("_has_s"), F.col("_sn")).otherwise(F.col("_tn")).cast("bigint").alias("count"))
    paired = F.col("_has_s") & F.col("_has_t")
    unequal = counts.where(paired & (F.col("_sn") != F.col("_tn"))).select("path")
    equal = counts.where(paired & (F.col("_sn") == F.col("_tn"))).select("path")
    bags = (compare.bag_difference(s.join(unequal, "path", "left_semi"), t.join(unequal, "path", "left_semi"), unequal)
            .select("path", F.col("side").alias("kind"), "code", "count"))
    positional = (compare.compare_by_position(s.join(equal, "path", "left_semi"),
                                              t.join(equal, "path", "left_semi"))
                  .where(F.col("mismatches") > 0)
                  .select("path", F.lit("position").alias("kind"), F.lit(None).cast("string").alias("code"),
                          F.col("mismatches").alias("count")))
    return reduce(DataFrame.unionByName, [missing, bags, positional])


def check_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings per list pair: missing counterpart, multiset difference, or positional mismatches."""
    return check_conversion_frames(read_table(spark, tables_dir, "list_lines"))
