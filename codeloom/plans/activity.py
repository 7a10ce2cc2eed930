"""Recorded activity behind the codes of lists, and what of it a translation loses.

The GOLD dictionaries count the events recorded with each code. A list can
lose few codes and yet most of its events, so lists are judged by both.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.operators.lookup import code_occurrences
from codeloom.operators.products import hierarchy_crosswalk
from codeloom.plans.read_translation import aurum_fanout
from codeloom.sources.list_tree import bind_by_header, manifest, path_filter
from codeloom.sources.tables import read_tables

MEDICAL_EVENTS = ("clinicalevents", "immunisationevents", "referralevents", "testevents")


def _total(*counts: str) -> Column:
    return reduce(add, [F.coalesce(c, F.lit(0)) for c in counts]).cast("bigint")


def coded_activity(gold_med: DataFrame, aurum_med: DataFrame, gold_prod: DataFrame, aurum_prod: DataFrame,
                   amps: DataFrame, vmps: DataFrame) -> DataFrame:
    """Every GOLD code with its events: top (folder of its lists), key (as lists hold it), code, events, lost."""
    kept = F.lit(False).alias("_lost")
    medical = gold_med.join(aurum_fanout(aurum_med).select("readcode", kept), "readcode", "left").select(
        F.lit("read").alias("top"), F.col("readcode").alias("key"), F.col("medcode").alias("code"),
        _total(*MEDICAL_EVENTS).alias("events"), F.isnull("_lost").alias("lost"))
    paired = hierarchy_crosswalk(gold_prod, aurum_prod, amps, vmps).select("prodcode").distinct().select("prodcode", kept)
    products = gold_prod.join(paired, "prodcode", "left").select(
        F.lit("products").alias("top"), F.col("prodcode").alias("key"), F.col("prodcode").alias("code"),
        _total("therapyevents").alias("events"), F.isnull("_lost").alias("lost"))
    return medical.unionByName(products)


def events_lost_frames(lines: DataFrame, activity: DataFrame) -> DataFrame:
    """Per Read and GOLD product list: its GOLD codes, their events, and both for the codes that are lost.

    ``worst_code`` is the lost code with most events (the smallest one of
    equals). A code counts once per list; lists without codes have zeros.
    """
    path = F.col("list_path")
    files = lines.where(path_filter(path, "read", ".txt") | path_filter(path, "products", ".txt"))
    top = F.substring_index("list_path", "/", 1)
    held = bind_by_header(files, ["readcode", "prodcode"], "tsv").select(
        "list_path", top.alias("top"), F.when(top == "read", F.col("readcode")).otherwise(F.col("prodcode")).alias("key"))
    entries = code_occurrences(held, "key", ("list_path", "top"), order=None).join(activity, ["top", "key"])
    lost = F.col("lost")
    per_list = entries.groupBy("list_path").agg(
        F.count("*").alias("codes"), F.sum("events").alias("events"), F.count_if(lost).alias("codes_lost"),
        F.sum(F.when(lost, F.col("events")).otherwise(0)).alias("events_lost"),
        F.min(F.when(lost, F.struct((-F.col("events")).alias("rank"), "code"))).alias("_worst"))
    return (manifest(files).select("list_path").join(per_list, "list_path", "left")
            .select("list_path", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("codes", "events", "codes_lost", "events_lost")],
                    F.col("_worst.code").alias("worst_code")))


def events_lost_in_translation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much recorded activity each medical and product list loses between GOLD and Aurum."""
    activity = coded_activity(*read_tables(
        spark, tables_dir, "gold_medcode", "aurum_medcode", "gold_prodcode", "aurum_prodcode", "amps", "vmps"))
    return events_lost_frames(*read_tables(spark, tables_dir, "list_lines"), activity)
