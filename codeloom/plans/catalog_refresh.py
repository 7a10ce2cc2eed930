"""Keep a stored catalog of lists in step with a changed list tree.

Folders and lists are known by their path below the top folder. Known ones keep
their ids, new ones are numbered after the largest id ever given, and what has
left the tree leaves the catalog. A refresh writes a new version of the
catalog's tables, so a stopped one changes nothing and readers never see half
of it (see :mod:`codeloom.sources.versions`).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.operators.ordering import global_rank
from codeloom.plans.catalog import build_catalog
from codeloom.session import checkpoint_root, materialize
from codeloom.sources.list_tree import bind_by_header
from codeloom.sources.tables import read_table
from codeloom.sources.versions import current_version, new_version, publish


@dataclass
class Catalog:
    """Tables of a catalog.

    groups(path, group_id, group_name, father_id), lists(path, list_id,
    list_name, group_id), codes(list_id, code) and issued(group_id, list_id),
    the largest ids given so far.
    """

    groups: DataFrame
    lists: DataFrame
    codes: DataFrame
    issued: DataFrame


def catalog_of(lines: DataFrame, top: str, code_column: str) -> Catalog:
    """Catalog of one list tree on its own, numbered depth-first, with the distinct codes of each list."""
    below = lambda column: F.regexp_replace(column, r"\A[^/]*/", "").alias("path")
    groups, lists = build_catalog(lines, top)
    lists = materialize(lists)
    chosen = lines.join(lists.select("list_path"), "list_path", "left_semi")
    codes = bind_by_header(chosen, [code_column], "tsv", aliases=["code"]).where("code IS NOT NULL").select("list_path", "code").distinct()
    groups = materialize(groups.select(below("folder"), "group_id", "group_name", "father_id"))
    return Catalog(groups, lists.select(below("list_path"), "list_id", "list_name", "group_id"),
                   codes.join(lists, "list_path").select("list_id", "code"), _largest_ids(groups, lists))


def refreshed(stored: Catalog, tree: Catalog) -> tuple[Catalog, DataFrame]:
    """The catalog after the refresh, and a row per list of either: path, status, ids, and codes added and removed."""
    last = stored.issued.first()  # one row
    groups = _keep_ids(tree.groups, stored.groups, "group_id", last.group_id)
    lists = _keep_ids(tree.lists, stored.lists, "list_id", last.list_id)
    new_group = groups.select(F.col("tree_id").alias("father"), F.col("group_id").alias("new_father"))
    groups = groups.join(new_group, F.col("father_id") == F.col("father"), "left").select("path", "group_id", "group_name", F.col("new_father").alias("father_id"), "tree_id")
    groups = materialize(groups)
    own = groups.select(F.col("tree_id").alias("group"), F.col("group_id").alias("new_group"))
    lists = materialize(lists.join(own, F.col("group_id") == F.col("group")).select("path", "list_id", "list_name", F.col("new_group").alias("group_id"), "tree_id"))
    codes = tree.codes.withColumnRenamed("list_id", "tree_id").join(lists.select("tree_id", "list_id"), "tree_id").select("list_id", "code")

    # Removed ids are not given again, so a list id means the same list before and after.
    sides = codes.withColumn("new", F.lit(1)).unionByName(stored.codes.withColumn("new", F.lit(0)))
    changes = sides.groupBy("list_id", "code").agg(F.min("new").alias("low"), F.max("new").alias("high")).groupBy("list_id").agg(
        F.count_if(F.col("low") == 1).alias("codes_added"), F.count_if(F.col("high") == 0).alias("codes_removed"))
    both = lists.select("path", "list_id", "group_id").alias("n").join(stored.lists.alias("o"), "path", "full")
    status = F.when(F.col("n.list_id").isNull(), "removed").when(F.col("o.list_id").isNull(), "added").otherwise("kept")
    report = both.select("path", status.alias("status"), F.coalesce("n.list_id", "o.list_id").alias("list_id"), F.coalesce("n.group_id", "o.group_id").alias("group_id"))
    report = report.join(changes, "list_id", "left").fillna(0, ["codes_added", "codes_removed"])
    issued = _largest_ids(groups, lists, last.group_id, last.list_id)
    return (Catalog(groups.drop("tree_id"), lists.drop("tree_id"), codes, issued),
            report.select("path", "status", "list_id", "group_id", "codes_added", "codes_removed"))


def _largest_ids(groups: DataFrame, lists: DataFrame, group_id: int = 0, list_id: int = 0) -> DataFrame:
    """The largest id of each kind, at least those given, as one row."""
    ids = groups.select("group_id", F.lit(0).alias("list_id")).unionByName(lists.select(F.lit(0).alias("group_id"), "list_id"))
    return ids.agg(*[F.greatest(F.max(name), F.lit(least)).cast("long").alias(name) for name, least in (("group_id", group_id), ("list_id", list_id))])


def _keep_ids(new: DataFrame, old: DataFrame, key: str, last: int) -> DataFrame:
    """Rows of ``new`` with the ids of ``old`` where the path is known, and further ones in their own order; ``tree_id`` is their own id."""
    new = new.withColumnRenamed(key, "tree_id")
    known = new.join(old.select("path", key), "path")
    return known.unionByName(global_rank(new.join(old, "path", "left_anti"), ["tree_id"], key, last))


def store(catalog: Catalog, root: str) -> None:
    """Write a catalog as the current version below ``root``."""
    folder = new_version(root)
    for field in fields(Catalog):
        getattr(catalog, field.name).write.parquet(f"{folder}/{field.name}")
    publish(catalog.lists.sparkSession, folder)


def stored_catalog(spark: SparkSession, root: str) -> Catalog:
    """The current version of the catalog below ``root``."""
    folder = current_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no catalog below {root}")
    return Catalog(*(spark.read.parquet(f"{folder}/{field.name}") for field in fields(Catalog)))


def refresh(lines: DataFrame, root: str, top: str, code_column: str) -> DataFrame:
    """Bring the catalog stored below ``root`` up to date with the tree ``top``; returns the report of changes."""
    catalog, report = refreshed(stored_catalog(lines.sparkSession, root), catalog_of(lines, top, code_column))
    report = materialize(report)
    store(catalog, root)
    return report


def refresh_catalog(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store a catalog of the Aurum lists, then refresh it with the tree of Read lists."""
    root = root or f"{checkpoint_root(spark)}/catalog-{uuid.uuid4().hex}"
    lines = read_table(spark, tables_dir, "list_lines")
    store(catalog_of(lines, "aurum", "CleansedReadCode"), root)
    return refresh(lines, root, "read", "readcode")
