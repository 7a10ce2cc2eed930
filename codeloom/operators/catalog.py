"""Normalise a list tree into folder, list and code tables with depth-first ids.

Ids are computed from paths alone: folders are numbered in pre-order with
children sorted by name, and files so that a folder's subfolders' lists come
before its own files. Sorting a folder by its path segments gives pre-order;
files sort by their folder segments followed by a marked own-file entry.
Only the table of paths is ranked, never code rows, and the ranking is
spread over ranges of the sort order (see ``global_rank``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.operators.ordering import global_rank


def catalog_files(paths: DataFrame, top: str, skip_archives: bool = True) -> DataFrame:
    """Kept files below ``top``: no segment starting '.'/'_', not directly in
    ``top``, no archive names. Returns list_path, folder, list_name."""
    segs = F.split(F.col("list_path"), "/", -1)
    below = F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))
    name = F.lower(F.substring_index(F.col("list_path"), "/", -1))
    cond = (F.col("list_path").startswith(top + "/")
            & (F.size(segs) > 2)
            & ~F.exists(below, lambda s: s.startswith(".") | s.startswith("_")))
    if skip_archives:
        cond = cond & ~(name.endswith(".zip") | name.endswith(".rar") | name.endswith(".7z"))
    kept = paths.where(cond)
    return kept.select(
        "list_path",
        F.regexp_replace("list_path", r"/[^/]*\z", "").alias("folder"),
        F.substring_index("list_path", "/", -1).alias("list_name")).distinct()


def number_groups(files: DataFrame, top: str, offset: int = 0) -> DataFrame:
    """Folders holding kept files and their ancestors below ``top``:
    folder (path), group_id, group_name, father_id (null under ``top``)."""
    segs = F.split(F.col("folder"), "/", -1)
    ancestors = F.transform(F.sequence(F.lit(2), F.size(segs)), lambda n: F.slice(segs, 1, n))
    folders = global_rank(files.select(F.explode(ancestors).alias("segs")).distinct(), ["segs"],
                          "group_id", offset)
    numbered = folders.select(
        F.array_join("segs", "/").alias("folder"), "group_id",
        F.element_at("segs", -1).alias("group_name"),
        F.when(F.size("segs") > 2, F.array_join(F.slice("segs", 1, F.size("segs") - 1), "/")).alias("_parent"))
    parents = numbered.select(F.col("folder").alias("_parent"), F.col("group_id").alias("father_id"))
    return numbered.join(parents, "_parent", "left").select("folder", "group_id", "group_name", "father_id")


def number_lists(files: DataFrame, groups: DataFrame, offset: int = 0) -> DataFrame:
    """list_path, list_id, list_name, group_id."""
    segs = F.split(F.col("folder"), "/", -1)
    key = F.concat(F.transform(segs, lambda s: F.struct(F.lit(0).alias("own"), s.alias("name"))),
                   F.array(F.struct(F.lit(1).alias("own"), F.col("list_name").alias("name"))))
    numbered = global_rank(files.withColumn("_key", key), ["_key"], "list_id", offset)
    return numbered.join(groups.select("folder", "group_id"), "folder", "inner").select(
        "list_path", "list_id", "list_name", "group_id")
