"""Load list trees into a relational catalog: groups, lists and codes.

``groups(group_id, group_name, father_id)`` is the folder tree,
``lists(list_id, list_name, group_id)`` the files and ``codes(list_id, ...)``
their rows. A second tree can be appended with ids continuing after the
existing maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataclasses import dataclass

from codeloom.operators.catalog import catalog_files, number_groups, number_lists
from codeloom.session import materialize
from codeloom.sources import catalog_store
from codeloom.sources.list_tree import bind_by_header, bind_by_position
from codeloom.sources.tables import read_table


@dataclass(frozen=True)
class CatalogProfile:
    """How one kind of list tree is loaded into the catalog."""
    top: str
    columns: tuple            # 0-based positions, or header names
    names: tuple              # code table column names
    blanks: str | None        # value written for empty fields (None keeps nulls)
    skip_archives: bool
    mode: str                 # 'replace' or 'append'


# The four catalog profiles: list tree, code columns, blank handling,
# archive skipping and load mode.
PROFILES = {
    "icd10": CatalogProfile("icd", (0, 1), ("code", "term"), None, False, "replace"),
    "opcs4": CatalogProfile("opcs", (0, 1, 2), ("code", "term", "chapter"), "", True, "replace"),
    "product": CatalogProfile("products", ("prodcode", "productname", "drugsubstancename", "substancestrength",
                                           "formulation", "routeofadministration"),
                              ("prodcode", "productname", "drugsubstancename", "substancestrength",
                               "formulation", "routeofadministration"), "", True, "replace"),
    "read": CatalogProfile("read", ("medcode", "readcode", "readterm"), ("medcode", "readcode", "readterm"),
                           None, False, "append"),
}


def build_catalog(lines: DataFrame, top: str, group_offset: int = 0, list_offset: int = 0,
                  skip_archives: bool = True):
    """(groups, lists) of one tree; ``lists`` keeps list_path for joining rows."""
    files = materialize(catalog_files(lines.select("list_path"), top, skip_archives))
    groups = number_groups(files, top, group_offset)
    lists = number_lists(files, groups, list_offset)
    return groups, lists


def catalog_code_rows(lines: DataFrame, lists: DataFrame, positions=(0, 1, 2),
                      names=("code", "term", "chapter")) -> DataFrame:
    """Data rows of each catalogued list by field position, blanks as ''."""
    rows = bind_by_position(lines.join(lists.select("list_path"), "list_path", "left_semi"),
                            list(positions), list(names), "tsv", empty_as="")
    return rows.join(lists.select("list_path", "list_id"), "list_path", "inner").select("list_id", *names)


def profile_code_rows(lines: DataFrame, lists: DataFrame, profile: CatalogProfile) -> DataFrame:
    """Code rows of the catalogued lists as the profile reads them."""
    chosen = lines.join(lists.select("list_path"), "list_path", "left_semi")
    if isinstance(profile.columns[0], int):
        rows = bind_by_position(chosen, list(profile.columns), list(profile.names), "auto",
                                empty_as=profile.blanks)
    else:
        rows = bind_by_header(chosen, list(profile.columns), "auto", aliases=list(profile.names))
        if profile.blanks is not None:
            rows = rows.fillna(profile.blanks, subset=list(profile.names))
    return rows.join(lists.select("list_path", "list_id"), "list_path", "inner").select(
        "list_id", *profile.names)


def load_catalog(spark: SparkSession, tables_dir: str, target: str, profile: str = "opcs4",
                 mode: str | None = None, jdbc_options: dict | None = None) -> None:
    """Load one list tree into the catalog at ``target`` (a folder or a JDBC URL).

    'replace' truncates and reloads the three tables; 'append' continues
    ids after the stored maxima of other trees and can be rerun safely.
    """
    p = PROFILES[profile]
    mode = mode or p.mode
    lines = _lines(spark, tables_dir)
    g_off, l_off = (0, 0) if mode == "replace" else catalog_store.catalog_maxima(
        spark, target, exclude_tree=p.top, jdbc_options=jdbc_options)
    groups, lists = build_catalog(lines, p.top, g_off, l_off, p.skip_archives)
    codes = profile_code_rows(lines, lists, p)
    for name, df in (("groups", groups.select("group_id", "group_name", "father_id")),
                     ("lists", lists.select("list_id", "list_name", "group_id")), ("codes", codes)):
        catalog_store.write_catalog_table(df, target, name, p.top, mode, jdbc_options)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "list_lines")


def catalog_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OPCS-4 folder table with depth-first ids and parent links."""
    groups, _ = build_catalog(_lines(spark, tables_dir), "opcs")
    return groups.select("group_id", "group_name", "father_id")


def catalog_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OPCS-4 list table linked to its folders."""
    _, lists = build_catalog(_lines(spark, tables_dir), "opcs")
    return lists.select("list_id", "list_name", "group_id")


def catalog_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OPCS-4 list rows keyed by list id (fields 0-2 as code, term, chapter)."""
    lines = _lines(spark, tables_dir)
    _, lists = build_catalog(lines, "opcs")
    return catalog_code_rows(lines, lists)


def catalog_maxima(groups: DataFrame, lists: DataFrame) -> tuple[int, int]:
    """Largest group and list ids of an existing catalog (0 when empty)."""
    g = groups.agg(F.coalesce(F.max("group_id"), F.lit(0))).first()[0]
    n = lists.agg(F.coalesce(F.max("list_id"), F.lit(0))).first()[0]
    return int(g), int(n)


def catalog_append(spark: SparkSession, tables_dir: str, first: str = "opcs",
                   second: str = "products") -> DataFrame:
    """Lists of a second tree appended after a first load, ids continuing after its maxima."""
    lines = _lines(spark, tables_dir)
    groups, lists = build_catalog(lines, first)
    g_max, l_max = catalog_maxima(groups, lists)
    _, appended = build_catalog(lines, second, g_max, l_max)
    return appended.select("list_id", "list_name", "group_id")
