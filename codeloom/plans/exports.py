"""Jobs that write translated list trees and their reports.

Each export writes one headed TSV per list with matches, in a tree that
mirrors the input below its top folder, plus a report table. Writing goes
through :mod:`codeloom.sources.writers`, so reruns replace files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.layouts import AURUM_MEDCODE, AURUM_PRODCODE, GOLD_MEDCODE
from codeloom.plans import aurum_lists, concept_lists, icd, list_audit, products, read_translation, sheets, term_search
from codeloom.session import checkpoint_root
from codeloom.sources.tables import read_table
from codeloom.sources.writers import derive_path, write_lists, write_table


def reject_collisions(df: DataFrame, target: str = "_target") -> None:
    """Refuse to write when two lists would land in the same output file."""
    clashes = (df.groupBy(target).agg(F.countDistinct("list_path").alias("_lists"))
               .where(F.col("_lists") > 1).limit(5).collect())
    if clashes:
        names = ", ".join(r[target] for r in clashes)
        raise ValueError(f"several lists map to the same output file: {names}")


def _mirror(df: DataFrame, columns, root: str, **path_options) -> None:
    out = df.withColumn("_target", derive_path(F.col("list_path"), drop_top=True, **path_options))
    reject_collisions(out)
    write_lists(out, root, columns, target="_target", order=[columns[0]])


def export_read_to_aurum(spark: SparkSession, tables_dir: str, out_root: str, report_path: str) -> None:
    """Aurum lists mirroring the Read tree, and the per-list conversion report."""
    lines = read_table(spark, tables_dir, "list_lines")
    aurum = read_table(spark, tables_dir, "aurum_medcode")
    _mirror(read_translation.translate_frames(lines, aurum), AURUM_MEDCODE, out_root)
    write_table(read_translation.report_frames(lines, aurum), report_path, order=["list_path"])


def export_snomed_to_gold(spark: SparkSession, tables_dir: str, out_root: str, report_path: str) -> None:
    lines = read_table(spark, tables_dir, "list_lines")
    aurum = read_table(spark, tables_dir, "aurum_medcode")
    gold = read_table(spark, tables_dir, "gold_medcode")
    _mirror(concept_lists.snomed_to_gold_frames(lines, aurum, gold), GOLD_MEDCODE, out_root, extension=".txt")
    write_table(concept_lists.snomed_to_gold_report_frames(lines, aurum, gold), report_path, order=["list_path"])


def export_enriched_readcodes(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    """GOLD rows of each Read concept list, all files in one flat folder."""
    df = concept_lists.enrich_readcodes(spark, tables_dir)
    name = F.regexp_replace(F.substring_index("list_path", "/", -1), r"\.[^.]*\z", ".txt")
    # Lists of equal names in different folders take their folders into the file name.
    files = df.select("list_path").distinct().withColumn("_name", name)
    shared = files.groupBy("_name").count().where("count > 1").select("_name", F.lit(True).alias("_shared"))
    long_name = F.regexp_replace(F.regexp_replace("list_path", r"\.[^.]*\z", ".txt"), "^[^/]*/", "")
    files = files.join(shared, "_name", "left").select("list_path", F.when(
        F.col("_shared"), F.replace(long_name, F.lit("/"), F.lit("_"))).otherwise(F.col("_name")).alias("_target"))
    reject_collisions(files)
    write_lists(df.join(files, "list_path"), out_root, GOLD_MEDCODE, target="_target", order=["medcode"])


def export_products_by_id(spark: SparkSession, tables_dir: str, out_root: str, report_path: str) -> None:
    _mirror(products.products_by_id(spark, tables_dir), AURUM_PRODCODE, out_root)
    write_table(products.products_by_id_report(spark, tables_dir), report_path, order=["list_path"])


def export_products_by_id_or_name(spark: SparkSession, tables_dir: str, out_root: str, report_path: str) -> None:
    _mirror(products.products_by_id_or_name(spark, tables_dir), AURUM_PRODCODE, out_root)
    write_table(products.products_by_id_or_name_report(spark, tables_dir), report_path, order=["list_path"])


def export_products_by_hierarchy(spark: SparkSession, tables_dir: str, out_root: str, report_path: str) -> None:
    _mirror(products.products_by_hierarchy(spark, tables_dir), AURUM_PRODCODE, out_root)
    write_table(products.products_by_hierarchy_report(spark, tables_dir), report_path, order=["list_path"])


def export_category_lists(spark: SparkSession, tables_dir: str, out_root: str, report_path: str) -> None:
    """One file per category with the rows of all its runs, and the report per run."""
    lists = sheets.lists_from_categories(spark, tables_dir)
    write_lists(lists, out_root, ["MedCodeId", "Term", "SnomedCTConceptId"], target="list_name", order=["run_id", "row_no", "MedCodeId"])
    write_table(sheets.category_report(spark, tables_dir), report_path, order=["run_id"])


def export_term_lists(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    """One draft list per dictionary and category, named for the words of the category."""
    lists = term_search.lists_from_terms(spark, tables_dir).withColumn(
        "_target", F.concat("dictionary", F.lit("/"), F.replace("category", F.lit(" "), F.lit("_")), F.lit(".txt")))
    write_lists(lists, out_root, ["code", "term", "phrases", "known"], target="_target", order=["code"])


def export_outline_lists(spark: SparkSession, tables_dir: str, out_root: str, report_path: str) -> None:
    """One file per outline leaf below its two folders, and the report per leaf."""
    lists = sheets.lists_from_outline(spark, tables_dir).withColumn("_target", F.concat_ws("/", "folder", "file"))
    write_lists(lists, out_root, ["prodcode", "dmdcode", "productname"], target="_target", order=["row_no", "prodcode"])
    write_table(sheets.outline_report(spark, tables_dir), report_path, order=["row_no"])


def export_icd_to_snomed(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    """Aurum lists with lower-cased stems, and link tables under ``link/``."""
    _mirror(icd.icd_to_snomed(spark, tables_dir), AURUM_MEDCODE, out_root, extension=".txt", lower_stem=True)
    _links(icd.icd_links_snomed(spark, tables_dir), out_root)


def export_icd_to_read(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    """GOLD lists with lower-cased stems, and link tables under ``link/``."""
    _mirror(icd.icd_to_read(spark, tables_dir), GOLD_MEDCODE, out_root, extension=".txt", lower_stem=True)
    _links(icd.icd_links_read(spark, tables_dir), out_root)


def _links(links: DataFrame, out_root: str) -> None:
    out = links.withColumn("_target", F.concat(F.lit("link/"), derive_path(
        F.col("list_path"), suffix="_link", extension=".txt", lower_stem=True, drop_top=True)))
    reject_collisions(out)
    write_lists(out, out_root, [c for c in links.columns if c != "list_path"], target="_target", order=["concept_code"])


def export_extra_codes(spark: SparkSession, tables_dir: str, out_root: str, report_path: str) -> None:
    """``<stem>_extra.txt`` beside each Aurum list, and the extras report."""
    _mirror(aurum_lists.suggest_extra_codes(spark, tables_dir), AURUM_MEDCODE, out_root, suffix="_extra")
    write_table(aurum_lists.extras_report(spark, tables_dir), report_path, order=["list_path"])


def export_list_faults(spark: SparkSession, tables_dir: str, out_root: str, faults_path: str) -> None:
    """The unreadable lines of each list, in a file at the list's own path, and the table of faults."""
    write_lists(list_audit.quarantine_bad_lines(spark, tables_dir), out_root, ["line_no", "reason", "line"], order=["line_no"])
    write_table(list_audit.validate_list_files(spark, tables_dir), faults_path, order=["list_path", "issue"])


def written_files(spark: SparkSession, root: str) -> DataFrame:
    """file (relative to ``root``) and data_lines of every written list file."""
    base = root.rstrip("/")
    if "://" not in base:
        base = os.path.abspath(base)
    text = spark.read.option("recursiveFileLookup", "true").text(root).select(
        F.expr("regexp_replace(url_decode(replace(_metadata.file_path, '+', '%2B')), '^file:(//)?', '')")
        .alias("_p"), "value")
    rel = F.expr(f"substring(_p, {len(base) + 2})")
    return text.groupBy(rel.alias("file")).agg((F.count(F.lit(1)) - 1).cast("bigint").alias("data_lines"))


def write_translated_lists(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the Read-to-Aurum tree and report, then list the files written with their row counts."""
    if out_root is None:
        out_root = f"{checkpoint_root(spark)}/translated_lists/{uuid.uuid4().hex}"
    export_read_to_aurum(spark, tables_dir, f"{out_root}/lists", f"{out_root}/conversion_report.tsv")
    return written_files(spark, f"{out_root}/lists")
